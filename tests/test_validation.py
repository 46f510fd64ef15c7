"""Test normalization and verify that each data quality check detects injected errors."""

import pytest
from pyspark.sql import functions as F

from adlens.operators import quality, validation
from adlens.operators.unify import unify
from adlens.platforms import GOOGLE
from adlens.schemas import FACT_SCHEMA
from adlens.sources.tables import InputTables
from tests.support import DEFAULT_ROW, day, make_fact_df, make_df, collect_as_dict


def make_google_staging(spark, *rows):
    return {
        "google": make_df(
            spark, [{**DEFAULT_ROW, "cost": 10.0, **row} for row in rows], GOOGLE.layout
        )
    }


@pytest.fixture
def inputs(spark, datasets):
    return InputTables(spark, datasets["tiny"])


def test_ratios_are_recomputed_and_missing_metrics_stay_null(spark):
    fact_df = unify(
        make_google_staging(spark, {"ctr": -1.0, "avg_cpc": -1.0, "conversions": 0})
    )
    assert fact_df.dtypes == list(FACT_SCHEMA.items())
    assert fact_df.select("spend", "ctr", "cpc", "cpa", "cvr", "likes").first() == (
        10.0,
        0.1,
        0.1,
        None,
        0.0,
        None,
    )


def test_unify_rejects_unknown_platform(spark):
    with pytest.raises(ValueError, match="billboards"):
        unify({"billboards": spark.range(1)})


@pytest.mark.parametrize(
    "column, damage, failing",
    [
        ("ctr", "ctr + 0.00005", set()),
        ("ctr", "NULL", set()),
        ("ctr", "ctr + 0.01", {"ctr_mismatches"}),
        ("spend", "spend + 0.01", {"total_spend"}),
        ("campaign_id", "NULL", {"null_campaign_ids"}),
        ("conversions", "NULL", {"null_conversions", "total_conversions"}),
    ],
)
def test_reconciliation_fails_only_checks_affected_by_corruption(
    inputs, column, damage, failing
):
    corrupted_df = inputs.fact().withColumn(
        column, F.expr(f"if(platform = 'google', {damage}, {column})")
    )
    report = validation.reconcile(corrupted_df, inputs.staging()).collect()
    assert len(report) == 24
    assert {check.check_name for check in report if not check.passed} == failing
    assert {check.platform for check in report if not check.passed} <= {"google", "all"}


def test_reconciliation_detects_missing_platform(inputs):
    report_df = validation.reconcile(
        inputs.fact().filter("platform != 'tiktok'"), inputs.staging()
    )
    failed_checks = collect_as_dict(
        report_df.filter("NOT passed"), "check_name", "actual", "expected"
    )
    assert failed_checks["tiktok_source"] == (0, inputs.staging()["tiktok"].count())
    assert len(failed_checks) == 6


def test_null_check_counts_per_column(spark):
    counts = validation.check_nulls(
        make_fact_df(spark, {"date": None}, {"date": None, "spend": None}, {})
    ).first()
    assert {name: n for name, n in counts.asDict().items() if n} == {
        "null_dates": 2,
        "null_spend": 1,
    }


def test_ctr_check_lists_largest_mismatches_first_and_passes_valid_table(spark, inputs):
    fact_df = make_fact_df(
        spark,
        *({"campaign_id": str(error)} for error in (0.01, 0.00005, 0.5, None, 0.2)),
    )
    corrupted_df = fact_df.withColumn(
        "ctr", F.expr("ctr + try_cast(campaign_id AS double)")
    )
    assert [
        row.campaign_id for row in validation.check_ctr(corrupted_df).collect()
    ] == ["0.5", "0.2", "0.01"]
    assert (
        validation.check_ctr(corrupted_df, tolerance=0.1, limit=1).first().campaign_id
        == "0.5"
    )
    assert validation.check_ctr(inputs.fact()).isEmpty()


def test_only_exact_duplicates_count_toward_excess_spend(spark):
    staging = make_google_staging(spark, {}, {}, {}, {"avg_cpc": 0.1}, {"date": day(1)})
    (row,) = quality.check_duplicate_grain(staging).collect()
    assert (row.row_count, row.distinct_rows, row.kind, row.excess_spend) == (
        4,
        2,
        "conflict",
        20.0,
    )


def test_reported_cpc_exactly_one_cent_off_is_not_stale(spark):
    staging = make_google_staging(
        spark,
        {"avg_cpc": 0.09},
        {"avg_cpc": 0.11},
        {"avg_cpc": 0.12},
        {"avg_cpc": None},
    )
    assert (
        collect_as_dict(
            quality.check_metric_consistency(staging), "rule_name", "violations"
        )["stale_avg_cpc"]
        == 1
    )


def test_reporting_gaps_span_date_buckets_and_count_outage_days(spark):
    intermittent_rows = ({"date": day(n)} for n in (0, 1, 4, 200))
    continuous_rows = ({"date": day(n), "ad_group_id": "steady"} for n in range(3, 201))
    gaps_df = quality.reporting_gaps(
        make_fact_df(spark, *intermittent_rows, *continuous_rows)
    )
    assert collect_as_dict(
        gaps_df, "gap_start", "gap_end", "missing_days", "outage_days"
    ) == {
        day(2): (day(3), 2, 1),
        day(5): (day(199), 195, 0),
    }
