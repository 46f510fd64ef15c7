"""Test physical plan properties that cannot be verified from results on small datasets."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter

from adlens.operators import views
from adlens.plans import live
from adlens.plans.catalog import JOBS, discover_jobs
from adlens.sources.tables import InputTables
from adlens.warehouse import mart, publishing

BATCH_JOBS = [name for name in JOBS if name not in discover_jobs(live)]

# Keys with low cardinality at any data volume: dates, platforms, fixed scales and partition IDs.
BOUNDED_KEYS = {
    "date",
    "platform",
    "quadrant",
    "quality_score",
    "decay_pct",
    "_slice",
    "_groupingexpression",
}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_scans(df) -> list[str]:
    return [line for line in get_physical_plan(df).splitlines() if "FileScan" in line]


@pytest.fixture(scope="module")
def plans_of_job(spark, datasets):
    """Yield a function that runs a job and returns the physical plans of its result and each Parquet write."""
    write_plans = defaultdict(list)
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        write_plans[writer._df.sparkSession].append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    def get_job_plans(name, session=spark):
        write_plans[session].clear()
        return [
            get_physical_plan(JOBS[name](session, datasets["tiny"])),
            *write_plans[session],
        ]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        yield get_job_plans


@pytest.fixture(scope="module")
def all_plans(run_ahead, plans_of_job):
    return run_ahead(
        test_nothing_that_stops_scaling,
        lambda session, name: plans_of_job(name, session),
    )


@pytest.fixture
def fact(spark, datasets):
    return InputTables(spark, datasets["tiny"]).fact()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_nothing_that_stops_scaling(request, all_plans, name):
    """Plans have no cross joins or row-at-a-time Python UDFs, and shuffle only bounded aggregates to one partition."""
    for plan in all_plans[request.node].result():
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )
        for exchange in re.finditer("Exchange SinglePartition", plan):
            keys = re.search(r"Aggregate\(keys?=\[(.*?)\]", plan[exchange.end() :])[1]
            assert set(re.findall(r"(\w+)#", keys)) <= BOUNDED_KEYS


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("unified_ad_performance", 0),
        ("check_reported_ctr", 0),
        ("daily_channel_summary", 1),
        ("weekly_trend", 1),
        ("tiktok_video_funnel", 1),
        ("campaign_performance", 2),
        ("spend_elasticity", 2),
        ("rolling_campaign_metrics", 2),
        ("campaign_spend_anomalies", 2),
        ("campaign_name_history", 2),
        ("campaign_flights", 2),
    ],
)
def test_shuffle_count(plans_of_job, name, shuffles):
    (plan,) = plans_of_job(name)
    assert plan.count("Exchange") == shuffles


@pytest.mark.parametrize(
    "name",
    [
        "load_facebook_exports",
        "export_load_audit",
        "export_rejected_lines",
        "check_export_nulls",
        "build_warehouse_from_exports",
        "append_exports_incrementally",
    ],
)
def test_exports_are_read_once(plans_of_job, name):
    plans = plans_of_job(name)
    assert len(re.findall(r"FileScan parquet \[[^]]*content#", "".join(plans))) == 1
    assert not name.startswith("load") or len(plans) == 2


@pytest.mark.parametrize("name", ["budget_reallocation", "reallocation_break_even"])
def test_only_campaign_totals_are_materialized(plans_of_job, name):
    result_plan, write_plan = plans_of_job(name)
    assert "_ads.parquet" not in result_plan and write_plan.count("FileScan") == 3


def test_duplicate_check_does_not_shuffle_name_columns(plans_of_job):
    assert not re.search(
        r"Aggregate\(keys?=\[[^]]*_name#",
        "".join(plans_of_job("check_duplicate_grain")),
    )


def test_platform_view_scans_single_source(fact):
    for name in ("v_google_quality_score", "v_tiktok_video_funnel"):
        build_view, _ = publishing.VIEWS[name]
        assert len(get_file_scans(build_view(fact))) == 1


def test_unused_columns_are_pruned(fact):
    for scan in get_file_scans(views.allocation_gap(fact)):
        columns = re.findall(r"(\w+)#", re.search(r"parquet \[(.*?)\]", scan)[1])
        assert set(columns) - {"spend", "cost"} == {"clicks", "conversions"}


def test_brand_filter_is_pushed_down(plans_of_job):
    (plan,) = plans_of_job("halo_daily")
    assert "EqualTo(campaign_name,Search_Brand_Terms)" in plan


def test_top_n_limit_is_applied_before_shuffle(plans_of_job):
    assert any(
        re.search("WindowGroupLimit.*Partial", plan)
        for plan in plans_of_job("weekly_top_campaigns")
    )


def test_date_filter_prunes_fact_table_partitions(fact, warehouse):
    (scan,) = get_file_scans(
        mart.save_fact(warehouse, fact).filter("date = DATE '2024-12-01'")
    )
    assert re.search(r"PartitionFilters: \[[^]]*2024-12-01", scan)


def test_registering_views_triggers_no_spark_jobs(spark, fact):
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    publishing.register_views(fact)
    assert set(tracker.getJobIdsForGroup()) <= job_ids_before
