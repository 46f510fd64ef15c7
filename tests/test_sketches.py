"""Test that approximate reports match exact results within their error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from adlens.operators import sketches
from adlens.plans import campaigns as jobs
from adlens.sources.tables import InputTables

parametrize_all_datasets = pytest.mark.parametrize(
    "dataset", ["sample", "awkward", "empty"]
)


@parametrize_all_datasets
def test_active_counts(spark, datasets, dataset):
    rows = (
        InputTables(spark, datasets[dataset])
        .fact()
        .select("date", "platform", "campaign_id", "ad_group_id")
    )
    rows = rows.collect()
    min_date = min((row.date for row in rows), default=None)
    active_ad_groups = defaultdict(set)
    for dt, *ad_group in rows:
        for period in (
            ("week", dt - timedelta(dt.weekday())),
            ("month", dt.replace(day=1)),
            ("whole", min_date),
        ):
            for platform in (ad_group[0], "all"):
                active_ad_groups[*period, platform].add(tuple(ad_group))

    estimates = jobs.approx_active_counts(spark, datasets[dataset]).collect()
    assert sorted(row[:3] for row in estimates) == sorted(active_ad_groups)
    for row in estimates:
        ad_groups = active_ad_groups[row[:3]]
        assert row.ad_groups == pytest.approx(len(ad_groups), rel=0.05, abs=2)
        assert row.campaigns == pytest.approx(
            len({key[:2] for key in ad_groups}), rel=0.05, abs=2
        )


def test_active_counts_at_high_cardinality(spark):
    fact = spark.range(600_000).selectExpr(
        "DATE '2024-01-01' + int(id % 7) AS date",
        "'google' AS platform",
        "string(id DIV 6) AS campaign_id",
        "string(id % 3) AS ad_group_id",
    )
    for row in sketches.active_counts(sketches.daily_activity_sketches(fact)).collect():
        assert (row.campaigns, row.ad_groups) == pytest.approx(
            (100_000, 300_000), rel=0.05
        )


@parametrize_all_datasets
def test_cost_percentiles(spark, datasets, dataset):
    values = defaultdict(list)
    for row in (
        InputTables(spark, datasets[dataset])
        .fact()
        .select("platform", "cpc", "cpa")
        .collect()
    ):
        for metric in ("cpc", "cpa"):
            if row[metric] is not None:
                values[row.platform, metric].append(row[metric])

    estimates = jobs.approx_cost_percentiles(spark, datasets[dataset]).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, pct) for key in values for pct in (5, 25, 50, 75, 95, 99)
    )
    for row in estimates:
        sorted_values = sorted(values[row.platform, row.metric])
        n = len(sorted_values)
        min_rank = max(math.floor(n * (row.pct - 0.5) / 100), 1)
        max_rank = min(math.ceil(n * (row.pct + 0.5) / 100) + 1, n)
        assert row.observations == n
        assert (
            sorted_values[min_rank - 1] <= row.estimate <= sorted_values[max_rank - 1]
        )


@parametrize_all_datasets
def test_ad_group_quadrants(spark, datasets, dataset):
    rows = jobs.approx_ad_group_quadrant(spark, datasets[dataset]).collect()
    ad_groups = (
        InputTables(spark, datasets[dataset])
        .fact()
        .select("platform", "campaign_id", "ad_group_id")
    )
    assert sorted(row[:3] for row in rows) == sorted(ad_groups.distinct().collect())
    assert len({(row.median_cpa, row.median_cvr) for row in rows}) <= 1

    for metric in ("cpa", "cvr"):
        deviations = [
            row[metric] - row[f"median_{metric}"]
            for row in rows
            if row[metric] is not None
        ]
        assert (
            max(sum(d < 0 for d in deviations), sum(d > 0 for d in deviations))
            <= 0.51 * len(deviations) + 1
        )

    labels = {
        (True, True): "Scale",
        (True, False): "Optimize Funnel",
        (False, True): "Reduce Cost",
    }
    for row in rows:
        quadrant_key = (
            None
            if None in (row.cpa, row.cvr)
            else (row.cpa <= row.median_cpa, row.cvr >= row.median_cvr)
        )
        assert row.quadrant == labels.get(quadrant_key, "Fix or Kill")
