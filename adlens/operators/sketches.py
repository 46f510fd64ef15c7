"""Approximate metrics using fixed-size sketches, avoiding the full shuffle that exact results require."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adlens.functions.frames import aggregate, with_global_aggregates
from adlens.schemas import AD_GROUP_KEY, CAMPAIGN_KEY

_SKETCH_KEYS = {"campaigns": CAMPAIGN_KEY, "ad_groups": AD_GROUP_KEY}


def daily_activity_sketches(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Build HyperLogLog sketches of the campaigns and ad groups reported for each date and platform.

    With 2**14 buckets a sketch takes at most 16 KB and has a standard error of 0.8%.
    """
    sketch_exprs = (
        f"hll_sketch_agg(xxhash64({', '.join(key)}), {lg_config_k:d}) AS {name}"
        for name, key in _SKETCH_KEYS.items()
    )
    return aggregate(fact, ["date", "platform"], *sketch_exprs)


def active_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct campaigns and ad groups per week, month and 'whole' period, per platform and for 'all'.

    Daily distinct counts are not additive, but their sketches can be merged over any period.
    """
    periods = "'week', trunc(date, 'week'), 'month', trunc(date, 'month'), 'whole', first_date"
    exploded_sketches = (
        with_global_aggregates(daily_sketches, "min(date) AS first_date")
        .selectExpr(
            "platform",
            *_SKETCH_KEYS,
            f"stack(3, {periods}) AS (period_kind, period_start)",
        )
        .selectExpr(
            "* EXCEPT (platform)", "explode(array(platform, 'all')) AS platform"
        )
    )
    estimate_exprs = (
        f"hll_sketch_estimate(hll_union_agg({name})) AS {name}" for name in _SKETCH_KEYS
    )
    return aggregate(
        exploded_sketches, ["period_kind", "period_start", "platform"], *estimate_exprs
    )


def approx_cost_percentiles(
    fact: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate daily ad group CPC and CPA percentiles per platform, within ``1 / accuracy`` relative rank error."""
    quantiles = ", ".join(f"{pct / 100}D" for pct in percentiles)
    summary_exprs = ", ".join(
        f"struct('{metric}' AS metric, count({metric}) AS observations,"
        f" percentile_approx({metric}, array({quantiles}), {accuracy:d}) AS estimates)"
        for metric in ("cpc", "cpa")
    )
    return (
        aggregate(fact, ["platform"], f"array({summary_exprs}) AS summaries")
        .selectExpr("platform", "inline(summaries)")
        .selectExpr(
            "* EXCEPT (estimates)", "posexplode(estimates) AS (position, estimate)"
        )
        .selectExpr(
            "platform",
            "metric",
            f"array({', '.join(f'{pct:d}' for pct in percentiles)})[position] AS pct",
            "observations",
            "estimate",
        )
    )
