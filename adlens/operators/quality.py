"""Data quality checks on staged data: duplicate rows, inconsistent metrics and reporting gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.dates import DAY_BLOCK, DAY_MASK, explode_streak_boundaries
from adlens.functions.frames import aggregate, stack
from adlens.functions.money import to_micros
from adlens.operators.unify import Staging, pair_with_platforms, common_column_exprs
from adlens.platforms import Platform
from adlens.schemas import AD_GROUP_KEY, FACT_GRAIN
from adlens.session import materialize

_COMMON_RULES = {
    "negative_spend": "spend < 0",
    "clicks_over_impressions": "clicks > impressions",
    "conversions_over_clicks": "conversions > clicks",
}

_PLATFORM_RULES = {
    "facebook": {"reach_over_impressions": "reach > impressions"},
    "google": {
        # The tolerance is one cent per click. Multiply instead of dividing so that exactly one cent passes.
        "stale_avg_cpc": f"clicks > 0 AND abs({to_micros('avg_cpc')} * clicks - {to_micros('spend')}) > 1e4 * clicks"
    },
    "tiktok": {
        "funnel_rises": "video_watch_25 > video_views OR video_watch_50 > video_watch_25"
        " OR video_watch_75 > video_watch_50 OR video_watch_100 > video_watch_75"
    },
}


def check_duplicate_grain(staging: Staging) -> DataFrame:
    """Find ad groups with more than one row for the same date.

    ``kind`` is 'copy' if the rows match in every staged column, otherwise 'conflict'. The excess metrics show how
    much exact duplicates inflate the totals. Conflicting rows may both be valid, so they do not count as excess.
    """
    hashed = stack(_hash_rows(*table) for table in pair_with_platforms(staging))
    metric_exprs = (
        "min(spend_micros) AS spend_micros",
        "min(conversions) AS conversions",
    )
    key_stats = aggregate(
        hashed,
        FACT_GRAIN,
        "count(*) AS row_count",
        "min(digest) = max(digest) AS alike",
        *metric_exprs,
    )
    key_stats = materialize(key_stats.filter("row_count > 1"))

    # Identical rows are one version, and a differing pair is two. Only larger conflicting groups need a second pass.
    resolved = key_stats.filter("alike OR row_count = 2").selectExpr(
        "*", "explode(if(alike, array(row_count), array(1L, 1L))) AS copies"
    )
    unresolved_keys = materialize(
        key_stats.filter("NOT alike AND row_count > 2").select(*FACT_GRAIN)
    )
    versions = aggregate(
        hashed, [*FACT_GRAIN, "digest"], "count(*) AS copies", *metric_exprs
    )
    return aggregate(
        stack(
            [resolved, versions.join(unresolved_keys, list(FACT_GRAIN), "left_semi")]
        ),
        FACT_GRAIN,
        "sum(copies) AS row_count",
        "count(*) AS distinct_rows",
        "if(count(*) = 1, 'copy', 'conflict') AS kind",
        "sum((copies - 1) * spend_micros) / 1e6 AS excess_spend",
        "sum((copies - 1) * conversions) AS excess_conversions",
    )


def check_metric_consistency(staging: Staging) -> DataFrame:
    """Count the rows and campaigns that violate each metric consistency rule, per platform."""
    return stack(
        _count_rule_violations(*table) for table in pair_with_platforms(staging)
    )


def reporting_gaps(fact: DataFrame) -> DataFrame:
    """Find ranges of missing dates between consecutive reports of each ad group.

    ``outage_days`` counts the days with no data for the entire platform. The remaining days are ad group pauses.
    """
    boundaries = explode_streak_boundaries(
        aggregate(fact, [*AD_GROUP_KEY, DAY_BLOCK], DAY_MASK)
    )
    next_date = (
        f"lead(date) OVER (PARTITION BY {', '.join(AD_GROUP_KEY)} ORDER BY date)"
    )
    gaps = boundaries.selectExpr(
        *AD_GROUP_KEY, "closes", "date AS stopped", f"{next_date} AS resumed"
    ).filter("closes AND resumed > stopped + 1")

    # Number each platform's reporting dates, then subtract the ordinals to count those inside a gap. The
    # calendar has one row per platform and date, so it is small enough to broadcast.
    calendar = fact.select("platform", "date").distinct()
    for bound in ("stopped", "resumed"):
        ordinal = f"row_number() OVER (PARTITION BY platform ORDER BY date) AS {bound}_ordinal"
        gaps = gaps.join(
            F.broadcast(calendar.selectExpr("platform", f"date AS {bound}", ordinal)),
            ["platform", bound],
        )
    return gaps.selectExpr(
        *AD_GROUP_KEY,
        "stopped + 1 AS gap_start",
        "resumed - 1 AS gap_end",
        "datediff(resumed, stopped) - 1L AS missing_days",
        "missing_days - (resumed_ordinal - stopped_ordinal - 1) AS outage_days",
    )


def _hash_rows(platform: Platform, staged: DataFrame) -> DataFrame:
    """Return each row's key, metrics and row hash. Null flags are hashed too, because Spark's hashes skip nulls."""
    hash_inputs = ", ".join(
        [*platform.layout, *(f"{column} IS NULL" for column in platform.optional)]
    )
    hashed = staged.selectExpr(
        *common_column_exprs(platform), f"xxhash64({hash_inputs}) AS digest"
    )
    return hashed.selectExpr(
        *FACT_GRAIN, "digest", f"{to_micros('spend')} AS spend_micros", "conversions"
    )


def _count_rule_violations(platform: Platform, staged: DataFrame) -> DataFrame:
    rules = {**_COMMON_RULES, **_PLATFORM_RULES.get(platform.name, {})}
    campaigns = aggregate(
        staged.selectExpr(*common_column_exprs(platform), *platform.optional),
        ["campaign_id"],
        "count(*) AS reports",
        *(
            f"count_if({violation_expr}) AS {name}"
            for name, violation_expr in rules.items()
        ),
    )
    stack_args = ", ".join(
        f"'{platform.name}', '{name}', zeroifnull(sum(reports)), zeroifnull(sum({name})), count_if({name} > 0)"
        for name in rules
    )
    return campaigns.selectExpr(
        f"stack({len(rules)}, {stack_args}) AS (platform, rule_name, row_count, violations, campaigns)"
    )
