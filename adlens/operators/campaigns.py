"""Campaign-level reports.

Rows are aggregated to one per campaign and date before any window function, so window partitions are bounded
by the number of dates even when the table is heavily skewed towards one campaign.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.distributed.groups import with_group_totals
from adlens.functions.dates import ACTIVE_DAYS, DAY_BLOCK, DAY_MASK, explode_day_masks
from adlens.functions.frames import aggregate
from adlens.functions.metrics import (
    relative_change,
    summarize,
    sum_columns,
    aggregate_delivery,
    with_metrics,
)
from adlens.functions.money import cost_per, to_micros
from adlens.operators.targets import SPEND_OVER_TARGET_EXPR, get_min_cpa_targets
from adlens.schemas import (
    AD_GROUP_KEY,
    CAMPAIGN_KEY,
    DELIVERY_METRICS,
    NAMED_CAMPAIGN_KEY,
    RATIO_METRICS,
)
from adlens.session import materialize

_CAMPAIGN_WINDOW = f"PARTITION BY {', '.join(CAMPAIGN_KEY)}"

# Modified z-score: 0.6745 * deviation / median absolute deviation (Iglewicz and Hoaglin, 1993).
_ROBUST_Z_FACTOR = 0.6745

_SCORECARD_MEANS = {
    "avg_frequency": "frequency",
    "avg_quality_score": "quality_score",
    "avg_impression_share": "search_impression_share",
}


def hierarchy_rollup(fact: DataFrame) -> DataFrame:
    """Roll up metrics to the total, platform, campaign and ad group levels, with each node's share of parent spend."""
    blocks_df = aggregate_delivery(
        fact, [*AD_GROUP_KEY, DAY_BLOCK], DAY_MASK
    ).selectExpr("*", f"explode(sequence(0, {len(AD_GROUP_KEY)})) AS depth")
    node_key = ["depth", *AD_GROUP_KEY]
    rollup_keys = (
        f"if(depth > {i}, {key}, NULL) AS {key}" for i, key in enumerate(AD_GROUP_KEY)
    )
    node_blocks_df = aggregate_delivery(
        blocks_df, ["depth", *rollup_keys, "day_block"], "bit_or(day_mask) AS day_mask"
    )
    nodes_df = materialize(aggregate_delivery(node_blocks_df, node_key, ACTIVE_DAYS))

    # A parent's spend is the sum over its children, so no join to the parent level is needed.
    parent_key = "struct(depth, if(depth > 1, platform, '') AS platform, if(depth > 2, campaign_id, '') AS campaign)"
    with_totals_df = with_group_totals(
        nodes_df.selectExpr("*", f"{parent_key} AS parent"),
        group="parent",
        member=AD_GROUP_KEY,
        parent_micros=("sum", "spend_micros"),
    )
    return with_metrics(with_totals_df).selectExpr(
        "array('total', 'platform', 'campaign', 'ad_group')[depth] AS node_level",
        *(*AD_GROUP_KEY, "active_days", *DELIVERY_METRICS, *RATIO_METRICS),
        "if(depth > 0, try_divide(spend_micros, parent_micros), NULL) AS parent_spend_share",
    )


def campaign_scorecard(fact: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row per campaign for budget reviews: latest name, spend, lowest CPA target and performance metrics.

    ``cpa_index`` is the campaign's CPA divided by its platform's overall CPA.
    """
    additive_cols = ["revenue_micros", "video_views", "video_watch_100"]
    aggs = [
        f"sum({to_micros('conversion_value')}) AS revenue_micros",
        *sum_columns("video_views", "video_watch_100"),
    ]
    for column in _SCORECARD_MEANS.values():
        additive_cols += [column, f"{column}_count"]
        aggs += [*sum_columns(column), f"count({column}) AS {column}_count"]
    # Group by name first to keep the large aggregation hash-based; aggregating a string forces a sort aggregate.
    by_name_df = aggregate_delivery(
        fact, NAMED_CAMPAIGN_KEY, "max(date) AS last_used", *aggs
    )
    latest_name = "max(struct(last_used, campaign_name)).campaign_name AS campaign_name"
    campaigns = materialize(
        aggregate_delivery(
            by_name_df, CAMPAIGN_KEY, latest_name, *sum_columns(*additive_cols)
        )
    )

    platform_cpa_df = summarize(campaigns, ["platform"]).selectExpr(
        "platform", "cpa AS platform_cpa"
    )
    return (
        with_metrics(campaigns)
        # Safe to broadcast: one row per platform.
        .join(F.broadcast(platform_cpa_df), "platform")
        .join(get_min_cpa_targets(targets), list(CAMPAIGN_KEY), "left")
        .selectExpr(
            *(*NAMED_CAMPAIGN_KEY, "spend", "conversions", "cpa"),
            "try_divide(cpa, platform_cpa) AS cpa_index",
            "target_cpa",
            f"{SPEND_OVER_TARGET_EXPR} AS savings",
            *(
                f"try_divide({column}, {column}_count) AS {name}"
                for name, column in _SCORECARD_MEANS.items()
            ),
            "try_divide(revenue_micros, spend_micros) AS return_on_spend",
            "try_divide(video_watch_100, video_views) AS completion_rate",
        )
    )


def rolling_campaign_metrics(fact: DataFrame) -> DataFrame:
    """Return metrics per campaign and date over the trailing seven calendar days, comparing CPA to the prior seven."""

    def range_window(start_offset: int, end_offset: int) -> str:
        frame = f"RANGE BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING"
        return f"OVER ({_CAMPAIGN_WINDOW} ORDER BY day_number {frame})"

    trailing_window = range_window(6, 0)
    prior_window = range_window(13, 7)
    rolling_df = (
        aggregate_delivery(fact, [*CAMPAIGN_KEY, "date"])
        .selectExpr("*", "unix_date(date) AS day_number")
        .selectExpr(
            *CAMPAIGN_KEY,
            "date",
            f"count(*) {trailing_window} AS active_days_7d",
            f"sum(spend_micros) {trailing_window} AS micros_7d",
            f"sum(conversions) {trailing_window} AS conversions_7d",
            f"{cost_per(f'sum(spend_micros) {prior_window}', f'sum(conversions) {prior_window}')} AS prior_cpa_7d",
        )
    )
    return rolling_df.selectExpr(
        *(*CAMPAIGN_KEY, "date", "active_days_7d"),
        "micros_7d / 1e6 AS spend_7d",
        "conversions_7d",
        f"{cost_per('micros_7d', 'conversions_7d')} AS cpa_7d",
        "prior_cpa_7d",
        f"{relative_change('cpa_7d', 'prior_cpa_7d')} AS cpa_change",
    )


def campaign_spend_anomalies(
    fact: DataFrame, threshold: float = 3.5, min_days: int = 7
) -> DataFrame:
    """Return the days on which a campaign's spend has an absolute modified z-score above ``threshold``.

    Uses the median and MAD because an outlier can inflate the mean and standard deviation enough to mask itself.
    """
    daily_df = (
        aggregate_delivery(fact, [*CAMPAIGN_KEY, "date"])
        .selectExpr(
            *(*CAMPAIGN_KEY, "date", "spend_micros"),
            f"count(*) OVER ({_CAMPAIGN_WINDOW}) AS days",
            f"median(spend_micros) OVER ({_CAMPAIGN_WINDOW}) AS usual",
        )
        .selectExpr(
            "*",
            f"median(abs(spend_micros - usual)) OVER ({_CAMPAIGN_WINDOW}) AS spread",
        )
    )
    is_outlier = f"{to_micros(f'{_ROBUST_Z_FACTOR}D')} * abs(spend_micros - usual) > {to_micros(f'{threshold}D')} * spread"
    return daily_df.filter(
        f"days >= {min_days:d} AND spread > 0 AND {is_outlier}"
    ).selectExpr(
        *CAMPAIGN_KEY,
        "date",
        "spend_micros / 1e6 AS spend",
        "usual / 1e6 AS median_spend",
        "spread / 1e6 AS mad",
        f"{_ROBUST_Z_FACTOR}D * (spend_micros - usual) / spread AS score",
    )


def campaign_name_history(fact: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of campaign names, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    If a date has several names, the lexicographic maximum is used. Reverting to an earlier name starts a new version.
    """
    date_window = f"OVER ({_CAMPAIGN_WINDOW} ORDER BY date)"
    # max() on strings forces a sort aggregate, so first reduce the fact rows to day bitmasks per name.
    masks_df = aggregate(
        fact, [*CAMPAIGN_KEY, "campaign_name", DAY_BLOCK], DAY_MASK
    ).repartition(*CAMPAIGN_KEY)
    daily_df = aggregate(
        explode_day_masks(masks_df),
        [*CAMPAIGN_KEY, "date"],
        "max(campaign_name) AS campaign_name",
    ).selectExpr(
        "*",
        f"campaign_name IS DISTINCT FROM lag(campaign_name) {date_window} AS renamed",
        f"row_number() {date_window} AS position",
        f"count(*) OVER ({_CAMPAIGN_WINDOW}) AS days",
    )
    return daily_df.filter("renamed").selectExpr(
        *CAMPAIGN_KEY,
        f"row_number() {date_window} AS version",
        "campaign_name",
        "date AS valid_from",
        f"lead(date) {date_window} AS valid_to",
        f"coalesce(lead(position) {date_window}, days + 1) - position AS active_days",
    )
