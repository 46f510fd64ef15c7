"""TikTok creative metrics: video watch funnels and correlations between engagement and conversions.

Funnels are grouped by campaign name because a name identifies a creative concept across campaigns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.frames import with_scalar_columns
from adlens.functions.metrics import summarize
from adlens.functions.statistics import pearson, rounded_sort_key
from adlens.platforms import TIKTOK_FILTER
from adlens.session import materialize

# Playback milestones, as percentages of video length, at which TikTok reports view counts.
WATCH_STAGES = (25, 50, 75, 100)

SOCIAL_SIGNALS = {
    "completion_rate": "try_divide(video_watch_100, video_views)",
    "shares": "shares",
    "comments": "comments",
    "likes": "likes",
}


def tiktok_video_funnel(fact: DataFrame) -> DataFrame:
    """Compute the count and fraction of views reaching each watch stage, plus conversions per view and CPA."""
    watch_exprs = (
        f"sum(video_watch_{stage}) AS watch_{stage}" for stage in WATCH_STAGES
    )
    totals_df = summarize(
        fact.filter(TIKTOK_FILTER),
        ["campaign_name"],
        "sum(video_views) AS total_views",
        *watch_exprs,
    )
    return totals_df.selectExpr(
        "campaign_name",
        "total_views",
        *(f"watch_{stage}" for stage in WATCH_STAGES),
        *(
            f"try_divide(watch_{stage}, total_views) AS rate_{stage}"
            for stage in WATCH_STAGES
        ),
        "conversions",
        "try_divide(conversions, total_views) AS conv_per_view",
        "cpa",
    )


def tiktok_video_funnel_basic(fact: DataFrame) -> DataFrame:
    """Return the funnel without cost or conversion metrics. ``watch_25_pct`` is the count of views reaching 25%."""
    return tiktok_video_funnel(fact).selectExpr(
        "campaign_name",
        "total_views",
        *(f"watch_{stage} AS watch_{stage}_pct" for stage in WATCH_STAGES),
        *(f"rate_{stage}" for stage in WATCH_STAGES),
    )


def compare_with_baseline(funnel: DataFrame, baseline: str | None = None) -> DataFrame:
    """Compute the ``video_retention`` metrics from the output of ``tiktok_video_funnel``."""
    views_desc_key = F.expr(
        "struct(total_views IS NULL, -total_views, campaign_name, rate_100, conv_per_view)"
    )
    is_baseline_candidate = (
        F.lit(True) if baseline is None else F.col("campaign_name") == baseline
    )
    benchmarks_df = funnel.agg(
        F.min(F.when(is_baseline_candidate, views_desc_key)).alias("baseline"),
        F.expr(
            "try_divide(sum(watch_100), sum(total_views)) AS overall_completion_rate"
        ),
    )
    return with_scalar_columns(funnel, benchmarks_df).selectExpr(
        "campaign_name",
        "rate_100 AS completion_rate",
        "try_divide(watch_100, watch_50) AS retention_50_to_100",
        "conv_per_view",
        "baseline.campaign_name AS baseline_name",
        "try_divide(rate_100, baseline.rate_100) - 1 AS completion_lift",
        "try_divide(conv_per_view, baseline.conv_per_view) AS conv_per_view_ratio",
        "overall_completion_rate",
    )


def video_retention(fact: DataFrame, baseline: str | None = None) -> DataFrame:
    """Compare each campaign name's completion rate and conversions per view with those of ``baseline``.

    ``baseline`` defaults to the campaign name with the most views.
    """
    funnel_df = tiktok_video_funnel(fact).selectExpr(
        "campaign_name",
        "total_views",
        "watch_50",
        "watch_100",
        "rate_100",
        "conv_per_view",
    )
    return compare_with_baseline(materialize(funnel_df), baseline)


def social_signal_correlation(fact: DataFrame) -> DataFrame:
    """Rank engagement signals by their absolute row-level Pearson correlation with conversions.

    Nulls are excluded per signal, so a row missing one signal still contributes to the others.
    """
    signal_exprs = (f"{expr} AS {name}" for name, expr in SOCIAL_SIGNALS.items())
    stack_args = ", ".join(
        f"'{name}', count({name}), {pearson(name, 'conversions')}"
        for name in SOCIAL_SIGNALS
    )
    rank_order = f"{rounded_sort_key('abs(r)')} DESC NULLS LAST, signal_name"
    return (
        fact.filter(TIKTOK_FILTER)
        .selectExpr("conversions", *signal_exprs)
        .selectExpr(
            f"stack({len(SOCIAL_SIGNALS)}, {stack_args}) AS (signal_name, pairs, r)"
        )
        .selectExpr("*", f"row_number() OVER (ORDER BY {rank_order}) AS strength_rank")
    )
