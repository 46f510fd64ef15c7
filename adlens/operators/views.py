"""The core cross-platform reports: by day, by campaign and by platform."""

from pyspark.sql import DataFrame

from adlens.functions.metrics import (
    share_of_total,
    summarize,
    summarize_with_active_days,
    sum_columns,
)
from adlens.functions.money import exact_sum
from adlens.schemas import DELIVERY_METRICS, NAMED_CAMPAIGN_KEY, RATIO_METRICS


def daily_channel_summary(fact: DataFrame) -> DataFrame:
    """Aggregate delivery, cost and efficiency metrics by date and platform. Unreported metrics are null, not 0."""
    social_columns = ("likes", "shares", "comments")
    revenue_expr = f"{exact_sum('conversion_value')} AS conversion_value"
    daily_df = summarize(
        fact,
        ["date", "platform"],
        revenue_expr,
        *sum_columns("video_views", *social_columns),
    )
    return daily_df.selectExpr(
        "date",
        "platform",
        *DELIVERY_METRICS,
        *RATIO_METRICS,
        "video_views",
        "conversion_value",
        *social_columns,
    )


def campaign_performance(fact: DataFrame) -> DataFrame:
    """Compute totals, ratios and the number of reported days per campaign. Renamed campaigns get one row per name."""
    campaigns_df = summarize_with_active_days(fact, NAMED_CAMPAIGN_KEY)
    return campaigns_df.selectExpr(
        *NAMED_CAMPAIGN_KEY, "active_days", *DELIVERY_METRICS, *RATIO_METRICS, "cpm"
    )


def platform_summary(fact: DataFrame) -> DataFrame:
    """Compute per-platform totals, ratios of those totals, and shares of spend and conversions."""
    return summarize(fact, ["platform"]).selectExpr(
        "platform",
        *(
            f"{metric} AS total_{metric}"
            for metric in ("spend", "impressions", "clicks", "conversions")
        ),
        *(f"{ratio} AS avg_{ratio}" for ratio in (*RATIO_METRICS, "cpm")),
        f"{share_of_total('spend_micros')} AS spend_share",
        f"{share_of_total('conversions')} AS conversion_share",
    )


def allocation_gap(fact: DataFrame) -> DataFrame:
    """Compute each platform's conversion share minus its spend share. A negative gap means it is overfunded.

    Like the shares, the gap is a fraction: -0.065 means -6.5 percentage points.
    """
    shares_df = summarize(fact, ["platform"]).selectExpr(
        "platform",
        "spend",
        "conversions",
        "clicks",
        f"{share_of_total('spend_micros')} AS spend_share",
        f"{share_of_total('conversions')} AS conv_share",
        f"{share_of_total('clicks')} AS click_share",
    )
    return shares_df.selectExpr("*", "conv_share - spend_share AS conv_spend_gap_pp")
