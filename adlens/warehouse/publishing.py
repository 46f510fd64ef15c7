"""The serving layer: reporting views, dashboard extracts and auxiliary tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adlens.functions.frames import stack
from adlens.operators import (
    dashboard,
    halo,
    quadrants,
    search,
    sketches,
    trends,
    video,
    views,
)
from adlens.schemas import DELIVERY_METRICS
from adlens.session import run_concurrently
from adlens.warehouse.store import Table, Warehouse

# Maps each view name to its builder function and its conversions column.
VIEWS: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "v_daily_channel_summary": (views.daily_channel_summary, "conversions"),
    "v_campaign_performance": (views.campaign_performance, "conversions"),
    "v_platform_summary": (views.platform_summary, "total_conversions"),
    "v_weekly_trend": (trends.weekly_trend, "conversions"),
    "v_campaign_quadrant": (quadrants.campaign_quadrant_view, "conversions"),
    "v_day_of_week": (trends.day_of_week, "total_conversions"),
    "v_weekly_momentum": (trends.weekly_momentum, "conversions"),
    "v_google_quality_score": (search.google_quality_score, "total_conversions"),
    "v_tiktok_video_funnel": (video.tiktok_video_funnel, "conversions"),
    "v_allocation_gap": (views.allocation_gap, "conversions"),
    "v_halo_daily": (halo.halo_daily, "g_brand_conv"),
}

DAILY_EXTRACT = Table("dashboard_daily")
CAMPAIGN_EXTRACT = Table("dashboard_campaigns")
QUALITY_SCORE_CAMPAIGNS = Table("quality_score_campaigns")
DAILY_SKETCHES = Table("daily_activity_sketches")


def register_views(fact: DataFrame, all_sessions: bool = False) -> list[str]:
    """Create or replace the reporting views for SQL users, and return their names.

    This replaces a basic video funnel view with the full one. Views are evaluated lazily, and views over a table
    registered with ``Warehouse.register`` reflect its updates. With ``all_sessions``, they are created in the
    ``global_temp`` database and are visible to every session of the application.
    """
    for name, (build_view, _) in VIEWS.items():
        view_df = build_view(fact)
        if all_sessions:
            view_df.createOrReplaceGlobalTempView(name)
        else:
            view_df.createOrReplaceTempView(name)
    return list(VIEWS)


def view_inventory(spark: SparkSession) -> DataFrame:
    """Query each published view by name and return its row count and total conversions."""
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT '{name}' AS view_name, count(*) AS row_count, sum({column}) AS conversions FROM {name}"
            for name, (_, column) in VIEWS.items()
        )
    )


def publish_dashboard_extracts(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Write the dashboard's daily and campaign extracts atomically, and return their union."""
    extracts = {
        "daily": (DAILY_EXTRACT, dashboard.daily_extract(fact)),
        "campaign": (CAMPAIGN_EXTRACT, dashboard.campaign_extract(fact)),
    }
    with warehouse.update() as update:
        run_concurrently(
            warehouse.spark,
            (partial(update.replace, *extract) for extract in extracts.values()),
        )
    stored_dfs = (
        update.read(table).selectExpr(f"'{name}' AS extract_name", "*")
        for name, (table, _) in extracts.items()
    )
    return stack(stored_dfs).selectExpr(
        "extract_name",
        "platform",
        "date",
        "campaign_id",
        "campaign_name",
        *DELIVERY_METRICS,
    )


def publish_quality_score_leverage(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Write the campaign names for each quality score, and return the CPA changes between scores."""
    with warehouse.update() as update:
        update.replace(QUALITY_SCORE_CAMPAIGNS, search.quality_score_campaigns(fact))
    return search.quality_score_steps(update.read(QUALITY_SCORE_CAMPAIGNS))


def publish_active_counts(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Write a mergeable sketch per date and platform, and return the active counts derived from the sketches."""
    with warehouse.update() as update:
        update.replace(DAILY_SKETCHES, sketches.daily_activity_sketches(fact))
    return sketches.active_counts(update.read(DAILY_SKETCHES))
