"""Jobs for the standard reports, which are also published as SQL views."""

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import halo, quadrants, search, trends, video, views
from adlens.platforms import GOOGLE, TIKTOK
from adlens.sources.tables import InputTables
from adlens.warehouse import Warehouse, mart, publishing


def publish_reporting_views(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the eleven views, building the fact table if missing, and return their row counts and conversions."""
    mart.publish_views(
        mart.build_if_absent(
            Warehouse(spark, warehouse_dir), InputTables(spark, data_dir).staging
        )
    )
    return publishing.view_inventory(spark)


def daily_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily delivery, cost and efficiency metrics per platform."""
    return views.daily_channel_summary(InputTables(spark, data_dir).fact())


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and efficiency ratios per campaign."""
    return views.campaign_performance(InputTables(spark, data_dir).fact())


def platform_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals, efficiency metrics and shares of spend and conversions per platform."""
    return views.platform_summary(InputTables(spark, data_dir).fact())


def allocation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each platform's share of spend with its share of conversions."""
    return views.allocation_gap(InputTables(spark, data_dir).fact())


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly spend, delivery and efficiency metrics per platform."""
    return trends.weekly_trend(InputTables(spark, data_dir).fact())


def weekly_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly portfolio totals, with week-over-week change in conversions and spend."""
    return trends.weekly_momentum(InputTables(spark, data_dir).fact())


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and efficiency metrics by day of the week."""
    return trends.day_of_week(InputTables(spark, data_dir).fact())


def campaign_quadrant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify campaigns against the median CPA and CVR: scale, optimize, reduce cost or drop."""
    return quadrants.campaign_quadrant(InputTables(spark, data_dir).fact())


def google_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Google cost and efficiency metrics by quality score."""
    return search.google_quality_score(InputTables(spark, data_dir).fact(GOOGLE))


def tiktok_video_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each TikTok campaign's video completion funnel, with conversions per view and CPA."""
    return video.tiktok_video_funnel(InputTables(spark, data_dir).fact(TIKTOK))


def tiktok_video_funnel_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each TikTok campaign's video completion funnel, without cost metrics."""
    return video.tiktok_video_funnel_basic(InputTables(spark, data_dir).fact(TIKTOK))


def halo_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily TikTok spend alongside same-day Google brand search conversions."""
    return halo.halo_daily(InputTables(spark, data_dir).fact(GOOGLE, TIKTOK))
