"""Jobs that compute individual insights or publish the full insight report."""

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import (
    budget,
    elasticity,
    frequency,
    halo,
    holdouts,
    quadrants,
    search,
    targets,
    trends,
    video,
)
from adlens.platforms import FACEBOOK, GOOGLE, TIKTOK
from adlens.sources.tables import InputTables
from adlens.warehouse import Warehouse, publishing, report


def publish_insight_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the tables for all twelve insights from a single fact snapshot, and return the table listing."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return report.publish_insight_report(
        warehouse, inputs.fact(), inputs.cpa_targets(), inputs.budget_scenarios()
    )


def quadrant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each action quadrant's share of spend and conversions."""
    return quadrants.quadrant_summary(InputTables(spark, data_dir).fact())


def campaign_quadrant_upper_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign action quadrants using upper medians, so that thresholds are observed campaign values."""
    return quadrants.campaign_quadrant(
        InputTables(spark, data_dir).fact(), median="upper"
    )


def halo_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate TikTok spend with same-day and next-day Google brand conversions."""
    return halo.halo_correlation(InputTables(spark, data_dir).fact(GOOGLE, TIKTOK))


def halo_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each TikTok campaign's spend with Google brand conversions at lags of up to a week."""
    return halo.halo_by_campaign(InputTables(spark, data_dir).fact(GOOGLE, TIKTOK))


def quality_score_leverage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the change in Google CPA between successive quality scores. Also write the campaigns for each score."""
    fact = InputTables(spark, data_dir).fact(GOOGLE)
    return publishing.publish_quality_score_leverage(
        Warehouse(spark, warehouse_dir), fact
    )


def quality_score_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down Google spend and conversions by quality score and campaign."""
    return search.quality_score_campaigns(InputTables(spark, data_dir).fact(GOOGLE))


def target_cpa_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's savings if it acquired its conversions at the target CPA."""
    inputs = InputTables(spark, data_dir)
    return targets.target_cpa_savings(inputs.fact(), inputs.cpa_targets())


def spend_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect diminishing returns by comparing each campaign's low-spend and high-spend days."""
    return elasticity.spend_elasticity(InputTables(spark, data_dir).fact())


def impression_share_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each Google campaign's additional conversions at 100% search impression share."""
    return search.impression_share_headroom(InputTables(spark, data_dir).fact(GOOGLE))


def headroom_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank opportunities to recover lost impression share, cheapest first, with the budget required at each rank."""
    return search.headroom_priorities(InputTables(spark, data_dir).fact(GOOGLE))


def video_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each TikTok campaign's completion rate and conversions per view with the most viewed campaign."""
    return video.video_retention(InputTables(spark, data_dir).fact(TIKTOK))


def social_signal_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank TikTok engagement signals by the strength of their correlation with conversions."""
    return video.social_signal_correlation(InputTables(spark, data_dir).fact(TIKTOK))


def frequency_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how Facebook CPA and CTR change as ad frequency increases."""
    return frequency.frequency_fatigue(InputTables(spark, data_dir).fact(FACEBOOK))


def frequency_fatigue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weeks in which a Facebook ad set's frequency exceeds 3.0, or exceeds 2.5 with rising CPA."""
    return frequency.frequency_fatigue_alerts(
        InputTables(spark, data_dir).fact(FACEBOOK)
    )


def period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend and CPA growth between the first and last complete weeks."""
    return trends.period_growth(InputTables(spark, data_dir).fact())


def cpa_change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each platform's week-over-week CPA change into rate, mix and campaign turnover effects."""
    return trends.cpa_change_decomposition(InputTables(spark, data_dir).fact())


def weekday_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weekdays by CPA and compute their average daily spend and conversions."""
    return trends.weekday_averages(InputTables(spark, data_dir).fact())


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project spend, conversions and blended CPA for each budget reallocation scenario."""
    inputs = InputTables(spark, data_dir)
    return budget.budget_reallocation(inputs.fact(), inputs.budget_scenarios())


def reallocation_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far the target segment's CPA can rise before each reallocation scenario reaches break-even."""
    inputs = InputTables(spark, data_dir)
    return budget.reallocation_break_even(inputs.fact(), inputs.budget_scenarios())


def funded_scale_doubling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's budget after doubling 'Scale' campaigns with funds from 'Fix or Kill' campaigns."""
    return budget.funded_scale_doubling(InputTables(spark, data_dir).fact())


def geo_holdout_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each channel's conversions lost during a platform's geo holdout, and its uncertainty."""
    inputs = InputTables(spark, data_dir)
    return holdouts.geo_holdout_effects(inputs.regional_daily(), inputs.holdout_tests())
