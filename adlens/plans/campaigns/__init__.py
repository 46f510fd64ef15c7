"""Jobs for managing individual campaigns and ad groups."""

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import campaigns, families, flights, quadrants, rankings, sketches
from adlens.sources.tables import InputTables
from adlens.warehouse import Warehouse, publishing


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a drill-down table with rollups at the portfolio, platform, campaign and ad group levels."""
    return campaigns.hierarchy_rollup(InputTables(spark, data_dir).fact())


def campaign_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each campaign's cost, relative performance, target and platform signals for budget reviews."""
    inputs = InputTables(spark, data_dir)
    return campaigns.campaign_scorecard(inputs.fact(), inputs.cpa_targets())


def rolling_campaign_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's trailing seven-day metrics with the preceding seven days."""
    return campaigns.rolling_campaign_metrics(InputTables(spark, data_dir).fact())


def campaign_spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily spend spikes and drops relative to each campaign's own baseline."""
    return campaigns.campaign_spend_anomalies(InputTables(spark, data_dir).fact())


def campaign_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's name history, which explains why reports grouped by name split or merge campaigns."""
    return campaigns.campaign_name_history(InputTables(spark, data_dir).fact())


def campaign_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each campaign's spend into flights: periods with no gap of three or more days."""
    return flights.campaign_flights(InputTables(spark, data_dir).fact())


def campaign_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group campaigns by shared names across platforms and renames for initiative-level reporting."""
    return families.campaign_families(InputTables(spark, data_dir).fact())


def monthly_quadrant_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's monthly action quadrant along with its previous quadrant."""
    return quadrants.monthly_quadrant_moves(InputTables(spark, data_dir).fact())


def efficient_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the campaigns that are Pareto-optimal on CPA, conversion rate and volume."""
    return rankings.efficient_frontier(InputTables(spark, data_dir).fact())


def cumulative_efficiency_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative conversion and spend shares across campaigns in ascending CPA order."""
    return rankings.cumulative_efficiency_curve(InputTables(spark, data_dir).fact())


def weekly_top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five top-converting campaigns per platform and week, with their previous week's rank."""
    return rankings.weekly_top_campaigns(InputTables(spark, data_dir).fact())


def approx_ad_group_quadrant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ad group to an action quadrant, using approximate medians as thresholds."""
    return quadrants.approx_ad_group_quadrant(InputTables(spark, data_dir).fact())


def approx_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of daily ad group CPC and CPA as per-platform benchmarks."""
    return sketches.approx_cost_percentiles(InputTables(spark, data_dir).fact())


def approx_active_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct active campaigns and ad groups per week, per month and overall from stored sketches."""
    fact = InputTables(spark, data_dir).fact()
    return publishing.publish_active_counts(Warehouse(spark, warehouse_dir), fact)
