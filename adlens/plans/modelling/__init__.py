"""Jobs that fit models, predict conversions and optimize the budget."""

from pyspark.sql import DataFrame, SparkSession

from adlens.models import (
    attribution,
    budget_split,
    day_effects,
    growth,
    prediction,
    regressions,
    segments,
)
from adlens.operators import halo
from adlens.platforms import FACEBOOK, GOOGLE, TIKTOK
from adlens.sources.tables import InputTables


def spend_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's spend elasticity of conversions from its full daily history."""
    return regressions.spend_response_curves(InputTables(spark, data_dir).fact())


def quality_score_cpa_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in Google CPA per quality score point, across and within campaigns."""
    return regressions.quality_score_cpa_model(
        InputTables(spark, data_dir).fact(GOOGLE)
    )


def frequency_cpa_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in Facebook CPA per unit of ad frequency, across and within ad sets."""
    return regressions.frequency_cpa_model(InputTables(spark, data_dir).fact(FACEBOOK))


def social_signal_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which TikTok signals predict conversions, controlling for cost and the other signals."""
    return regressions.social_signal_regression(
        InputTables(spark, data_dir).fact(TIKTOK)
    )


def halo_carryover_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the carryover of TikTok spend into Google brand conversions with a grid search over ten rates."""
    return halo.halo_carryover_fit(InputTables(spark, data_dir).fact(GOOGLE, TIKTOK))


def halo_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size and significance of the conversion lift from each platform's spend on other channels."""
    return attribution.halo_effects(InputTables(spark, data_dir).fact())


def cross_platform_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversions and CPA per platform after attributing halo effects to their source platform."""
    return attribution.cross_platform_attribution(InputTables(spark, data_dir).fact())


def day_effects_net_of_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each date's effect on conversion performance, controlling for campaign mix."""
    return day_effects.day_effects_net_of_mix(InputTables(spark, data_dir).fact())


def optimal_budget_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the current budget to maximize conversions under diminishing returns."""
    return budget_split.optimal_budget_split(InputTables(spark, data_dir).fact())


def scale_up_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project conversions and blended CPA for budget increases of 10% to 100% on the 'Scale' campaigns."""
    return growth.scale_up_projection(InputTables(spark, data_dir).fact())


def campaign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster campaigns into four segments by CTR, CPC and CVR."""
    return segments.campaign_segments(InputTables(spark, data_dir).fact())


def conversion_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ad group's final conversions for its clicks in the latest two weeks."""
    return prediction.conversion_prediction(InputTables(spark, data_dir).fact())


def campaign_conversion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active campaign's daily conversions one week ahead, alongside the actuals."""
    return prediction.campaign_conversion_forecast(InputTables(spark, data_dir).fact())
