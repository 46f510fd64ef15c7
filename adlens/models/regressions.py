"""Least-squares regressions, each fitted from sufficient statistics computed in a single pass."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from adlens.functions.frames import aggregate, create_local_dataframe
from adlens.functions.metrics import summarize
from adlens.functions.statistics import intercept, pearson, slope
from adlens.operators.video import SOCIAL_SIGNALS
from adlens.platforms import FACEBOOK_FILTER, GOOGLE_FILTER, TIKTOK_FILTER
from adlens.schemas import CAMPAIGN_KEY

# Relative tolerance: a smaller standard deviation or eigenvalue is floating-point error and is treated as zero.
_EPSILON = 1e-12


def spend_response_curves(fact: DataFrame, min_days: int = 7) -> DataFrame:
    """Fit ``ln(conversions) = intercept + elasticity * ln(spend)`` per campaign on days where both are positive.

    Campaigns with fewer than ``min_days`` such days or no variation in spend are excluded.
    """
    daily_df = (
        summarize(fact, [*CAMPAIGN_KEY, "date"])
        .filter("spend > 0 AND conversions > 0")
        .selectExpr(*CAMPAIGN_KEY, "ln(spend) AS x", "ln(conversions) AS y")
    )
    curves_df = aggregate(
        daily_df,
        CAMPAIGN_KEY,
        "count(*) AS fitted_days",
        f"{intercept('x', 'y')} AS intercept",
        f"{slope('x', 'y')} AS elasticity",
        f"pow({pearson('x', 'y')}, 2) AS r_squared",
    )
    return curves_df.filter(f"fitted_days >= {min_days:d} AND elasticity IS NOT NULL")


def quality_score_cpa_model(fact: DataFrame) -> DataFrame:
    """Estimate the relative change in Google CPA per quality score point by regressing log CPA on the score.

    The 'pooled' model compares all rows, so it is confounded by other differences between campaigns.
    'within_campaign' uses campaign fixed effects, which better approximates the effect of raising a score.
    """
    slopes_df = _fit_log_cpa_slopes(
        fact.filter(GOOGLE_FILTER), "quality_score", "within_campaign", ["campaign_id"]
    )
    return slopes_df.selectExpr("*", "expm1(slope) AS cpa_change_per_point")


def frequency_cpa_model(fact: DataFrame) -> DataFrame:
    """Estimate the relative change in Facebook CPA per additional exposure by regressing log CPA on frequency.

    Retargeting has both high frequency and low CPA, so the 'pooled' model can mask or even reverse ad fatigue.
    'within_ad_set' controls for the audience with ad set fixed effects.
    """
    ad_set_key = ["campaign_id", "ad_group_id"]
    slopes_df = _fit_log_cpa_slopes(
        fact.filter(FACEBOOK_FILTER), "frequency", "within_ad_set", ad_set_key
    )
    return slopes_df.selectExpr("*", "expm1(slope) AS cpa_change_per_exposure")


def social_signal_regression(fact: DataFrame) -> DataFrame:
    """Regress TikTok conversions jointly on cost and all engagement signals, dropping rows with missing values.

    Campaign size is a confounder that inflates pairwise correlations. ``std_coefficient`` is standardized so
    that features are comparable. All estimates are null if there is no unique solution.
    """
    features = {"cost": "spend", **SOCIAL_SIGNALS}
    variables = {**features, "conversions": "conversions"}
    df = fact.filter(TIKTOK_FILTER).selectExpr(
        *(f"double({expr}) AS {name}" for name, expr in variables.items())
    )
    cov_sql = ", ".join(
        f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(variables, 2)
    )
    mean_sql = ", ".join(f"avg({name})" for name in variables)
    count, means, covariances = (
        df.dropna()
        .selectExpr("count(*)", f"array({mean_sql})", f"array({cov_sql})")
        .first()
    )

    fit = (
        _solve_normal_equations(np.array(means), np.array(covariances))
        if count
        else None
    )
    estimates = fit or [(None,) * 4] * len(features)
    return create_local_dataframe(
        fact.sparkSession,
        [
            (feature, *estimate, count)
            for feature, estimate in zip(features, estimates, strict=True)
        ],
        "feature string, coefficient double, std_coefficient double, intercept double, r_squared double,"
        " observations bigint",
    )


def _fit_log_cpa_slopes(
    fact: DataFrame, predictor: str, within_name: str, group_cols: Sequence[str]
) -> DataFrame:
    """Regress log CPA on ``predictor`` with a single intercept ('pooled') and with group fixed effects."""
    valid_df = fact.filter(f"{predictor} IS NOT NULL AND spend > 0 AND conversions > 0")
    moments = {"n": "1L", "x": "x", "y": "y", "xx": "x * x", "xy": "x * y"}
    stats_df = aggregate(
        valid_df.selectExpr(*group_cols, f"double({predictor}) AS x", "ln(cpa) AS y"),
        group_cols,
        *(f"sum({expr}) AS {name}" for name, expr in moments.items()),
        "min(x) AS lowest",
        "max(x) AS highest",
    )
    pooled_expr = """
        if(min(lowest) < max(highest),
           try_divide(sum(xy) - sum(x) * sum(y) / sum(n), sum(xx) - sum(x) * sum(x) / sum(n)), NULL)"""
    within_expr = """
        try_divide(sum(xy - x * y / n) FILTER (WHERE lowest < highest),
                   sum(xx - x * x / n) FILTER (WHERE lowest < highest))"""
    slopes_df = stats_df.selectExpr(
        "zeroifnull(sum(n)) AS n",
        f"{pooled_expr} AS pooled",
        f"{within_expr} AS separate",
    )
    return slopes_df.selectExpr(
        f"stack(2, 'pooled', n, pooled, '{within_name}', n, separate) AS (model, observations, slope)"
    )


def _solve_normal_equations(
    means: np.ndarray, upper_triangle: np.ndarray
) -> list[tuple[float, ...]] | None:
    """Regress the last variable on the rest; return (coefficient, standardized, intercept, R-squared) per feature."""
    covariance = np.zeros((len(means), len(means)))
    upper_indices = np.triu_indices(len(means))
    covariance[upper_indices] = covariance.T[upper_indices] = upper_triangle
    stddevs = np.sqrt(covariance.diagonal().clip(min=0))
    if (stddevs <= _EPSILON * np.abs(means)).any():
        return None

    # Use the correlation matrix so that the collinearity check is scale-invariant.
    correlation = covariance / np.outer(stddevs, stddevs)
    feature_corr = correlation[:-1, :-1]
    response_corr = correlation[:-1, -1]
    if np.linalg.eigvalsh(feature_corr)[0] < _EPSILON:
        return None
    std_coefficients = np.linalg.solve(feature_corr, response_corr)
    coefficients = std_coefficients * stddevs[-1] / stddevs[:-1]
    intercept_term = means[-1] - coefficients @ means[:-1]
    r_squared = std_coefficients @ response_corr
    return [
        (*pair, intercept_term, r_squared)
        for pair in zip(coefficients, std_coefficients, strict=True)
    ]
