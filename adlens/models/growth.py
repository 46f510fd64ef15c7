"""Project the impact of budget increases for top-performing campaigns."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from adlens.functions.frames import aggregate, explode_values, with_scalar_columns
from adlens.functions.metrics import relative_change, summarize
from adlens.functions.statistics import slope
from adlens.operators.quadrants import SCALE, with_quadrant
from adlens.schemas import NAMED_CAMPAIGN_KEY
from adlens.session import materialize


def scale_up_projection(
    fact: DataFrame,
    increase_pcts: Sequence[int] = (10, 20, 30, 50, 100),
    elasticity_bounds: tuple[float, float] = (-math.inf, math.inf),
) -> DataFrame:
    """Project portfolio spend, conversions and CPA when every 'Scale' campaign gets ``increase_pct`` more budget.

    Campaigns are classified as in ``campaign_quadrant``. Each campaign's elasticity is its log-log slope, shrunk
    towards the ``pooled_elasticity`` of all campaigns according to its standard error. ``own_curve_weight`` is the mean
    weight on the per-campaign slopes, and ``bounded_campaigns`` counts the estimates clipped to ``elasticity_bounds``.
    If no campaign has any variation in spend, elasticity cannot be estimated and projected conversions are null.
    """
    campaigns = materialize(_fit_campaign_curves(fact))
    lower, upper = (f"double('{bound}')" for bound in elasticity_bounds)
    elasticity_df = with_scalar_columns(
        with_quadrant(campaigns), _fit_pooled_curve(campaigns)
    ).selectExpr(
        "*",
        f"quadrant = '{SCALE}' AND spend_micros > 0 AS scaled",
        "zeroifnull(try_divide(diversity * sxx, diversity * sxx + noise)) AS own_weight",
        "pooled + own_weight * zeroifnull(slope - pooled) AS estimate",
        f"CASE WHEN estimate < {lower} THEN {lower} WHEN estimate > {upper} THEN {upper} END AS bound",
    )
    gain_expr = (
        "conversions * (pow(1 + increase_pct / 100, coalesce(bound, estimate)) - 1)"
    )
    projected_df = aggregate(
        elasticity_df.selectExpr("*", explode_values("increase_pct", increase_pcts)),
        ["increase_pct"],
        "count_if(scaled) AS scaled_campaigns",
        "count(bound) FILTER (WHERE scaled) AS bounded_campaigns",
        "max(pooled) AS pooled_elasticity",
        "avg(own_weight) FILTER (WHERE scaled) AS own_curve_weight",
        "sum(if(scaled, spend_micros * increase_pct / 100, 0)) / 1e6 AS extra_spend",
        f"if(count_if(scaled) = 0, 0, sum({gain_expr}) FILTER (WHERE scaled)) AS extra_conversions",
        "sum(spend_micros) / 1e6 AS spend",
        "sum(conversions) AS conversions",
    )
    return projected_df.selectExpr(
        "* EXCEPT (spend, conversions)",
        "try_divide(extra_spend, extra_conversions) AS marginal_cpa",
        "try_divide(spend, conversions) AS cpa",
        "try_divide(spend + extra_spend, conversions + extra_conversions) AS new_cpa",
        f"{relative_change('new_cpa', 'cpa')} AS cpa_change",
    )


def _fit_campaign_curves(fact: DataFrame) -> DataFrame:
    """Return each campaign's totals and its fit of log conversions on log spend over days where both are positive."""
    is_valid = "spend > 0 AND conversions > 0"
    daily_df = summarize(fact, [*NAMED_CAMPAIGN_KEY, "date"]).selectExpr(
        "*",
        f"if({is_valid}, ln(spend), NULL) AS x",
        f"if({is_valid}, ln(conversions), NULL) AS y",
    )
    fit_exprs = (
        f"{slope('x', 'y')} AS slope",
        "regr_sxx(y, x) AS sxx",
        "regr_syy(y, x) AS syy",
        "count(x) AS days",
    )
    campaigns = summarize(daily_df, NAMED_CAMPAIGN_KEY, *fit_exprs)
    return campaigns.select(
        "spend_micros", "conversions", "cpa", "cvr", "slope", "sxx", "syy", "days"
    )


def _fit_pooled_curve(campaigns: DataFrame) -> DataFrame:
    """Return one row with the ``pooled`` slope, daily residual variance (``noise``) and slope variance (``diversity``).

    ``diversity`` is the between-campaign variance in excess of sampling error (DerSimonian and Laird, 1986).
    """
    return campaigns.filter("slope IS NOT NULL").selectExpr(
        "try_divide(sum(slope * sxx), sum(sxx)) AS pooled",
        "try_divide(sum(greatest(syy - slope * slope * sxx, 0)), sum(days - 2)) AS noise",
        """greatest(try_divide(sum(slope * slope * sxx) - pooled * pooled * sum(sxx) - (count(*) - 1) * noise,
                               sum(sxx) - try_divide(sum(sxx * sxx), sum(sxx))), 0) AS diversity""",
    )
