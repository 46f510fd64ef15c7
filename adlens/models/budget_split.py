"""Optimal allocation of a fixed budget, assuming conversions grow with the square root of spend.

At the optimum, all campaigns strictly within their bounds have the same marginal return, so each one's spend
multiplier is ``level / cpa**2`` for a shared level. Total spend is piecewise linear in the level, with a breakpoint
wherever a campaign hits a bound, so running totals over the sorted breakpoints give the level without iterating.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.distributed.ordering import with_running_totals
from adlens.functions.frames import aggregate, with_scalar_columns
from adlens.functions.metrics import summarize_and_materialize, sum_columns
from adlens.schemas import CAMPAIGN_KEY


def optimal_budget_split(
    fact: DataFrame, floor: float = 0.5, ceiling: float = 2.0
) -> DataFrame:
    """Reallocate the current budget across campaigns with spend and conversions to maximize total conversions.

    Each campaign receives between ``floor`` and ``ceiling`` times its current spend.
    """
    if not 0 < floor <= 1 <= ceiling:
        raise ValueError("The limits must satisfy 0 < floor <= 1 <= ceiling.")
    campaigns = summarize_and_materialize(fact, CAMPAIGN_KEY, "conversions").filter(
        "spend > 0 AND conversions > 0"
    )
    shortfall = aggregate(campaigns, [], f"({ceiling}D - 1) * sum(spend) AS lacking")
    level = _interpolate_level_for_shortfall(
        shortfall, _build_demand_curve(campaigns, floor, ceiling)
    )

    multiplier = f"least(greatest(level / (cpa * cpa), {floor}D), {ceiling}D)"
    return with_scalar_columns(campaigns, level).selectExpr(
        *CAMPAIGN_KEY,
        "spend",
        "conversions",
        f"spend * {multiplier} AS new_spend",
        f"conversions * sqrt({multiplier}) AS new_conversions",
    )


def _build_demand_curve(
    campaigns: DataFrame, floor: float, ceiling: float
) -> DataFrame:
    """Compute the total spend ``withheld`` relative to all campaigns' ceilings at each breakpoint ``level``.

    Totals accumulate in descending level order for numerical stability. A low-CPA campaign has a huge slope but enters
    only at its own tiny level, so its rounding error is never multiplied by a large level and stays far below its spend.
    """
    # Below its upper breakpoint, a campaign's shortfall is ceiling * spend - level * spend / cpa**2. The lower
    # breakpoint cancels that slope, leaving (ceiling - floor) * spend.
    breakpoints = campaigns.selectExpr(
        f"""stack(2, {ceiling}D * cpa * cpa, spend / (cpa * cpa), {ceiling}D * spend,
                     {floor}D * cpa * cpa, -spend / (cpa * cpa), -{floor}D * spend
            ) AS (level, slope_step, offset_step)"""
    )
    levels = aggregate(
        breakpoints, ["level"], *sum_columns("slope_step", "offset_step")
    )
    segments = with_running_totals(
        levels, [F.desc("level")], slope="slope_step", offset="offset_step"
    )
    return segments.selectExpr("level", "offset - level * slope AS withheld")


def _interpolate_level_for_shortfall(
    shortfall: DataFrame, curve: DataFrame
) -> DataFrame:
    """Return one row with the ``level`` where the curve equals the shortfall, interpolated between breakpoints."""
    breakpoints = with_scalar_columns(curve, shortfall).selectExpr(
        "struct(level, lacking - withheld AS excess) AS bend"
    )
    nearest = aggregate(
        breakpoints,
        [],
        "max(bend) FILTER (WHERE bend.excess <= 0) AS below",
        "min(bend) FILTER (WHERE bend.excess > 0) AS above",
    )
    interpolation_expr = "below.level - below.excess * (above.level - below.level) / (above.excess - below.excess)"
    return nearest.selectExpr(
        f"coalesce({interpolation_expr}, below.level, above.level) AS level"
    )
