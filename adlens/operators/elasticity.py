"""Spend elasticity: detect diminishing returns as a campaign's spend increases."""

from fractions import Fraction

from pyspark.sql import DataFrame

from adlens.functions.frames import aggregate
from adlens.functions.metrics import relative_change, aggregate_delivery
from adlens.functions.money import cost_per
from adlens.schemas import CAMPAIGN_KEY


def spend_elasticity(fact: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Compute each campaign's elasticity by splitting its days into low-spend and high-spend halves.

    Elasticity is the relative change in daily conversions from the low half to the high half, divided by the
    relative change in daily spend. Values below ``threshold`` indicate diminishing returns. Days are ordered by
    spend, then date; with an odd count, the middle day goes to the low half. The window runs on one row per
    campaign and date, so its partition size is bounded by the number of dates.
    """
    half_expr = f"ntile(2) OVER (PARTITION BY {', '.join(CAMPAIGN_KEY)} ORDER BY spend_micros, date)"
    daily_totals = aggregate_delivery(fact, [*CAMPAIGN_KEY, "date"]).selectExpr(
        "*", f"{half_expr} AS half"
    )
    measures = {"days": "1D", "micros": "spend_micros", "conversions": "conversions"}
    half_total_exprs = (
        f"sum({value_expr}) FILTER (WHERE half = {bucket}) AS {prefix}_{measure}"
        for bucket, prefix in enumerate(("low", "high"), start=1)
        for measure, value_expr in measures.items()
    )
    # Elasticity is rearranged as (conversion_gain * low_micros) / (spend_gain * low_conversions), where every term
    # is a whole number. This avoids rounding errors when daily spends are equal or elasticity equals the threshold.
    half_totals = aggregate(
        daily_totals, CAMPAIGN_KEY, "count(*) AS active_days", *half_total_exprs
    ).selectExpr(
        "*",
        f"{cost_per('low_micros', 'low_conversions')} AS low_cpa",
        f"{cost_per('high_micros', 'high_conversions')} AS high_cpa",
        "high_conversions * low_days - low_conversions * high_days AS conversion_gain",
        "high_micros * low_days - low_micros * high_days AS spend_gain",
    )
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    margin = f"({denominator} * conversion_gain) * low_micros - ({numerator} * low_conversions) * spend_gain"
    elasticity = "try_divide(conversion_gain * nullif(low_micros, 0), spend_gain * low_conversions)"
    return half_totals.selectExpr(
        *CAMPAIGN_KEY,
        *("active_days", "low_cpa", "high_cpa"),
        f"{relative_change('high_cpa', 'low_cpa')} AS cpa_change",
        f"{elasticity} AS elasticity",
        f"if({elasticity} IS NULL, NULL, ({margin}) * sign(spend_gain * low_conversions) < 0) AS diminishing",
    )
