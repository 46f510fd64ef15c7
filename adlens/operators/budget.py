"""What-if analysis of budget reallocation scenarios."""

from pyspark.sql import DataFrame

from adlens.functions.frames import (
    aggregate,
    with_scalar_columns,
    with_global_aggregates,
)
from adlens.functions.metrics import aggregate_delivery
from adlens.functions.money import cost_per, sum_micros
from adlens.functions.statistics import rounded_sort_key
from adlens.operators.quadrants import FIX_OR_KILL, SCALE, quadrant_totals
from adlens.schemas import NAMED_CAMPAIGN_KEY
from adlens.session import materialize

# Campaign attributes that a scenario can use to select its source and target.
SCENARIO_LEVELS = ("platform", "campaign_id", "quadrant")


def budget_reallocation(fact: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Project each reallocation scenario for the 'source', 'target', 'others' and 'total' segments.

    The source loses ``fraction`` of its spend and conversions. The target gains that spend, and its entire new
    budget converts at its current CPA increased by ``cpa_degradation``, since a broader audience is less responsive.
    """
    return project_scenarios(quadrant_totals(fact), scenarios)


def funded_scale_doubling(fact: DataFrame, growth: float = 1.0) -> DataFrame:
    """Project campaign spend and conversions when 'Scale' grows by the fraction ``growth``, funded by 'Fix or Kill'.

    Budget is reallocated pro rata among campaigns with positive spend, capped at the total spend of 'Fix or Kill'.
    Each campaign's CPA and the portfolio's total spend are unchanged.
    """
    campaigns = materialize(
        quadrant_totals(fact).select(
            *NAMED_CAMPAIGN_KEY, "quadrant", "spend_micros", "conversions"
        )
    )
    is_target, is_source = (
        f"quadrant = '{quadrant}' AND spend_micros > 0"
        for quadrant in (SCALE, FIX_OR_KILL)
    )
    reallocated_df = with_global_aggregates(
        campaigns,
        f"{sum_micros(f'if({is_target}, spend_micros, 0)')} AS receiving_micros",
        f"{sum_micros(f'if({is_source}, spend_micros, 0)')} AS giving_micros",
        f"{sum_micros('spend_micros')} AS all_micros",
        f"sum(if({is_target}, conversions, 0)) AS receiving_conversions",
        f"sum(if({is_source}, conversions, 0)) AS giving_conversions",
        f"sum(if({is_target} OR {is_source}, 0, conversions)) AS other_conversions",
    ).selectExpr(
        "*",
        f"least({growth}D * receiving_micros, giving_micros) AS moved",
        "1 + zeroifnull(try_divide(moved, receiving_micros)) AS raised",
        "1 - zeroifnull(try_divide(moved, giving_micros)) AS lowered",
        f"CASE WHEN {is_target} THEN raised WHEN {is_source} THEN lowered ELSE 1 END AS factor",
    )
    current_conversions = (
        "receiving_conversions + giving_conversions + other_conversions"
    )
    projected_conversions = "receiving_conversions * raised + giving_conversions * lowered + other_conversions"
    return reallocated_df.selectExpr(
        *(
            *NAMED_CAMPAIGN_KEY,
            "quadrant",
            "spend_micros / 1e6 AS spend",
            "conversions",
        ),
        "spend * factor AS new_spend",
        "conversions * factor AS new_conversions",
        f"{cost_per('all_micros', current_conversions)} AS blended_cpa",
        f"{cost_per('all_micros', projected_conversions)} AS new_blended_cpa",
    )


def project_scenarios(campaigns: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Compute ``budget_reallocation`` from campaigns that already have a quadrant assigned."""
    projected_df = _aggregate_scenario_sides(campaigns, scenarios).selectExpr(
        "*",
        "source_micros * (1 - fraction) AS source_new_micros",
        "source_conversions * (1 - fraction) AS source_new_conversions",
        "target_micros + source_micros * fraction AS target_new_micros",
        "try_divide(target_micros, target_conversions) * (1 + cpa_degradation) AS degraded_cpa_micros",
        "try_divide(target_new_micros, degraded_cpa_micros) AS target_new_conversions",
        "total_micros - source_micros - target_micros AS others_micros",
        "total_conversions - source_conversions - target_conversions AS others_conversions",
        "others_micros AS others_new_micros",
        "double(others_conversions) AS others_new_conversions",
        "total_micros AS total_new_micros",
        "source_new_conversions + target_new_conversions + others_conversions AS total_new_conversions",
    )
    stack_args = ", ".join(
        f"'{name}', {name}_micros / 1e6, {name}_conversions, {name}_new_micros / 1e6, {name}_new_conversions"
        for name in ("source", "target", "others", "total")
    )
    unpivoted_df = projected_df.selectExpr(
        "scenario",
        f"stack(4, {stack_args}) AS (segment, spend, conversions, new_spend, new_conversions)",
    )
    return unpivoted_df.selectExpr(
        "*",
        "new_conversions - conversions AS conversion_change",
        "try_divide(new_spend, new_conversions) AS new_cpa",
    )


def reallocation_break_even(fact: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Measure each scenario's sensitivity to the assumed degradation of the target's CPA.

    ``best_case_gain`` is the change in conversions if the target's CPA is unchanged. ``break_even_degradation`` is
    the CPA increase at which that gain is zero. ``pays`` is true if the assumed degradation is below break-even.
    """
    impact_df = _aggregate_scenario_sides(quadrant_totals(fact), scenarios).selectExpr(
        "*",
        "source_conversions * fraction AS lost_conversions",
        "target_conversions * try_divide(source_micros * fraction, target_micros) AS won_conversions",
    )
    return impact_df.selectExpr(
        "scenario",
        "source_micros * fraction / 1e6 AS moved_spend",
        "lost_conversions",
        "won_conversions - lost_conversions AS best_case_gain",
        "try_divide(best_case_gain, target_conversions + lost_conversions) AS break_even_degradation",
        "cpa_degradation AS assumed_degradation",
        f"{rounded_sort_key('break_even_degradation - cpa_degradation')} > 0 AS pays",
    )


def _aggregate_scenario_sides(campaigns: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Return each scenario with the current ``_micros`` and ``_conversions`` of its source, target and total.

    Cell attributes are exploded into rows so that an equi-join can match them to scenario sides. A campaign that
    matches both sides counts as a target. ``campaigns`` is read twice, so it should be materialized.
    """
    scenario_cols = ["scenario", "fraction", "cpa_degradation"]
    sides_df = scenarios.selectExpr(
        *scenario_cols,
        "target_level",
        "target_value",
        "stack(2, 'source', source_level, source_value, 'target', target_level, target_value) AS (side, level, value)",
    )
    cells_df = _group_campaigns_into_cells(campaigns, sides_df)
    attribute_map = (
        "map(" + ", ".join(f"'{level}', {level}" for level in SCENARIO_LEVELS) + ")"
    )
    matched_df = (
        cells_df.selectExpr("*", f"explode({attribute_map}) AS (level, value)")
        .join(sides_df, ["level", "value"], "right")
        .filter(
            f"side = 'target' OR ({attribute_map}[target_level] = target_value) IS NOT TRUE"
        )
    )
    scenario_totals_df = aggregate(
        matched_df,
        scenario_cols,
        sum_micros("if(side = 'source', spend_micros, 0)") + " AS source_micros",
        sum_micros("if(side = 'target', spend_micros, 0)") + " AS target_micros",
        "sum(conversions) FILTER (WHERE side = 'source') AS source_conversions",
        "sum(conversions) FILTER (WHERE side = 'target') AS target_conversions",
    )
    portfolio_df = aggregate_delivery(campaigns, []).selectExpr(
        "spend_micros AS total_micros", "conversions AS total_conversions"
    )
    return with_scalar_columns(scenario_totals_df, portfolio_df).fillna(0)


def _group_campaigns_into_cells(campaigns: DataFrame, sides_df: DataFrame) -> DataFrame:
    """Pre-aggregate campaigns by platform and quadrant, keeping those that a scenario references by ID separate.

    Scenarios then join against a few dozen cells, regardless of the number of campaigns.
    """
    ids_df = (
        sides_df.filter("level = 'campaign_id'")
        .selectExpr("value AS campaign_id", "value AS named_id")
        .distinct()
    )
    group_cols = ["platform", "named_id AS campaign_id", "quadrant"]
    joined_df = campaigns.join(ids_df, "campaign_id", "left")
    return aggregate_delivery(joined_df, group_cols)
