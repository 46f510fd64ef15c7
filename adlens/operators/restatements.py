"""Restatements: late-arriving platform corrections, each with the full metrics for one ad group and date."""

from pyspark.sql import DataFrame

from adlens.distributed.joins import BloomFilterJoin
from adlens.functions.dates import WEEK_START
from adlens.functions.frames import aggregate, stack
from adlens.functions.metrics import sum_columns
from adlens.functions.money import cost_per, to_micros
from adlens.operators.unify import with_row_metrics
from adlens.schemas import FACT_SCHEMA, FACT_GRAIN, PLATFORM_SPECIFIC_SCHEMA


def get_latest_restatements(restatements: DataFrame) -> DataFrame:
    """Return the most recently received restatement per ad group and date, breaking ties by highest ID.

    Uses an aggregation rather than a window, so redelivered records are deduplicated before the shuffle.
    """
    value_columns = ", ".join(
        column for column in restatements.columns if column not in FACT_GRAIN
    )
    latest_expr = f"max_by(struct({value_columns}), struct(received_at, restatement_id)) AS newest"
    return aggregate(restatements, FACT_GRAIN, latest_expr).selectExpr(
        *FACT_GRAIN, "newest.*"
    )


def apply_restatements(fact: DataFrame, latest_restatements: DataFrame) -> DataFrame:
    """Upsert ``latest_restatements`` into ``fact``, replacing all rows with the same ad group and date.

    Restatements have no platform-specific metrics. Each such column keeps its value if all non-null values in the
    replaced rows match, and is null otherwise. Both inputs are read more than once, so they should be materialized.
    """
    bloom_join = BloomFilterJoin(fact, latest_restatements, FACT_GRAIN)
    inherited_exprs = (
        f"if(min({name}) = max({name}), min({name}), NULL) AS {name}"
        for name in PLATFORM_SPECIFIC_SCHEMA
    )
    inherited = aggregate(bloom_join.candidates, FACT_GRAIN, *inherited_exprs)
    corrected = with_row_metrics(
        latest_restatements.join(inherited, list(FACT_GRAIN), "left")
    )
    return (
        bloom_join.join(latest_restatements, "left_anti")
        .select(*FACT_SCHEMA)
        .union(corrected.select(*FACT_SCHEMA))
    )


def restatement_impact(fact: DataFrame, restatements: DataFrame) -> DataFrame:
    """Compare each platform's weekly spend, conversions and CPA before and after restatements.

    Combines the inputs with a union and aggregation instead of a join, so hot keys cannot cause skew.
    """
    reported = fact.selectExpr(
        *FACT_GRAIN,
        f"{to_micros('spend')} AS old_micros",
        "conversions AS old_conversions",
    )
    restated_metrics = restatements.select(
        *FACT_GRAIN, "received_at", "restatement_id", "spend", "conversions"
    )
    corrected = get_latest_restatements(restated_metrics).selectExpr(
        *FACT_GRAIN,
        f"{to_micros('spend')} AS new_micros",
        "conversions AS new_conversions",
    )
    key_totals = aggregate(
        stack([reported, corrected]),
        FACT_GRAIN,
        *sum_columns("old_micros", "old_conversions", "new_micros", "new_conversions"),
    )
    weekly_totals = aggregate(
        key_totals,
        [WEEK_START, "platform"],
        "count(new_micros, old_micros) AS replaced_keys",
        "count_if(new_micros IS NOT NULL AND old_micros IS NULL) AS inserted_keys",
        "sum(zeroifnull(old_micros)) AS micros_before",
        "sum(coalesce(new_micros, old_micros)) AS micros_after",
        "sum(zeroifnull(old_conversions)) AS conversions_before",
        "sum(coalesce(new_conversions, old_conversions)) AS conversions_after",
    )
    return weekly_totals.selectExpr(
        *("week_start", "platform", "replaced_keys", "inserted_keys"),
        "micros_before / 1e6 AS spend_before",
        "micros_after / 1e6 AS spend_after",
        *("conversions_before", "conversions_after"),
        f"{cost_per('micros_before', 'conversions_before')} AS cpa_before",
        f"{cost_per('micros_after', 'conversions_after')} AS cpa_after",
    )
