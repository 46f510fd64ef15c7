"""Sessionize campaign spend into flights: periods of activity without a long gap."""

from pyspark.sql import DataFrame

from adlens.functions.frames import aggregate
from adlens.functions.metrics import sum_columns
from adlens.functions.money import cost_per, to_micros
from adlens.schemas import CAMPAIGN_KEY

MAX_STEP_DAYS = 3

_TOTALS = sum_columns("observations", "spend_micros", "conversions")


def build_daily_flights(fact: DataFrame) -> DataFrame:
    """Aggregate rows with positive spend into one single-day flight per campaign and date."""
    spend_rows = fact.filter("spend > 0").selectExpr(
        "*", "1L AS observations", f"{to_micros('spend')} AS spend_micros"
    )
    daily_totals = aggregate(spend_rows, [*CAMPAIGN_KEY, "date"], *_TOTALS)
    return daily_totals.selectExpr(
        "* EXCEPT (date)", "date AS flight_start", "date AS flight_end"
    )


def join_flights(flights: DataFrame, max_step_days: int = MAX_STEP_DAYS) -> DataFrame:
    """Merge a campaign's flights that overlap or are at most ``max_step_days`` apart.

    The output can be merged incrementally with late-arriving data; the result does not depend on arrival order.
    """
    window_spec = (
        f"PARTITION BY {', '.join(CAMPAIGN_KEY)} ORDER BY flight_start, flight_end"
    )
    previous_max_end = f"max(flight_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    numbered = flights.selectExpr(
        "*", f"flight_start > {previous_max_end} + {max_step_days:d} AS takes_off"
    ).selectExpr("*", f"count_if(takes_off) OVER ({window_spec}) AS flight")
    date_range_exprs = (
        "min(flight_start) AS flight_start",
        "max(flight_end) AS flight_end",
    )
    return aggregate(
        numbered, [*CAMPAIGN_KEY, "flight"], *date_range_exprs, *_TOTALS
    ).drop("flight")


def build_flight_report(flights: DataFrame) -> DataFrame:
    """Select the report columns for merged flights, deriving spend and CPA."""
    return flights.selectExpr(
        *(*CAMPAIGN_KEY, "flight_start", "flight_end", "observations"),
        "spend_micros / 1e6 AS spend",
        "conversions",
        f"{cost_per('spend_micros', 'conversions')} AS cpa",
    )


def campaign_flights(fact: DataFrame, max_step_days: int = MAX_STEP_DAYS) -> DataFrame:
    """Return each campaign's flights, grouping successive spend dates at most ``max_step_days`` apart."""
    return build_flight_report(join_flights(build_daily_flights(fact), max_step_days))
