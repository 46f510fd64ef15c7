"""Streaming campaign metrics. Each micro-batch rewrites only the partitions that its rows can affect."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adlens.functions.dates import WEEK_START
from adlens.functions.frames import stack
from adlens.functions.metrics import summarize
from adlens.operators.flights import MAX_STEP_DAYS, join_flights, build_daily_flights
from adlens.operators.targets import SPEND_OVER_TARGET_EXPR, get_min_cpa_targets
from adlens.schemas import CAMPAIGN_KEY
from adlens.session import materialize
from adlens.streaming.sink import (
    AVAILABLE_NOW,
    LARGE_STATE_SETTINGS,
    Trigger,
    start_stream,
    starting_with,
)
from adlens.warehouse import Table, Update, Warehouse

TARGET_CPA_ALERTS = Table("target_cpa_alerts", partition_by="week_start")
CAMPAIGN_FLIGHTS = Table("campaign_flights", partition_by="end_month")


def start_target_cpa_alerts_stream(
    fact: DataFrame,
    targets: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``TARGET_CPA_ALERTS`` with the campaign weeks that spend more than their target CPA allows.

    A week is re-evaluated whenever its totals change, so an alert is deleted when late conversions resolve it.
    ``targets`` is a static table.
    """
    key = ["week_start", *CAMPAIGN_KEY]

    def upsert_alerts(update: Update, updated_totals: DataFrame) -> None:
        # A join may stop reading early, but state is committed only if the batch is fully consumed.
        with_targets = materialize(updated_totals).join(
            get_min_cpa_targets(targets), list(CAMPAIGN_KEY)
        )
        weekly_overspend = with_targets.selectExpr(
            *key,
            "target_cpa",
            "spend",
            "conversions",
            f"{SPEND_OVER_TARGET_EXPR} AS overspend",
        )
        update.upsert(TARGET_CPA_ALERTS, weekly_overspend, key, keep_if="overspend > 0")

    totals = summarize(fact, [WEEK_START, *CAMPAIGN_KEY]).select(
        *key, "spend_micros", "spend", "conversions"
    )
    with starting_with(fact.sparkSession, LARGE_STATE_SETTINGS):
        return start_stream(
            TARGET_CPA_ALERTS.name, totals, warehouse, upsert_alerts, "update", trigger
        )


def start_campaign_flights_stream(
    fact: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain each campaign's flights in ``CAMPAIGN_FLIGHTS``, merging two when a late row closes their gap.

    Session windows can only be closed by a watermark, which would drop such rows, so the stored flights serve as the
    state instead. Only the campaigns in a batch are merged, and only the ``end_month`` partitions containing their
    potentially affected flights are rewritten.
    """

    def merge_flights(flights: DataFrame) -> DataFrame:
        return join_flights(flights).selectExpr(
            "*", "trunc(flight_end, 'month') AS end_month"
        )

    def merge_batch(update: Update, batch: DataFrame) -> None:
        if not update.has(CAMPAIGN_FLIGHTS):
            update.replace(CAMPAIGN_FLIGHTS, merge_flights(build_daily_flights(batch)))
            return
        new_flights = materialize(build_daily_flights(batch))
        (earliest_start,) = new_flights.selectExpr("min(flight_start)").first()
        if earliest_start is None:
            return
        first_month = (earliest_start - timedelta(days=MAX_STEP_DAYS)).replace(day=1)
        candidate_months = [
            month
            for month in update.partitions(CAMPAIGN_FLIGHTS)
            if month >= first_month
        ]
        affected = materialize(
            update.read(CAMPAIGN_FLIGHTS, candidate_months).join(
                new_flights, list(CAMPAIGN_KEY), "left_semi"
            )
        )
        months = CAMPAIGN_FLIGHTS.partitions_in(affected)
        unaffected = update.read(CAMPAIGN_FLIGHTS, months).join(
            new_flights, list(CAMPAIGN_KEY), "left_anti"
        )
        update.replace_partitions(
            CAMPAIGN_FLIGHTS,
            merge_flights(stack([affected, new_flights])),
            months,
            carried=unaffected,
        )

    rows_with_spend = fact.filter("spend > 0").select(
        *CAMPAIGN_KEY, "date", "spend", "conversions"
    )
    return start_stream(
        CAMPAIGN_FLIGHTS.name, rows_with_spend, warehouse, merge_batch, trigger=trigger
    )
