"""Streaming daily aggregates. State is one row per date and platform, so each batch overwrites the whole table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adlens.functions.metrics import summarize, aggregate_delivery
from adlens.operators.halo import aggregate_daily_series
from adlens.schemas import DELIVERY_METRICS, RATIO_METRICS
from adlens.streaming.sink import (
    AVAILABLE_NOW,
    SMALL_STATE_SETTINGS,
    Trigger,
    start_stream,
    starting_with,
)
from adlens.warehouse import Table, Update, Warehouse

LIVE_DAILY_SUMMARY = Table("live_daily_channel_summary")
LIVE_TRAILING_WEEKS = Table("live_trailing_week_kpis")
LIVE_HALO = Table("live_halo_daily")


def start_daily_summary_stream(
    fact: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Stream each platform's daily totals and ratios to ``LIVE_DAILY_SUMMARY``."""
    daily_df = summarize(fact, ["date", "platform"], "count(*) AS observations")
    report_df = daily_df.selectExpr(
        "date", "platform", "observations", *DELIVERY_METRICS, *RATIO_METRICS
    )
    return _mirror(report_df, LIVE_DAILY_SUMMARY, warehouse, trigger)


def start_halo_daily_stream(
    fact: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Stream TikTok spend and brand search conversions to ``LIVE_HALO`` for each date that has both.

    Both feeds are combined in one aggregation by date, because a stream-stream join would keep every row in state.
    """
    matched_df = aggregate_daily_series(fact).filter("tt_rows > 0 AND g_brand_rows > 0")
    return _mirror(matched_df, LIVE_HALO, warehouse, trigger)


def start_trailing_weeks_stream(
    fact: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Stream each platform's totals over seven-day sliding windows to ``LIVE_TRAILING_WEEKS``.

    The windows are built from daily totals, so each input row is aggregated once rather than seven times.
    """

    def aggregate_trailing_weeks(daily_df: DataFrame) -> DataFrame:
        windowed_df = daily_df.selectExpr(
            "*", "explode(sequence(date - 6, date)) AS window_start"
        )
        return summarize(windowed_df, ["window_start", "platform"]).selectExpr(
            "window_start",
            "window_start + 6 AS window_end",
            "platform",
            *DELIVERY_METRICS,
            "cpa",
            "ctr"
        )

    daily_df = aggregate_delivery(fact, ["date", "platform"])
    return _mirror(
        daily_df, LIVE_TRAILING_WEEKS, warehouse, trigger, aggregate_trailing_weeks
    )


def _mirror(
    daily_df: DataFrame,
    table: Table,
    warehouse: Warehouse,
    trigger: Trigger,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    def overwrite_table(update: Update, batch_df: DataFrame) -> None:
        update.replace(table, transform(batch_df.repartition(1)))

    with starting_with(daily_df.sparkSession, SMALL_STATE_SETTINGS):
        return start_stream(
            table.name, daily_df, warehouse, overwrite_table, "complete", trigger
        )
