"""Streaming jobs for restatements, which arrive out of order and often with duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adlens.functions.dates import WEEK_START
from adlens.functions.frames import aggregate, stack
from adlens.functions.metrics import sum_columns
from adlens.operators.restatements import get_latest_restatements
from adlens.session import materialize
from adlens.streaming.sink import AVAILABLE_NOW, Trigger, start_stream
from adlens.warehouse import Table, Update, Warehouse

LATEST_RESTATEMENTS = Table("newest_restatements", partition_by="week_start")
SEEN_RESTATEMENTS = Table("seen_restatements", partition_by="received_week")
RESTATEMENT_LATENESS = Table("restatement_lateness")


def start_restatement_upsert_stream(
    restatements: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the latest restatement for each ad group and date into ``LATEST_RESTATEMENTS``.

    Each batch is deduplicated together with the stored rows of the affected week partitions, so an older restatement
    never overwrites a newer one, however late it arrives.
    """

    def upsert_batch(update: Update, batch: DataFrame) -> None:
        latest, weeks = get_latest_restatements(batch), []
        if update.has(LATEST_RESTATEMENTS):
            latest = materialize(latest)
            weeks = LATEST_RESTATEMENTS.partitions_in(latest)
            latest = get_latest_restatements(
                stack([update.read(LATEST_RESTATEMENTS, weeks), latest])
            )
        update.replace_partitions(LATEST_RESTATEMENTS, latest, weeks)

    with_week_start = restatements.selectExpr("*", WEEK_START)
    return start_stream(
        LATEST_RESTATEMENTS.name,
        with_week_start,
        warehouse,
        upsert_batch,
        trigger=trigger,
    )


def start_restatement_lateness_stream(
    restatements: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain lag metrics per received date and platform in ``RESTATEMENT_LATENESS``, deduplicating by ID.

    A duplicate can arrive at any time, so seen IDs are stored in a table rather than in unbounded streaming state.
    Duplicates have the same ``received_at`` as the original, so only the week partitions in a batch are scanned.
    """
    group_key = ["received_date", "platform"]

    def update_lateness(update: Update, batch: DataFrame) -> None:
        new_restatements = materialize(batch.distinct())
        if update.has(SEEN_RESTATEMENTS):
            seen = update.read(
                SEEN_RESTATEMENTS, SEEN_RESTATEMENTS.partitions_in(new_restatements)
            )
            new_restatements = materialize(
                new_restatements.join(seen, "restatement_id", "left_anti")
            )
        update.append(
            SEEN_RESTATEMENTS,
            new_restatements.select("restatement_id", "received_week"),
        )

        counts = new_restatements.selectExpr(
            *group_key,
            "1L AS restatements",
            "bigint(lag_days) AS total_lag_days",
            "lag_days AS max_lag_days",
            "bigint(lag_days > 7) AS over_week",
        )
        if update.has(RESTATEMENT_LATENESS):
            counts = stack([update.read(RESTATEMENT_LATENESS), counts])
        totals = aggregate(
            counts,
            group_key,
            *sum_columns("restatements", "total_lag_days", "over_week"),
            "sum(total_lag_days) / sum(restatements) AS avg_lag_days",
            "max(max_lag_days) AS max_lag_days",
        )
        update.replace(RESTATEMENT_LATENESS, totals.coalesce(1))

    restatement_lags = restatements.selectExpr(
        "restatement_id",
        "platform",
        "date(received_at) AS received_date",
        "trunc(received_date, 'week') AS received_week",
        "datediff(received_date, date) AS lag_days",
    )
    return start_stream(
        RESTATEMENT_LATENESS.name,
        restatement_lags,
        warehouse,
        update_lateness,
        trigger=trigger,
    )
