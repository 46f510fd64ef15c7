"""Fact table maintenance: full rebuilds, incremental loads and restatements.

Staging and the stored restatements are the source of truth. Every step here changes them and the fact table in one
atomic update, so the fact table always matches a full rebuild, and no input ever has to be resubmitted.
"""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.distributed.joins import split_by_keys
from adlens.functions.frames import stack
from adlens.functions.metrics import ROW_RATIOS, summarize, sum_columns
from adlens.operators import validation
from adlens.operators.restatements import apply_restatements
from adlens.operators.unify import Staging, unify
from adlens.platforms import Platform
from adlens.schemas import DELIVERY_METRICS, FACT_GRAIN
from adlens.session import materialize, run_concurrently
from adlens.warehouse import corrections, staging
from adlens.warehouse.publishing import register_views
from adlens.warehouse.store import Snapshot, Table, Update, Warehouse

log = logging.getLogger(__name__)

UNIFIED = Table(
    "unified_ad_performance",
    partition_by="date",
    order_by=("date", "platform", "campaign_id"),
    formulas=tuple(ROW_RATIOS.items()),
)
DAILY_LOAD_SUMMARY = Table("daily_load_summary")
VALIDATION_REPORT = Table("validation_report")

_DAILY_KEY = ["date", "platform"]


def save_fact(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Overwrite the fact table with ``fact``, sorted by date, platform and campaign, and return the stored table.

    Staging is not modified, so the next ``rebuild`` overwrites these rows.
    """
    with warehouse.update() as update:
        _replace_fact(update, fact)
    return warehouse.read(UNIFIED)


def rebuild(warehouse: Warehouse, history: Staging | None = None) -> None:
    """Rebuild the fact table from the staging tables and the stored restatements.

    ``history`` replaces any previously supplied history in staging; rows loaded from files are preserved. It is
    written to staging and the fact table concurrently, so it must be deterministic across reads.
    """
    history = history or {}
    with warehouse.update() as update:
        staged = staging.with_history(update, history)
        writes = [
            lambda: staging.replace_history(update, history),
            lambda: _replace_fact(
                update, corrections.apply_stored_restatements(update, staged)
            ),
        ]
        run_concurrently(warehouse.spark, writes)


def build_if_absent(
    warehouse: Warehouse, load_history: Callable[[], Staging]
) -> Warehouse:
    """Build the fact table if it is missing and return the warehouse. ``load_history`` is only called for a build."""
    if not warehouse.snapshot().has(UNIFIED):
        rebuild(warehouse, load_history())
    return warehouse


def build_from_exports(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Run the full build: stage new files, rebuild and validate the fact table, and publish the views.

    Returns the validation report. Each step is atomic and idempotent, so recovering from any failure only requires
    rerunning the build.
    """
    staging.stage_exports(warehouse, files)
    with warehouse.update() as update:
        _replace_fact(update, corrections.apply_stored_restatements(update))
        update.replace(
            VALIDATION_REPORT, validation.reconcile(*read_audit_inputs(update))
        )
    publish_views(warehouse)

    report_df = update.read(VALIDATION_REPORT)
    for check in report_df.filter("NOT passed").collect():
        log.warning("Check %s (%s) found %s instead of %s", *check[:4])
    return report_df


def publish_views(warehouse: Warehouse) -> list[str]:
    """Register staging, the fact table and the reporting views in the session. They reflect all later updates."""
    warehouse.register(
        UNIFIED, *staging.get_existing_tables(warehouse.snapshot()).values()
    )
    return register_views(warehouse.spark.table(UNIFIED.name))


def read_audit_inputs(
    snapshot: Snapshot,
) -> tuple[DataFrame, Staging, DataFrame | None]:
    """Return the snapshot's reconciliation inputs: the fact table, staging tables and restatement adjustments."""
    return (
        snapshot.read(UNIFIED),
        staging.read_staging(snapshot),
        corrections.compute_adjustments(snapshot),
    )


def load_exports(
    warehouse: Warehouse, files: DataFrame, platform_filter: Platform | None = None
) -> None:
    """Stage new files, optionally for a single platform, and append their rows to the fact table if it exists."""
    with warehouse.update() as update:
        newly_staged = staging.load(update, files, platform_filter)
        if update.has(UNIFIED):
            _append_to_fact(update, unify(newly_staged))


def append_exports(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Incrementally load new files into staging and the fact table, and return the refreshed daily summary.

    Only dates with new rows are refreshed, by adding to their stored totals, so the cost scales with the amount of
    new data. ``old_rows`` is a date's row count as of its last rebuild or restatement, and ``new_rows`` counts the
    rows appended since.
    """
    load_exports(warehouse, files)
    return warehouse.read(DAILY_LOAD_SUMMARY)


def merge_restatements(warehouse: Warehouse, restatements: DataFrame) -> None:
    """Replace the rows of each ad group and date with its latest restatement, rewriting only affected partitions."""
    with warehouse.update() as update:
        upserts_df = corrections.upsert_restatements(update, restatements)
        dates = UNIFIED.partitions_in(upserts_df)
        candidates_df, unchanged_df = split_by_keys(
            update.read(UNIFIED, dates), upserts_df, FACT_GRAIN
        )
        _overwrite_date_partitions(
            update,
            apply_restatements(candidates_df, upserts_df),
            dates,
            carried=unchanged_df,
        )


def _append_to_fact(update: Update, new_df: DataFrame) -> None:
    if not update.has(DAILY_LOAD_SUMMARY):
        update.replace(
            DAILY_LOAD_SUMMARY,
            _build_load_summary(_mark_as_existing(update.read(UNIFIED))),
        )
    update.append(UNIFIED, new_df)
    increments_df = materialize(
        _build_load_summary(new_df.selectExpr("*", "0L AS old_rows", "1L AS new_rows"))
    )
    affected_df = update.read(DAILY_LOAD_SUMMARY).join(
        increments_df, _DAILY_KEY, "left_semi"
    )
    _refresh_summary(update, _build_load_summary(stack([affected_df, increments_df])))

    # A stored restatement supersedes late-arriving rows with the same key, so recompute those dates from staging.
    if update.has(corrections.APPLIED_RESTATEMENTS):
        applied_df = update.read(corrections.APPLIED_RESTATEMENTS)
        if dates := UNIFIED.partitions_in(
            applied_df.join(
                new_df.select(*FACT_GRAIN).distinct(), list(FACT_GRAIN), "left_semi"
            )
        ):
            date_filter = F.col("date").isin(dates)
            staged_df = unify(staging.read_staging(update)).filter(date_filter)
            _overwrite_date_partitions(
                update,
                apply_restatements(staged_df, applied_df.filter(date_filter)),
                dates,
            )


def _replace_fact(update: Update, fact: DataFrame) -> None:
    update.replace(UNIFIED, fact)
    if update.has(DAILY_LOAD_SUMMARY):
        update.replace(
            DAILY_LOAD_SUMMARY,
            _build_load_summary(_mark_as_existing(update.read(UNIFIED))),
        )


def _overwrite_date_partitions(
    update: Update, fact: DataFrame, dates: list[date], carried: DataFrame | None = None
) -> None:
    update.replace_partitions(UNIFIED, fact, dates, carried)
    if update.has(DAILY_LOAD_SUMMARY):
        _refresh_summary(
            update,
            materialize(
                _build_load_summary(_mark_as_existing(update.read(UNIFIED, dates)))
            ),
        )


def _refresh_summary(update: Update, refreshed_df: DataFrame) -> None:
    unchanged_df = update.read(DAILY_LOAD_SUMMARY).join(
        refreshed_df, _DAILY_KEY, "left_anti"
    )
    update.replace(DAILY_LOAD_SUMMARY, unchanged_df.unionByName(refreshed_df))


def _mark_as_existing(fact: DataFrame) -> DataFrame:
    return fact.selectExpr("*", "1L AS old_rows", "0L AS new_rows")


def _build_load_summary(df: DataFrame) -> DataFrame:
    totals_df = summarize(df, _DAILY_KEY, *sum_columns("old_rows", "new_rows"))
    return totals_df.selectExpr(
        *_DAILY_KEY, "old_rows", "new_rows", *DELIVERY_METRICS, "cpa"
    )
