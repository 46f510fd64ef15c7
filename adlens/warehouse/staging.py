"""The staging layer: typed, untransformed copies of the exports, and a quarantine for invalid records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.unify import Staging, pair_with_platforms
from adlens.platforms import PLATFORMS, Platform
from adlens.session import run_concurrently
from adlens.sources import exports
from adlens.warehouse.intake import IngestionLog
from adlens.warehouse.store import (
    MissingTableError,
    Route,
    Snapshot,
    Table,
    Update,
    Warehouse,
)

INGESTION_LOG = IngestionLog("staging")
REJECTED_LINES = Table("rejected_export_lines")


def staging_table(platform: Platform) -> Table:
    return Table(f"stg_{platform.table}")


def get_existing_tables(snapshot: Snapshot) -> dict[str, Table]:
    """Return the existing staging tables, keyed by platform name."""
    return {
        platform.name: staging_table(platform)
        for platform in PLATFORMS
        if snapshot.has(staging_table(platform))
    }


def read_staging(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Read the stored staging tables, keyed by platform name."""
    if not (tables := get_existing_tables(snapshot)):
        raise MissingTableError("The warehouse has no staging table.")
    return {name: snapshot.read(table) for name, table in tables.items()}


def with_history(snapshot: Snapshot, history: Staging) -> dict[str, DataFrame]:
    """Return the result ``read_staging`` will have after ``replace_history``, without waiting for its writes."""
    if not history:
        return read_staging(snapshot)
    staged = {
        name: snapshot.read(table)
        for name, table in get_existing_tables(snapshot).items()
        if name not in history
    }
    for platform, df in pair_with_platforms(history):
        df = df.selectExpr(*platform.layout)
        appended_df = snapshot.read_appended(staging_table(platform))
        staged[platform.name] = (
            df if appended_df is None else df.unionByName(appended_df)
        )
    return staged


def replace_history(update: Update, history: Staging) -> None:
    """Replace the historical rows in the given platforms' staging tables, preserving appended rows."""
    writes = (
        partial(
            update.replace,
            staging_table(platform),
            df.selectExpr(*platform.layout),
            keep_appended=True,
        )
        for platform, df in pair_with_platforms(history)
    )
    run_concurrently(update.spark, writes)


def save_staging(warehouse: Warehouse, df: DataFrame, platform: Platform) -> DataFrame:
    """Append typed rows to the platform's staging table, creating it if absent, and return the table.

    File formats do not enforce NOT NULL, so it is enforced here: a null in a required column fails the write and
    no rows are appended.
    """
    typed_df = df.selectExpr(
        *(
            f"cast({column} AS {dtype}) AS {column}"
            for column, dtype in platform.layout.items()
        )
    )
    not_null_exprs = (
        f"coalesce({column}, raise_error('{platform.table}.{column} must not be null')) AS {column}"
        for column in platform.required
    )
    with warehouse.update() as update:
        update.append(
            staging_table(platform),
            typed_df.selectExpr(*not_null_exprs, *platform.optional),
        )
    return warehouse.read(staging_table(platform))


def stage_exports(warehouse: Warehouse, files: DataFrame) -> None:
    """Stage new files and quarantine invalid records. The fact table picks up the staged rows on its next rebuild."""
    with warehouse.update() as update:
        load(update, files)


def load(
    update: Update, files: DataFrame, platform_filter: Platform | None = None
) -> Staging:
    """Stage new files, optionally for a single platform, and return the appended rows."""
    if platform_filter:
        files = files.filter(F.col("platform") == platform_filter.name)
    platforms = [platform_filter] if platform_filter else PLATFORMS
    routes = [
        Route(
            staging_table(platform),
            f"platform = '{platform.name}'",
            exports.staging_column_exprs(platform),
        )
        for platform in platforms
    ]
    appended_by_table = INGESTION_LOG.load(update, files, routes)
    return {
        platform.name: appended_by_table[staging_table(platform)]
        for platform in platforms
    }


def quarantine_lines(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Store and return the rejected lines of all given files for repair, without loading anything into staging."""
    with warehouse.update() as update:
        update.replace(
            REJECTED_LINES,
            exports.get_rejected_lines(exports.parse_lines(files)).hint("rebalance"),
        )
    return warehouse.read(REJECTED_LINES)
