"""A directory of Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes before it writes, and its append mode is not atomic across tables, so a job
that fails halfway would lose or duplicate rows. Here every write goes to a new directory, and an update
commits by publishing a small manifest that lists the current directories::

    <root>/<table>/write=<id>/[<partition column>=<date>/]part-*.parquet
    <root>/_published/<version>.json

Uncommitted changes are invisible to readers. Nothing is ever deleted or overwritten. Append directories are compacted
eight at a time, so their count grows logarithmically with the number of appends.
"""

import json
import threading
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.distributed.joins import SaltedJoin
from adlens.distributed.ranges import ROWS_PER_RANGE, repartition_by_range
from adlens.functions.frames import create_local_dataframe
from adlens.schemas import to_ddl
from adlens.session import reading_in_tasks, new_scratch_path
from adlens.warehouse.catalog import Catalog
from adlens.warehouse.folder import HadoopDirectory

# Append directories are named "write=added<tier>-<id>". A full tier is compacted into one directory of the next tier.
_APPEND_SUBDIR = "write=added"
_DIRS_PER_TIER = 8

_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class ConcurrentUpdateError(RuntimeError):
    """Another application committed first. None of this update is visible, so it is safe to retry."""


class MissingTableError(LookupError):
    """No job has published the table yet."""


@dataclass(frozen=True)
class Table:
    """A table's name and file layout. ``partition_by`` is a date column and comes first in ``order_by``.

    ``formulas`` pairs derived columns with the SQL expressions that normally compute them. They only reduce shuffle
    size: a value that differs from its formula is stored unchanged.
    """

    name: str
    partition_by: str | None = None
    order_by: tuple[str, ...] = ()
    formulas: tuple[tuple[str, str], ...] = ()

    def partitions_in(self, df: DataFrame) -> list[date]:
        """Return the distinct partition values in ``df``. They are dates, so there are few enough to collect."""
        return [day for (day,) in df.select(self.partition_by).distinct().collect()]

    def folder_endings(self, partitions: Iterable[date]) -> tuple[str, ...]:
        return tuple(f"/{self.partition_by}={day.isoformat()}" for day in partitions)


@dataclass(frozen=True)
class Route:
    """Routes rows that match a SQL ``condition`` to a table. ``columns`` maps output columns to SQL expressions."""

    table: Table
    condition: str
    columns: Mapping[str, str]


class Snapshot:
    """A view of all tables at one published version, isolated from later commits."""

    def __init__(self, spark: SparkSession, root: HadoopDirectory) -> None:
        self.spark = spark
        self._root = root
        self.version = _find_latest_version(root)
        manifest = (
            json.loads(root.read_text(_manifest_path(self.version)))
            if self.version
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.stream_batches: dict[str, int] = manifest.get("stream_batches", {})
        self.stream_ids: dict[str, str] = manifest.get("stream_ids", {})

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, table: Table) -> list[str]:
        """Return the table's current data directories, relative to the table root."""
        return self._tables[table.name]["folders"] if self.has(table) else []

    def partitions(self, table: Table) -> list[date]:
        return sorted(
            {
                date.fromisoformat(folder.rpartition("=")[2])
                for folder in self.folders(table)
            }
        )

    def read(self, table: Table, partitions: Iterable[date] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given partitions."""
        folders = self.folders(table)
        if partitions is not None:
            partition_suffixes = table.folder_endings(partitions)
            folders = [
                folder for folder in folders if folder.endswith(partition_suffixes)
            ]
        return self._read_folders(table, folders)

    def read_appended(self, table: Table) -> DataFrame | None:
        """Read only the table's appended rows, or return ``None`` if nothing was appended."""
        folders = self._appended_folders(table)
        return self._read_folders(table, folders) if folders else None

    def describe(self, table: Table) -> dict:
        """Return the table's manifest entry: ``columns``, ``partition_by`` and ``folders``."""
        if not self.has(table):
            raise MissingTableError(
                f"The warehouse at {self._root.path} has no table {table.name}."
            )
        return self._tables[table.name]

    def _appended_folders(self, table: Table) -> list[str]:
        return [
            folder
            for folder in self.folders(table)
            if folder.startswith(_APPEND_SUBDIR)
        ]

    def _read_folders(self, table: Table, folders: Collection[str]) -> DataFrame:
        schema = self.describe(table)["columns"]
        base_path = f"{self._root.path}/{table.name}"
        if not folders:
            return create_local_dataframe(self.spark, [], to_ddl(schema))
        reader = self.spark.read.schema(to_ddl({**schema, "write": "string"})).option(
            "basePath", base_path
        )
        return reader.parquet(
            *(f"{base_path}/{folder}" for folder in folders)
        ).selectExpr(*schema)


class Update(Snapshot):
    """A transaction whose changes are published atomically. Reads through it see its own uncommitted writes."""

    def replace(self, table: Table, df: DataFrame, keep_appended: bool = False) -> None:
        """Replace the table's contents with ``df``, retaining appended rows if ``keep_appended`` is set."""
        if table.order_by or table.partition_by:
            df = _cluster_for_write(df, table)
        self._write(table, df, self._appended_folders(table) if keep_appended else [])

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        self._write(
            table,
            _cluster_for_write(df, table),
            self.folders(table),
            prefix=f"{_APPEND_SUBDIR}0-",
        )
        self._merge_appended(table)

    def append_routed(
        self, df: DataFrame, routes: Sequence[Route]
    ) -> dict[Table, DataFrame]:
        """Append each row to the unpartitioned table of its first matching route, and return the new rows per table.

        Uses a single pass and a single write, then moves each output directory into its target table.
        """
        route_cases = " ".join(
            f"WHEN {route.condition} THEN {index}" for index, route in enumerate(routes)
        )
        column_cases = defaultdict(str)
        for index, route in enumerate(routes):
            for column, expr in route.columns.items():
                column_cases[column] += f" WHEN {index} THEN {expr}"
        folder = f"{_APPEND_SUBDIR}0-{uuid.uuid4().hex}"
        df.selectExpr("*", f"CASE {route_cases} END AS route").selectExpr(
            "route",
            *(
                f"CASE route {cases} END AS {column}"
                for column, cases in column_cases.items()
            ),
        ).write.options(**_PARQUET_OPTIONS).parquet(
            f"{self._root.path}/_routed/{folder}", partitionBy="route"
        )

        appended_by_table = {}
        for index, route in enumerate(routes):
            table = route.table
            staging_path = f"_routed/{folder}/route={index}"
            new_folders = [folder] if self._root.exists(staging_path) else []
            if new_folders:
                self._root.move(staging_path, f"{table.name}/{folder}")
            projected_df = df.selectExpr(
                *(f"{expr} AS {column}" for column, expr in route.columns.items())
            )
            self._enter(
                table, dict(projected_df.dtypes), self.folders(table), new_folders
            )
            appended_by_table[table] = self._read_folders(table, new_folders)
            self._merge_appended(table)
        return appended_by_table

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        partitions: Iterable[date],
        carried: DataFrame | None = None,
    ) -> None:
        """Drop the given partitions and write ``df``. Files in other partitions are untouched.

        ``carried`` holds rows to retain from the dropped partitions. They are rewritten as read, without a shuffle.
        """
        dropped_suffixes = table.folder_endings(partitions)
        retained_folders = [
            folder
            for folder in self.folders(table)
            if not folder.endswith(dropped_suffixes)
        ]
        df = _cluster_for_write(df, table)
        # Retained rows are sorted in the task that reads them, so each task's input must fit in memory.
        num_tasks = (
            carried.count() // ROWS_PER_RANGE + 1
            if carried is not None and table.order_by
            else 1
        )
        with reading_in_tasks(self.spark, num_tasks):
            self._write(
                table,
                df if carried is None else df.unionByName(carried),
                retained_folders,
            )

    def upsert(
        self,
        table: Table,
        changes_df: DataFrame,
        key_cols: Sequence[str],
        keep_if: str = "true",
    ) -> None:
        """Upsert changes, replacing all rows with the same key. A change that fails ``keep_if`` deletes them instead.

        The key must determine the partition. Only affected partitions are read and rewritten.
        ``changes_df`` is read more than once, so it should be materialized.
        """
        df, partitions = changes_df.filter(keep_if), []
        if self.has(table):
            partitions = table.partitions_in(changes_df)
            df = df.unionByName(
                SaltedJoin(self.read(table, partitions), key_cols).join(
                    changes_df, "left_anti"
                )
            )
        self.replace_partitions(table, df, partitions)

    def publish(self) -> None:
        manifest = {
            "tables": self._tables,
            "stream_batches": self.stream_batches,
            "stream_ids": self.stream_ids,
        }
        if not self._root.create_text(
            _manifest_path(self.version + 1), json.dumps(manifest, indent=1)
        ):
            raise ConcurrentUpdateError(
                f"{self._root.path} changed after version {self.version} was read."
            )
        Catalog(self.spark, self._root.path).follow(self._tables)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        retained_folders: list[str],
        prefix: str = "write=",
    ) -> None:
        folder = f"{prefix}{uuid.uuid4().hex}"
        writer = (
            df.sortWithinPartitions(*table.order_by) if table.order_by else df
        ).write.options(**_PARQUET_OPTIONS)
        writer.parquet(
            f"{self._root.path}/{table.name}/{folder}", partitionBy=table.partition_by
        )
        new_folders = [folder]
        if table.partition_by:
            names = self._root.list(f"{table.name}/{folder}")
            new_folders = [
                f"{folder}/{name}"
                for name in names
                if name.startswith(f"{table.partition_by}=")
            ]
        self._enter(table, dict(df.dtypes), retained_folders, new_folders)

    def _enter(
        self,
        table: Table,
        schema: dict[str, str],
        retained_folders: list[str],
        new_folders: list[str],
    ) -> None:
        if retained_folders and schema != self.describe(table)["columns"]:
            raise ValueError(
                f"The columns {schema} are not those of table {table.name}."
            )
        self._tables[table.name] = {
            "columns": schema,
            "partition_by": table.partition_by,
            "folders": retained_folders + new_folders,
        }

    def _merge_appended(self, table: Table) -> None:
        for tier in count():
            by_partition = defaultdict(list)
            for folder in self.folders(table):
                if folder.startswith(f"{_APPEND_SUBDIR}{tier}-"):
                    by_partition[folder.partition("/")[2]].append(folder)
            to_compact = {
                folder
                for group in by_partition.values()
                if len(group) >= _DIRS_PER_TIER
                for folder in group
            }
            if not to_compact:
                return
            retained_folders = [
                folder for folder in self.folders(table) if folder not in to_compact
            ]
            self._write(
                table,
                _cluster_for_write(self._read_folders(table, to_compact), table),
                retained_folders,
                f"{_APPEND_SUBDIR}{tier + 1}-",
            )


class Warehouse:
    """Manages the tables under ``root``, which all executors must be able to access. Defaults to a new scratch path."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or new_scratch_path(spark, "warehouse")
        self._folder = HadoopDirectory(spark, self.root)
        self._updating = threading.Lock()

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self._folder)

    def read(self, table: Table) -> DataFrame:
        """Read the latest published version of a table."""
        return self.snapshot().read(table)

    def register(self, *tables: Table) -> None:
        """Register tables in the session catalog so they can be queried with SQL.

        Registered tables, and views over them, reflect later updates by this application. Call this again to pick up
        another application's updates. A query started during an update may miss its partitions; ``snapshot`` never does.
        """
        snapshot = self.snapshot()
        Catalog(self.spark, self._folder.path).register(
            {table.name: snapshot.describe(table) for table in tables}
        )

    @contextmanager
    def update(self) -> Iterator[Update]:
        """Open a transaction and commit it if the block succeeds. A lock serializes updates across threads."""
        with self._updating:
            update = Update(self.spark, self._folder)
            yield update
            update.publish()

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned directories. A retention job may delete them while no other job is running."""
        snapshot, unused = self.snapshot(), []
        for name in self._folder.list("."):
            active_folders = set(snapshot.folders(Table(name)))
            active_write_folders = {
                folder.partition("/")[0] for folder in active_folders
            }
            for entry in self._folder.list(name):
                if entry in active_write_folders:
                    partitions = (
                        f"{entry}/{child}"
                        for child in self._folder.list(f"{name}/{entry}")
                        if "=" in child
                    )
                    unused += [
                        f"{self.root}/{name}/{path}"
                        for path in partitions
                        if path not in active_folders
                    ]
                elif entry.startswith("write="):
                    unused.append(f"{self.root}/{name}/{entry}")
        return unused


def _manifest_path(version: int) -> str:
    return f"_published/{version:010d}.json"


def _find_latest_version(root: HadoopDirectory) -> int:
    """Find the latest version by exponential search. Versions are contiguous, so this takes O(log n) lookups."""
    upper = 1
    while root.exists(_manifest_path(upper)):
        upper *= 2
    return bisect_left(
        range(1, upper),
        True,
        upper // 2,
        key=lambda version: not root.exists(_manifest_path(version)),
    )


def _cluster_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Cluster rows by partition into evenly sized tasks to avoid small or oversized files."""
    if table.order_by:
        return _repartition_by_range(df, table)
    return (
        df.hint("rebalance", table.partition_by)
        if table.partition_by
        else df.hint("rebalance")
    )


def _repartition_by_range(df: DataFrame, table: Table) -> DataFrame:
    """Range-partition by the table's sort columns.

    Ratios compress poorly, so values that match their formula are shuffled as nulls and recomputed afterwards.
    """
    formulas = {
        name: formula
        for name, formula in table.formulas
        if _formula_matches_type(df, name, formula)
    }
    encoded_cols = {
        name: F.expr(f"if({name} <=> ({sql}), NULL, struct({name}))")
        for name, sql in formulas.items()
    }
    decoded_cols = {
        name: F.expr(f"if({name} IS NULL, {sql}, {name}.{name})")
        for name, sql in formulas.items()
    }
    return repartition_by_range(
        df.withColumns(encoded_cols), table.order_by
    ).withColumns(decoded_cols)


def _formula_matches_type(df: DataFrame, column: str, formula: str) -> bool:
    try:
        stored_field, computed_field = df.selectExpr(column, formula).schema
    except AnalysisException:
        return False
    return stored_field.dataType == computed_field.dataType
