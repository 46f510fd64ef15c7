"""Syncs warehouse tables to the Spark catalog, so that registered tables and views reflect every update.

Each table is registered as an external table whose partitions are its current directories. Spark resolves them at
query time. Dropping an external partition or table does not delete its files.
"""

import hashlib
from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from adlens.schemas import to_ddl
from adlens.session import new_scratch_path


class Catalog:
    """The catalog database for the warehouse at ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root
        self.database = f"adlens_{hashlib.sha256(root.encode()).hexdigest()[:16]}"

    def register(self, tables: Mapping[str, dict]) -> None:
        """Register each table and create a temporary view of the same name, replacing any from another warehouse."""
        # Use a scratch location for the database, because dropping a database deletes its directory.
        location = _quote_literal(new_scratch_path(self._spark, "database"))
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}"
        )
        for name, metadata in tables.items():
            self._mirror(name, metadata)
            columns = ", ".join(metadata["columns"])
            self._spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT {columns} FROM {self.database}.{name}"
            )

    def follow(self, tables: Mapping[str, dict]) -> None:
        """Sync the schema and partitions of the given tables, skipping any that are not registered."""
        if self._spark.catalog.databaseExists(self.database):
            for name, metadata in tables.items():
                if self._spark.catalog.tableExists(f"{self.database}.{name}"):
                    self._mirror(name, metadata)

    def _mirror(self, name: str, metadata: dict) -> None:
        sql = self._spark.sql
        qualified_name = f"{self.database}.{name}"
        columns = {**metadata["columns"], "write": "string"}
        if (
            not self._spark.catalog.tableExists(qualified_name)
            or dict(self._spark.table(qualified_name).dtypes) != columns
        ):
            partition_columns = ", ".join(
                filter(None, ["write", metadata.get("partition_by")])
            )
            storage_clauses = f"PARTITIONED BY ({partition_columns}) LOCATION {_quote_literal(f'{self._root}/{name}')}"
            sql(f"DROP TABLE IF EXISTS {qualified_name}")
            sql(
                f"CREATE TABLE {qualified_name} ({to_ddl(columns)}) USING parquet {storage_clauses}"
            )

        registered_partitions = {
            partition
            for (partition,) in sql(f"SHOW PARTITIONS {qualified_name}").collect()
        }
        if stale_partitions := registered_partitions - set(metadata["folders"]):
            sql(
                f"ALTER TABLE {qualified_name} DROP {', '.join(_to_partition_specs(stale_partitions))}"
            )
        if new_partitions := set(metadata["folders"]) - registered_partitions:
            sql(
                f"ALTER TABLE {qualified_name} ADD {' '.join(_to_partition_specs(new_partitions))}"
            )


def _to_partition_specs(paths: Iterable[str]) -> list[str]:
    """Convert partition paths like ``a=1/b=2`` to specs like ``PARTITION (a='1', b='2')``."""
    return [
        "PARTITION (" + path.replace("=", "='").replace("/", "', ") + "')"
        for path in paths
    ]


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
