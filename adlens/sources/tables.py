"""Readers for the input tables in a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adlens import schemas
from adlens.operators.unify import unify
from adlens.platforms import PLATFORMS, Platform

FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class InputTables:
    """Batch reader for the tables in a data directory, using explicit schemas."""

    spark: SparkSession
    folder: str

    def ads(self, platform: Platform) -> DataFrame:
        """Read one platform's staging table with its source schema."""
        return self._read(platform.table, platform.layout)

    def staging(self, *platforms: Platform) -> dict[str, DataFrame]:
        """Return the staging tables of the given platforms (all by default), keyed by platform name."""
        return {
            platform.name: self.ads(platform) for platform in platforms or PLATFORMS
        }

    def fact(self, *platforms: Platform) -> DataFrame:
        """Derive the unified fact rows of the given platforms (all by default) without persisting them."""
        return unify(self.staging(*platforms))

    def export_files(self) -> DataFrame:
        return self._read("export_files", schemas.EXPORT_FILES_SCHEMA)

    def restatements(self) -> DataFrame:
        return self._read("ad_restatements", schemas.RESTATEMENTS_SCHEMA)

    def cpa_targets(self) -> DataFrame:
        return self._read("cpa_targets", schemas.CPA_TARGETS_SCHEMA)

    def budget_scenarios(self) -> DataFrame:
        return self._read("budget_scenarios", schemas.BUDGET_SCENARIOS_SCHEMA)

    def regional_daily(self) -> DataFrame:
        return self._read("regional_daily", schemas.REGIONAL_DAILY_SCHEMA)

    def holdout_tests(self) -> DataFrame:
        return self._read("holdout_tests", schemas.HOLDOUT_TESTS_SCHEMA)

    def _read(self, table: str, schema: schemas.Schema) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(
            f"{self.folder}/{table}.parquet"
        )


@dataclass(frozen=True)
class InputStreams(InputTables):
    """Streaming reader for the input tables that picks up every file added to a table's directory.

    A backlog is processed in batches of ``max_files_per_batch`` per table, so a failure loses only one batch's work.
    """

    max_files_per_batch: int = FILES_PER_BATCH

    def _read(self, table: str, schema: schemas.Schema) -> DataFrame:
        reader = self.spark.readStream.schema(schemas.to_ddl(schema))
        reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        # By default the file source ignores files over a week older than the latest, which could skip backfills.
        reader = reader.option("maxFileAge", "36500d")
        # The file source rejects a plain path to a single file, but accepts a glob that matches only that file.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")
