"""Warehouse load jobs: staging, fact table builds, incremental loads, restatements and CSV export."""

from pyspark.sql import DataFrame, SparkSession

from adlens.functions.frames import stack
from adlens.platforms import FACEBOOK, GOOGLE, TIKTOK, Platform
from adlens.schemas import COMMON_SCHEMA
from adlens.session import materialize, new_scratch_path
from adlens.sources.csv_files import export_fact_csv
from adlens.sources.tables import InputTables
from adlens.warehouse import Warehouse, corrections, mart, staging

_STAGE_SUMMARY_SQL = """
    SELECT :stage AS stage, date, platform, row_count, impressions, clicks, spend, conversions, cpa, video_views,
           conversion_value
    FROM v_daily_channel_summary
    FULL JOIN (SELECT date, platform, count(*) AS row_count FROM unified_ad_performance GROUP BY ALL)
    USING (date, platform)"""


def load_facebook_exports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the Facebook exports, quarantine invalid records, and return the staging table."""
    return _load_exports(spark, data_dir, warehouse_dir, FACEBOOK)


def load_google_exports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the Google exports, quarantine invalid records, and return the staging table."""
    return _load_exports(spark, data_dir, warehouse_dir, GOOGLE)


def load_tiktok_exports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the TikTok exports, quarantine invalid records, and return the staging table."""
    return _load_exports(spark, data_dir, warehouse_dir, TIKTOK)


def normalize_facebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map Facebook staging rows to the fact schema, renaming ad sets to ad groups."""
    return InputTables(spark, data_dir).fact(FACEBOOK)


def normalize_google(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map Google staging rows to the fact schema, renaming cost to spend and recomputing the ratios."""
    return InputTables(spark, data_dir).fact(GOOGLE)


def normalize_tiktok(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map TikTok staging rows to the fact schema, including video quartile and engagement metrics."""
    return InputTables(spark, data_dir).fact(TIKTOK)


def unified_ad_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all platforms' staging rows into the 28-column fact table without persisting it."""
    return InputTables(spark, data_dir).fact()


def build_unified_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the stored fact table from the three ad tables and all stored loads and restatements."""
    warehouse = Warehouse(spark, warehouse_dir)
    mart.rebuild(warehouse, InputTables(spark, data_dir).staging())
    return warehouse.read(mart.UNIFIED)


def build_warehouse_from_exports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the CSV exports, build and validate the fact table, publish views, and return the platform summary."""
    mart.build_from_exports(
        Warehouse(spark, warehouse_dir), InputTables(spark, data_dir).export_files()
    )
    return spark.table("v_platform_summary")


def append_exports_incrementally(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new exports to the fact table, building it first if missing, and return the daily summary."""
    inputs = InputTables(spark, data_dir)
    warehouse = mart.build_if_absent(Warehouse(spark, warehouse_dir), inputs.staging)
    return mart.append_exports(warehouse, inputs.export_files())


def merge_restatements(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert restatements into the fact table, building it first if missing, and return its rows."""
    inputs = InputTables(spark, data_dir)
    warehouse = mart.build_if_absent(Warehouse(spark, warehouse_dir), inputs.staging)
    mart.merge_restatements(warehouse, inputs.restatements())
    snapshot = warehouse.snapshot()
    return corrections.with_restatement_ids(
        snapshot, snapshot.read(mart.UNIFIED)
    ).select(*COMMON_SCHEMA, "restatement_id")


def maintain_live_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build, append to, restate and rebuild a warehouse, and return a summary of its views after each stage."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def summarize_stage(stage: str) -> DataFrame:
        return materialize(spark.sql(_STAGE_SUMMARY_SQL, args={"stage": stage}))

    mart.rebuild(warehouse, inputs.staging())
    mart.publish_views(warehouse)
    built = summarize_stage("built")
    mart.load_exports(warehouse, inputs.export_files())
    appended = summarize_stage("appended")
    mart.merge_restatements(warehouse, inputs.restatements())
    corrected = summarize_stage("corrected")
    mart.rebuild(warehouse)
    return stack([built, appended, corrected, summarize_stage("rebuilt")])


def export_unified_csv(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Write the fact table to a new directory as CSV files with headers, and return the rows read back."""
    return export_fact_csv(
        InputTables(spark, data_dir).fact(),
        csv_dir or new_scratch_path(spark, "unified-csv"),
    )


def _load_exports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, only: Platform
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    mart.load_exports(warehouse, InputTables(spark, data_dir).export_files(), only)
    return warehouse.read(staging.staging_table(only))
