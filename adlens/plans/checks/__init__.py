"""Data quality jobs for the raw export files, staging tables and fact table."""

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import deliveries, profiling, quality, restatements, validation
from adlens.platforms import GOOGLE
from adlens.sources.tables import InputTables
from adlens.warehouse import Snapshot, Warehouse, mart, staging


def export_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's load status, valid and rejected line counts, and duplicates."""
    return deliveries.export_load_audit(InputTables(spark, data_dir).export_files())


def export_rejected_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine export lines rejected during staging, recording the location and reason so they can be fixed."""
    return staging.quarantine_lines(
        Warehouse(spark, warehouse_dir), InputTables(spark, data_dir).export_files()
    )


def check_export_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty required fields in the raw exports, before staging rejects those lines."""
    return deliveries.check_export_nulls(InputTables(spark, data_dir).export_files())


def validate_unified_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile the stored fact table with staging: row counts, totals, nulls and CTR."""
    return validation.reconcile(
        *mart.read_audit_inputs(_get_or_build_snapshot(spark, data_dir, warehouse_dir))
    )


def audit_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare the stored fact table with staging and report discrepancies by date and platform."""
    return validation.audit_by_day(
        *mart.read_audit_inputs(_get_or_build_snapshot(spark, data_dir, warehouse_dir))
    )


def check_row_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count rows in the stored fact and staging tables. Staging counts plus corrections must equal the fact count."""
    return validation.check_row_counts(
        *mart.read_audit_inputs(_get_or_build_snapshot(spark, data_dir, warehouse_dir))
    )


def check_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sum stored spend and delivery metrics per platform for reconciliation with invoices."""
    return validation.check_totals(
        _get_or_build_snapshot(spark, data_dir, warehouse_dir).read(mart.UNIFIED)
    )


def check_nulls(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the nulls in the stored fact table's required columns."""
    return validation.check_nulls(
        _get_or_build_snapshot(spark, data_dir, warehouse_dir).read(mart.UNIFIED)
    )


def check_ctr(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List stored fact rows whose CTR does not match clicks / impressions. The result should be empty."""
    return validation.check_ctr(
        _get_or_build_snapshot(spark, data_dir, warehouse_dir).read(mart.UNIFIED)
    )


def check_reported_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten largest mismatches between Google's reported CTR and clicks / impressions."""
    return validation.check_reported_ctr(InputTables(spark, data_dir).ads(GOOGLE))


def check_duplicate_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ad groups with multiple rows for a date, and the amounts double-counted by exact duplicates."""
    return quality.check_duplicate_grain(InputTables(spark, data_dir).staging())


def check_metric_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with inconsistent metrics, per platform and rule."""
    return quality.check_metric_consistency(InputTables(spark, data_dir).staging())


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each ad group's missing date ranges, distinguishing outages from pauses."""
    return quality.reporting_gaps(InputTables(spark, data_dir).fact())


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of restatements on each platform's weekly spend, conversions and CPA."""
    inputs = InputTables(spark, data_dir)
    return restatements.restatement_impact(inputs.fact(), inputs.restatements())


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dataset's date range and its platform, campaign and row counts."""
    return profiling.dataset_profile(InputTables(spark, data_dir).fact())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric staging column: nulls, zeros, distinct values, range, mean and dispersion."""
    return profiling.column_profile(InputTables(spark, data_dir).staging())


def _get_or_build_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Snapshot:
    """Return a snapshot to validate, first building the warehouse from the ad tables if it has no fact table."""
    return mart.build_if_absent(
        Warehouse(spark, warehouse_dir), InputTables(spark, data_dir).staging
    ).snapshot()
