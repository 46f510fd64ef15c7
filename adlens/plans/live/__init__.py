"""Streaming jobs. Each processes all available files in the data directory and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.flights import build_flight_report
from adlens.operators.unify import with_row_metrics
from adlens.platforms import GOOGLE, TIKTOK
from adlens.schemas import COMMON_SCHEMA, DELIVERY_METRICS, FACT_GRAIN
from adlens.sources.tables import InputStreams, InputTables
from adlens.streaming import campaigns, exports, restatements, summaries
from adlens.warehouse import Warehouse


def stream_exports_to_unified(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest incoming export files as fact rows with exactly-once semantics, quarantining invalid lines."""
    warehouse = Warehouse(spark, warehouse_dir)
    exports.start_exports_stream(
        InputStreams(spark, data_dir).export_files(), warehouse
    ).awaitTermination()
    return warehouse.read(exports.STREAMED_FACT).select(
        "file_id", "line_no", *COMMON_SCHEMA
    )


def stream_daily_channel_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update each platform's daily metrics, including late-arriving data for old dates."""
    warehouse = Warehouse(spark, warehouse_dir)
    summaries.start_daily_summary_stream(
        InputStreams(spark, data_dir).fact(), warehouse
    ).awaitTermination()
    return warehouse.read(summaries.LIVE_DAILY_SUMMARY)


def stream_trailing_week_kpis(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain each platform's spend, conversions and efficiency metrics over a sliding seven-day window."""
    warehouse = Warehouse(spark, warehouse_dir)
    summaries.start_trailing_weeks_stream(
        InputStreams(spark, data_dir).fact(), warehouse
    ).awaitTermination()
    return warehouse.read(summaries.LIVE_TRAILING_WEEKS)


def stream_halo_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Combine the TikTok and Google brand search streams by date, regardless of arrival order."""
    warehouse = Warehouse(spark, warehouse_dir)
    fact_stream = InputStreams(spark, data_dir).fact(GOOGLE, TIKTOK)
    summaries.start_halo_daily_stream(fact_stream, warehouse).awaitTermination()
    return warehouse.read(summaries.LIVE_HALO)


def stream_restatement_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest restatement per ad group and date, regardless of arrival order."""
    warehouse = Warehouse(spark, warehouse_dir)
    restatement_stream = InputStreams(spark, data_dir).restatements()
    restatements.start_restatement_upsert_stream(
        restatement_stream, warehouse
    ).awaitTermination()
    latest_df = with_row_metrics(warehouse.read(restatements.LATEST_RESTATEMENTS))
    return latest_df.select(
        *FACT_GRAIN,
        "restatement_id",
        "campaign_name",
        "ad_group_name",
        *DELIVERY_METRICS,
        "cpa"
    )


def stream_restatement_lateness(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Monitor restatement lag per platform, ignoring redelivered duplicates."""
    warehouse = Warehouse(spark, warehouse_dir)
    restatement_stream = InputStreams(spark, data_dir).restatements()
    restatements.start_restatement_lateness_stream(
        restatement_stream, warehouse
    ).awaitTermination()
    return warehouse.read(restatements.RESTATEMENT_LATENESS).select(
        "received_date",
        "platform",
        "restatements",
        "avg_lag_days",
        "max_lag_days",
        "over_week",
    )


def stream_target_cpa_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for campaigns whose weekly spend exceeds the amount allowed by their target CPA."""
    warehouse = Warehouse(spark, warehouse_dir)
    fact_stream = InputStreams(spark, data_dir).fact()
    targets_df = InputTables(spark, data_dir).cpa_targets()
    campaigns.start_target_cpa_alerts_stream(
        fact_stream, targets_df, warehouse
    ).awaitTermination()
    return warehouse.read(campaigns.TARGET_CPA_ALERTS)


def stream_campaign_flights(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize each campaign's spend into flights, merging flights when a late-arriving row closes a gap."""
    warehouse = Warehouse(spark, warehouse_dir)
    campaigns.start_campaign_flights_stream(
        InputStreams(spark, data_dir).fact(), warehouse
    ).awaitTermination()
    return build_flight_report(warehouse.read(campaigns.CAMPAIGN_FLIGHTS))
