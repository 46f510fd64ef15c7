"""Jobs that compute the dashboard's cards, charts and tables."""

from pyspark.sql import DataFrame, SparkSession
from adlens.sources.tables import InputTables
from adlens.warehouse import Warehouse, publishing


def publish_dashboard_extracts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the daily and campaign extracts that feed the dashboard, and return both."""
    fact = InputTables(spark, data_dir).fact()
    return publishing.publish_dashboard_extracts(Warehouse(spark, warehouse_dir), fact)
