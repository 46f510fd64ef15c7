"""Streaming ingestion of export files into fact rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adlens.sources import exports
from adlens.streaming.sink import AVAILABLE_NOW, Trigger, start_stream
from adlens.warehouse import Route, Table, Update, Warehouse
from adlens.warehouse.intake import IngestionLog

STREAMED_FACT = Table("streamed_ad_performance")
INGESTION_LOG = IngestionLog("streamed")


def start_exports_stream(
    files: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append valid lines to ``STREAMED_FACT``, with all fact and lineage columns, and quarantine the rest."""

    def load_batch(update: Update, batch: DataFrame) -> None:
        INGESTION_LOG.load(
            update, batch, [Route(STREAMED_FACT, "true", exports.fact_column_exprs())]
        )

    return start_stream(
        STREAMED_FACT.name, files, warehouse, load_batch, trigger=trigger
    )
