"""Exactly-once sink that writes micro-batches to the warehouse."""

import json
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adlens.warehouse import Update, Warehouse
from adlens.warehouse.folder import HadoopDirectory

Trigger = Mapping[str, object]

# Process all available data, then stop. Pass e.g. {"processingTime": "5 minutes"} to keep running.
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

# Every state partition is checkpointed in every batch, so use few partitions when there are only a few hundred keys.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

# Use RocksDB for state that grows with the data, because the default state store keeps it all on the executor heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = threading.Lock()


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream's checkpoint does not match the batches committed to the warehouse."""


def start_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    write_batch: Callable[[Update, DataFrame], None],
    output_mode: str = "append",
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` once per micro-batch of ``stream_df``, within a warehouse update.

    Spark replays the last batch after a failure. The batch ID is committed atomically with the batch's writes, so an
    already committed batch is skipped. Batch IDs are specific to a checkpoint, so the query ID is committed too, and
    a stream whose checkpoint was lost or replaced fails instead of dropping or duplicating rows.
    """
    checkpoint = f"{warehouse.root}/_streams/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            HadoopDirectory(warehouse.spark, checkpoint).read_text("metadata")
        )["id"]
        with warehouse.update() as update:
            last_batch_id = update.stream_batches.get(name, -1)
            if update.stream_ids.setdefault(
                name, query_id
            ) != query_id or batch_id not in (last_batch_id, last_batch_id + 1):
                raise CheckpointMismatchError(
                    f"{checkpoint} is not the checkpoint that wrote batch {last_batch_id} of {name}. Restore it together with"
                    " the warehouse, or stream into a new warehouse."
                )
            if batch_id > last_batch_id:
                write_batch(update, batch_df)
                update.stream_batches[name] = batch_id
            else:
                # Consume the replayed batch anyway: Spark commits a batch's state only once it has been fully read.
                batch_df.write.format("noop").mode("append").save()

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=checkpoint)


@contextmanager
def starting_with(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings and restore them on exit. Queries started in the block keep a copy of the overrides."""
    with _settings_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            _apply_settings(spark, settings)
            yield
        finally:
            _apply_settings(spark, original_settings)


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
