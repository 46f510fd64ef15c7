"""Shared operator helpers for running Python on bounded batches and checkpointing intermediate results."""

from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.session import materialize

# Per-row overhead added to the text size, so that a table of empty texts is still split.
_ROW_BYTES = 64

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's driver-side location to the workers' PYTHONPATH, so an uninstalled checkout works."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(":"),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = ":".join(dict.fromkeys(filter(None, paths)))


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    column: str = "text",
    batch_bytes: int = 1 << 20,
) -> DataFrame:
    """Apply ``func`` to batches with about ``batch_bytes`` of ``column`` data. Oversized rows are never split."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (
                pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
                + _ROW_BYTES
            )
            starts = find_run_starts((sizes.cumsum() - sizes) // batch_bytes)
            for start, length in zip(
                starts, np.diff(starts, append=len(batch)), strict=True
            ):
                yield func(batch.slice(start, length))
                pa.default_memory_pool().release_unused()

    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "coalesce(text, '') AS text"
    )


def count_shards(docs: DataFrame, shard_bytes: int, column: str = "text") -> int:
    """Return the number of shards of about ``shard_bytes`` needed to hold ``column`` (at least one)."""
    total_bytes = docs.agg(
        F.sum(F.zeroifnull(F.octet_length(column)).cast("long") + _ROW_BYTES)
    ).first()[0]
    return -(-(total_bytes or 1) // shard_bytes)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and have Spark delete its upstream shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any of the equal-length arrays changes value, including index 0."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_start)


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and offset within that run, given the lengths of consecutive runs."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - (lengths.cumsum() - lengths)[run_indices],
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to unsigned 64-bit values. Chain hashes with ``mix_hashes(acc + next_hash)``."""
    hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes
