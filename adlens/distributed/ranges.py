"""Range partitioning for wide tables that shuffles compressed columnar blocks instead of individual rows.

A row is several times larger in a shuffle than in a Parquet file. To reduce shuffle size, each task encodes its rows
as one Parquet block per range, and Spark shuffles the blocks.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_RANGE = 500_000

_SAMPLES_PER_RANGE = 100
_MIN_SAMPLES_PER_RANGE = 8
_RANGES_PER_PASS = 1024
_BYTES_PER_CHUNK = 64 << 20
_ORIGIN = "_origin"


def repartition_by_range(
    rows: DataFrame, key: Sequence[str], rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Repartition ``rows`` into ascending ``key`` ranges. Key columns must be dates, integers or strings.

    The partition count scales with the row count so that each partition can be sorted in memory. Sampling the range
    boundaries takes an extra scan of the key columns and affects only partition balance.
    """
    # Use the source partition ID as the last range key, so that even a single hot key can be split.
    tagged_df = rows.withColumn(_ORIGIN, F.spark_partition_id())
    sample = (
        tagged_df.select(*key, _ORIGIN)
        .sample(min(1.0, _SAMPLES_PER_RANGE / rows_per_range), seed=0)
        .toArrow()
    )
    min_ranges = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        len(sample) // _MIN_SAMPLES_PER_RANGE,
    )
    num_ranges = max(-(-len(sample) // _SAMPLES_PER_RANGE), min_ranges)
    if num_ranges < 2:
        return rows.repartitionByRange(*key, F.spark_partition_id())

    sort_indices = pc.sort_indices(
        sample,
        [(name, "ascending") for name in sample.column_names],
        null_placement="at_start",
    )
    bounds = sample.take(
        sort_indices.take(np.arange(1, num_ranges) * len(sample) // num_ranges)
    )
    # With many ranges, partition in coarse-to-fine passes, because tiny blocks compress poorly.
    strides = [1]
    while strides[0] * _RANGES_PER_PASS < num_ranges:
        strides.insert(0, strides[0] * int(_RANGES_PER_PASS**0.5))
    for stride in strides:
        tagged_df = _repartition_by_bounds(
            tagged_df, bounds.take(np.arange(stride - 1, len(bounds), stride))
        )
    return tagged_df.drop(_ORIGIN)


def _repartition_by_bounds(rows: DataFrame, bounds: pa.Table) -> DataFrame:
    """Repartition so that each row's partition ID is the number of ``bounds`` less than or equal to its key.

    The helpers are nested so that they are pickled by value and executors do not need to import this module.
    """
    sort_keys = [(name, "ascending") for name in bounds.column_names]

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _BYTES_PER_CHUNK:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.Table.from_batches(buffer)

    def should_dictionary_encode(values: pa.ChunkedArray) -> bool:
        num_changes = pc.sum(pc.not_equal(values[1:], values[:-1]), min_count=0)
        return 2 * pc.count_distinct(values).as_py() < num_changes.as_py()

    def encode_block(block: pa.Table) -> bytes:
        sink, encodings = pa.BufferOutputStream(), {}
        for field in block.schema:
            if pa.types.is_int64(field.type):
                encodings[field.name] = "BYTE_STREAM_SPLIT"
            elif pa.types.is_string(field.type) and not should_dictionary_encode(
                block[field.name]
            ):
                encodings[field.name] = "DELTA_BYTE_ARRAY"
        pq.write_table(
            block,
            sink,
            compression="zstd",
            compression_level=7,
            column_encoding=encodings,
            use_dictionary=[
                name for name in block.column_names if name not in encodings
            ],
            write_statistics=False,
        )
        return sink.getvalue().to_pybytes()

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            keys = chunk.select(bounds.column_names)
            bounds_and_keys = pa.concat_tables([bounds.cast(keys.schema), keys])
            sort_indices = (
                pc.sort_indices(bounds_and_keys, sort_keys, null_placement="at_start")
                .to_numpy()
                .astype(np.int64)
            )
            for range_id, indices in enumerate(
                np.split(
                    sort_indices - len(bounds),
                    np.flatnonzero(sort_indices < len(bounds)),
                )
            ):
                if len(row_indices := indices[indices >= 0]):
                    block = pa.array(
                        [encode_block(chunk.take(row_indices))], binary_type
                    )
                    yield pa.record_batch(
                        {"range": pa.array([range_id], pa.int32()), "block": block}
                    )

    def deserialize_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                yield from pq.ParquetFile(block.as_buffer()).iter_batches(
                    10_000, use_threads=False
                )

    use_large_types = (
        rows.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower()
        == "true"
    )
    binary_type = pa.large_binary() if use_large_types else pa.binary()
    blocks_df = rows.mapInArrow(serialize_blocks, "range int, block binary")
    return blocks_df.repartitionById(len(bounds) + 1, "range").mapInArrow(
        deserialize_blocks, rows.schema
    )
