"""Best-fit packing of documents into training sequences (Ding et al., "Fewer truncations improve language
modeling", 2024).

Only documents longer than a sequence are split. The pieces are hash-partitioned into shards, Spark sorts each shard by
descending length, and a task streams through it, assigning each piece to the fullest sequence that can still fit it.
A shard fills thousands of sequences, so the overhead of leaving about one of them partially filled is negligible.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.tasks import (
    count_shards,
    enumerate_runs,
    select_id_and_text,
    map_text_batches,
)
from adlens.llm.tokens import worker_encoder

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class BestFitPacker:
    """Best-fit bin packer that indexes open sequences by free space in a segment tree.

    Leaf ``r`` stores ``r`` if some sequence has exactly that much free space and 0 otherwise. Internal nodes store the
    maximum of their children. The leaf for the full capacity is always set, since a new sequence can be opened.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._offer(0, capacity)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence and return the sequence index and the piece's offset."""
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        free_space = node - self._leaves
        sequence_idx = self._with_room[free_space].pop()
        if free_space == self._capacity:
            self._offer(sequence_idx + 1, free_space)
        elif not self._with_room[free_space]:
            self._set_leaf(free_space, 0)
        if free_space > length:
            self._offer(sequence_idx, free_space - length)
        return sequence_idx, self._capacity - free_space

    def _offer(self, sequence_idx: int, free_space: int) -> None:
        self._with_room[free_space].append(sequence_idx)
        if not self._tree[self._leaves + free_space]:
            self._set_leaf(free_space, free_space)

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node //= 2


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the pieces into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``,
    ``ids`` (little-endian uint32 values), ``sequence_id`` and ``offset`` (contiguous from 0). The result does not
    depend on row order or partitioning. ``tokenizer_path`` must be readable from every executor.

    A null or empty text produces one piece containing only ``end_id``. All rows are packed, including duplicates and
    rows with a null ``doc_id``. Pieces of equal length are ordered by ``doc_id``. Other columns are ignored, and empty
    input produces an empty result.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one id.")
    docs = select_id_and_text(docs)
    n_shards = count_shards(docs, shard_bytes)
    tokenize_batch = partial(
        _tokenize_into_pieces,
        tokenizer_path=tokenizer_path,
        end_id=end_id,
        capacity=capacity,
    )
    return (
        map_text_batches(docs, tokenize_batch, _PIECE_SCHEMA, batch_bytes=2 << 20)
        .withColumn(
            "shard", F.pmod(F.xxhash64("doc_id", "piece", "ids"), n_shards).cast("int")
        )
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids")
        .mapInArrow(
            partial(_pack_shard, capacity=capacity),
            f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _tokenize_into_pieces(
    batch: pa.RecordBatch, tokenizer_path: str, end_id: int, capacity: int
) -> pa.RecordBatch:
    ids, doc_ends = worker_encoder(tokenizer_path).encode(batch["text"])
    ids = np.insert(ids, doc_ends, end_id).astype("<u4", copy=False)
    doc_lengths = np.diff(doc_ends, prepend=0).astype(np.int64) + 1
    doc_idx, piece_idx = enumerate_runs(-(-doc_lengths // capacity))
    lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
    offsets = (ids.itemsize * np.append(0, lengths.cumsum())).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(doc_idx),
                [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
            ),
        }
    )


def _pack_shard(
    batches: Iterable[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    packer = BestFitPacker(capacity)
    for batch in batches:
        placements = np.array(
            [packer.place(length) for length in batch["length"].to_pylist()]
        ).reshape(-1, 2)
        base_sequence_id = batch["shard"].to_numpy().astype(np.int64) << 32
        yield (
            batch.drop_columns("shard")
            .append_column("sequence_id", pa.array(base_sequence_id + placements[:, 0]))
            .append_column("offset", pa.array(placements[:, 1]))
        )
