"""Exact counting of 64-bit keys, such as passage hashes, that occur in more than one document.

A corpus has hundreds of keys per document, and nearly all are unique, so keys are shuffled as packed arrays rather
than rows. Each shard of documents sends partial counts of its distinct keys ("offers") to hash buckets. Each bucket
aggregates them and returns only the shared keys. Even a hot key is sent to its bucket only once per shard.
"""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.tasks import (
    checkpoint,
    count_shards,
    add_package_to_worker_path,
    find_run_starts,
)

SHARD_BYTES = 4 << 20
_SHARDS_PER_BUCKET = 4

_PACKED_DTYPES = {"keys": np.uint64, "owners": np.int64, "counts": np.uint16}
_PACKED_COLUMNS = "keys binary, owners binary, counts binary"
_MAX_COUNT = np.iinfo(np.uint16).max


class ShardKeys(NamedTuple):
    """The keys of a shard. Key ``i`` belongs to document id ``names[holders[i]]``; ``holders`` must be ascending."""

    keys: np.ndarray
    holders: np.ndarray
    names: np.ndarray


class SharedKeys:
    """Lookup table of a shard's keys that occur in more than one document of the corpus."""

    def __init__(self, key_counts: pa.Table) -> None:
        keys, owners, counts = _unpack_arrays(key_counts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = owners[order]
        self._counts = counts[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the shared keys in ``keys``, with their owners and document counts.

        A key's owner is the smallest id among the documents that contain it. Counts are capped at 65,535.
        """
        positions = np.searchsorted(self._keys, keys)
        indices = np.flatnonzero(positions < len(self._keys))
        indices = indices[self._keys[positions[indices]] == keys[indices]]
        return (
            indices,
            self._owners[positions[indices]],
            self._counts[positions[indices]],
        )


def map_with_shared_keys(
    docs: DataFrame,
    extract_keys: Callable[[pa.Table], ShardKeys],
    map_shard: Callable[[pa.Table, SharedKeys], pa.Table],
    schema: str,
    shard_bytes: int = SHARD_BYTES,
    column: str = "text",
) -> DataFrame:
    """Count ``extract_keys(shard)`` across all shards, then apply ``map_shard(shard, shared_keys)`` to each shard.

    A shard is a table with about ``shard_bytes`` of data in ``column``. Rows with a null ``doc_id`` are dropped.
    """
    add_package_to_worker_path(docs.sparkSession)
    docs = docs.filter("doc_id IS NOT NULL")
    n_shards = count_shards(docs, shard_bytes, column)
    n_buckets = -(-n_shards // _SHARDS_PER_BUCKET)
    shards = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id"), n_shards)).groupBy(
        "shard"
    )
    offers = shards.applyInArrow(
        lambda shard: _offer(extract_keys(shard), shard["shard"][0], n_buckets),
        f"bucket bigint, {_PACKED_COLUMNS}, shard bigint",
    )
    key_counts = checkpoint(
        offers.groupBy("bucket").applyInArrow(
            _aggregate_key_counts, f"shard bigint, {_PACKED_COLUMNS}"
        )
    )
    return shards.cogroup(key_counts.groupBy("shard")).applyInArrow(
        lambda shard, shard_key_counts: map_shard(shard, SharedKeys(shard_key_counts)),
        schema,
    )


def _offer(shard_keys: ShardKeys, shard_id: pa.Scalar, n_buckets: int) -> pa.Table:
    order = np.argsort(shard_keys.keys, kind="stable")
    order = order[find_run_starts(shard_keys.keys[order], shard_keys.holders[order])]
    starts = find_run_starts(shard_keys.keys[order])
    owners = np.minimum.reduceat(shard_keys.names[shard_keys.holders[order]], starts)
    counts = np.minimum(np.diff(starts, append=len(order)), _MAX_COUNT)
    # Sort by document so that adjacent keys have the same owner, which compresses well in the shuffle.
    doc_order = np.argsort(order[starts])
    keys = shard_keys.keys[order[starts][doc_order]]
    buckets = (keys >> np.uint64(32)).astype(np.int64) % n_buckets
    offers = _pack_arrays("bucket", buckets, keys, owners[doc_order], counts[doc_order])
    return offers.append_column("shard", pa.repeat(shard_id, len(offers)))


def _aggregate_key_counts(offers: pa.Table) -> pa.Table:
    keys, owners, counts = _unpack_arrays(offers)
    shard_ids = np.repeat(
        offers["shard"].to_numpy(),
        [blob.as_buffer().size // keys.itemsize for blob in offers["keys"]],
    )
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    shards_per_key = np.diff(starts, append=len(order))
    totals = np.minimum(
        np.add.reduceat(counts[order], starts, dtype=np.int64), _MAX_COUNT
    )
    min_owners = np.minimum.reduceat(owners[order], starts)
    is_shared = totals > 1
    shared_indices = order[np.repeat(is_shared, shards_per_key)]
    min_owners, totals = (
        np.repeat(values[is_shared], shards_per_key[is_shared])
        for values in (min_owners, totals)
    )
    return _pack_arrays(
        "shard", shard_ids[shared_indices], keys[shared_indices], min_owners, totals
    )


def _pack_arrays(
    group_column: str, group_ids: np.ndarray, *arrays: np.ndarray
) -> pa.Table:
    """Return one row per group id, with that group's values from each array serialized as bytes."""
    order = np.argsort(group_ids, kind="stable")
    starts = find_run_starts(group_ids[order])
    columns = {group_column: pa.array(group_ids[order[starts]], pa.int64())}
    for (name, dtype), values in zip(_PACKED_DTYPES.items(), arrays, strict=True):
        values = values[order].astype(dtype, copy=False)
        columns[name] = pa.array(
            [values[a:b].tobytes() for a, b in pairwise([*starts, len(order)])],
            pa.binary(),
        )
    return pa.table(columns)


def _unpack_arrays(table: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(b"".join(table[name].to_pylist()), dtype)
        for name, dtype in _PACKED_DTYPES.items()
    ]
