"""Blocking for the similarity join: separate dissimilar documents without pairwise comparisons or false negatives.

A set of ``n`` shingles differs from a similar set in at most ``slack(n)`` shingles. If the hash range is split into
``m >= 2 * slack(n)`` partitions, two similar sets match exactly in more than half of them (Deng et al., "An efficient
partition based method for exact set similarity joins", 2015). The contents of each partition form a signature, and
two prefix filters reduce the number of signatures to consider:

1. Each document emits signatures for its ``slack + 1 + m/4`` largest partitions. Similar documents share over ``m/4``.
2. It then skips the ``m/4`` signatures most frequent in the corpus, such as those from boilerplate. Similar documents
   still share at least one, and both record its owner (the smallest id with that signature) in ``partners``.

Documents with identical sets are deduplicated in the same pass, and only the one with the smallest id is joined.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adlens.llm.census import ShardKeys, SharedKeys, map_with_shared_keys
from adlens.llm.jaccard.shingles import Overlaps, build_shingle_sets, unpack_sets
from adlens.llm.tasks import (
    enumerate_runs,
    select_id_and_text,
    map_text_batches,
    find_run_starts,
    mix_hashes,
)

_PROFILE_SCHEMA = "doc_id bigint, n_shingles bigint, representative bigint, partners array<bigint>, shingles binary"


def profile_documents(
    docs: DataFrame, width: int, threshold: Fraction, shard_bytes: int
) -> DataFrame:
    """Return one row per document with ``n_shingles`` and ``representative``, the smallest id with an identical set.

    Representatives with candidate matches also include ``shingles`` and ``partners``. Any two similar representatives
    are connected through ``partners``.
    """
    profiles = map_with_shared_keys(
        select_id_and_text(docs),
        lambda shard: _Shard(shard, width, threshold).keys(),
        lambda shard, shared_keys: _Shard(shard, width, threshold).profiles(
            shared_keys
        ),
        _PROFILE_SCHEMA,
        shard_bytes,
    )
    null_id_profiles = map_text_batches(
        select_id_and_text(docs).filter("doc_id IS NULL"),
        lambda batch: pa.record_batch(
            {"n_shingles": build_shingle_sets(batch["text"], width)[1]}
        ),
        "n_shingles bigint",
    )
    return profiles.unionByName(null_id_profiles, allowMissingColumns=True)


def drop_isolated_documents(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop ``(region, doc_id, shingles)`` rows that share too few shingles with their region to reach the threshold.

    Counting every shingle is too expensive corpus-wide, but within a region it prunes documents that share only a
    template.
    """

    def extract_keys(shard: pa.Table) -> ShardKeys:
        sets = unpack_sets(shard["shingles"])
        row_indices = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])
        region_hashes = shard["region_hash"].to_numpy().view(np.uint64)
        return ShardKeys(
            np.concatenate(sets) ^ region_hashes[row_indices],
            row_indices,
            shard["doc_id"].to_numpy(),
        )

    def filter_candidates(shard: pa.Table, shared_keys: SharedKeys) -> pa.Table:
        keys, row_indices, _ = extract_keys(shard)
        n_shared = np.bincount(
            row_indices[shared_keys.find(keys)[0]], minlength=len(shard)
        )
        upper_bound = Overlaps(common=n_shared, union=np.bincount(row_indices))
        return shard.drop_columns(["region_hash", "shard"]).filter(
            upper_bound.reach(threshold)
        )

    hashed = members.selectExpr("*", "xxhash64(region) AS region_hash")
    return map_with_shared_keys(
        hashed,
        extract_keys,
        filter_candidates,
        members.schema.toNullable().toDDL(),
        column="shingles",
    )


class _Signatures(NamedTuple):
    """The signatures emitted for one partitioning, their document indices, and how many each document may skip."""

    keys: np.ndarray
    docs: np.ndarray
    spare: np.ndarray


class _Shard:
    def __init__(self, docs: pa.Table, width: int, threshold: Fraction) -> None:
        self._ids = docs["doc_id"].to_numpy()
        self._threshold = threshold
        self._shingles, self._sizes = build_shingle_sets(
            docs["text"].combine_chunks(), width
        )
        self._filled = np.flatnonzero(self._sizes)
        # Use two independent digests per set so that a single hash collision cannot merge different documents.
        self._digests = [
            _sum_hashes_by_run(
                mix_hashes(self._shingles ^ np.uint64(salt)), self._sizes[self._filled]
            )
            for salt in (1, 2)
        ]
        # Pairs match under the smaller document's partitioning, so cover all levels down to the smallest possible match.
        max_bits = self._part_bits(self._sizes)
        min_bits = self._part_bits(
            -(-self._sizes * threshold.numerator // threshold.denominator)
        )
        self._cuttings = [
            self._sign(
                max_bits - offset, (max_bits - offset >= min_bits) & (self._sizes > 0)
            )
            for offset in range((max_bits - min_bits).max() + 1)
        ]

    def keys(self) -> ShardKeys:
        keys = np.concatenate(
            [*self._digests, *(signatures.keys for signatures in self._cuttings)]
        )
        doc_indices = np.concatenate(
            [
                self._filled,
                self._filled,
                *(signatures.docs for signatures in self._cuttings),
            ]
        )
        order = np.argsort(doc_indices, kind="stable")
        return ShardKeys(keys[order], doc_indices[order], self._ids)

    def profiles(self, shared_keys: SharedKeys) -> pa.Table:
        representatives = self._representatives(shared_keys)
        is_canonical = np.zeros(len(self._ids), bool)
        order = np.lexsort((self._digests[0], self._ids[self._filled]))
        is_canonical[
            self._filled[
                order[
                    find_run_starts(
                        self._digests[0][order], self._ids[self._filled][order]
                    )
                ]
            ]
        ] = True
        is_canonical &= representatives == self._ids

        pairs = np.concatenate(
            [
                self._rare_owners(signatures, shared_keys, is_canonical)
                for signatures in self._cuttings
            ]
        )
        doc_indices, owners = pairs[np.lexsort(pairs.T[::-1])].T
        unique_indices = find_run_starts(doc_indices, owners)
        n_partners = np.bincount(doc_indices[unique_indices], minlength=len(self._ids))
        sets = np.split(self._shingles, self._sizes.cumsum()[:-1])
        return pa.table(
            {
                "doc_id": self._ids,
                "n_shingles": self._sizes,
                "representative": representatives,
                "partners": pa.ListArray.from_arrays(
                    np.append(0, n_partners.cumsum()), owners[unique_indices]
                ),
                "shingles": pa.array(
                    [
                        hashes.tobytes() if n else None
                        for hashes, n in zip(sets, n_partners, strict=True)
                    ],
                    pa.binary(),
                ),
            }
        )

    def _slack(self, sizes: np.ndarray) -> np.ndarray:
        return (
            sizes
            * (self._threshold.denominator - self._threshold.numerator)
            // self._threshold.numerator
        )

    def _part_bits(self, sizes: np.ndarray) -> np.ndarray:
        return np.ceil(np.log2(self._slack(sizes) + 1)).astype(np.int64) + 1

    def _sign(self, bits: np.ndarray, doc_mask: np.ndarray) -> _Signatures:
        """Build signatures by splitting each selected sorted set into ``2 ** bits`` partitions by hash prefix."""
        n_parts = np.where(doc_mask, 1 << np.maximum(bits, 0), 0)
        shingles = self._shingles[np.repeat(doc_mask, self._sizes)]
        sizes = self._sizes * doc_mask
        part_ids = (shingles >> np.repeat((64 - bits).astype(np.uint64), sizes)).astype(
            np.int64
        )
        part_sizes = np.bincount(
            part_ids + np.repeat(n_parts.cumsum() - n_parts, sizes),
            minlength=n_parts.sum(),
        )

        doc_indices, positions = enumerate_runs(n_parts)
        keys = mix_hashes(
            _sum_hashes_by_run(shingles, part_sizes)
            + (n_parts[doc_indices] + positions).astype(np.uint64)
        )
        largest_first = np.argsort((doc_indices << 32) - part_sizes, kind="stable")
        selected = largest_first[
            positions <= (self._slack(self._sizes) + n_parts // 4)[doc_indices]
        ]
        return _Signatures(keys[selected], doc_indices[selected], n_parts // 4)

    def _representatives(self, shared_keys: SharedKeys) -> np.ndarray:
        first_ids = self._ids.copy()
        second_ids = self._ids.copy()
        for min_ids, digests in zip(
            (first_ids, second_ids), self._digests, strict=True
        ):
            matches, owners, _ = shared_keys.find(digests)
            min_ids[self._filled[matches]] = owners
        return np.where(first_ids == second_ids, first_ids, self._ids)

    def _rare_owners(
        self, signatures: _Signatures, shared_keys: SharedKeys, is_canonical: np.ndarray
    ) -> np.ndarray:
        """Pair each canonical document's index with the owners of its shared signatures, skipping the most frequent."""
        keys = signatures.keys[is_canonical[signatures.docs]]
        key_docs = signatures.docs[is_canonical[signatures.docs]]
        matches, owners, counts = shared_keys.find(keys)
        frequent_first = np.lexsort(
            (keys[matches], -counts.astype(np.int64), key_docs[matches])
        )
        doc_indices, ranks = enumerate_runs(
            np.bincount(key_docs[matches], minlength=len(self._ids))
        )
        is_rare = ranks >= signatures.spare[doc_indices]
        return np.column_stack([doc_indices[is_rare], owners[frequent_first[is_rare]]])


def _sum_hashes_by_run(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each run of hashes, wrapping on overflow. Empty runs sum to 0."""
    prefix_sums = np.append(np.uint64(0), hashes.cumsum())
    ends = lengths.cumsum()
    return prefix_sums[ends] - prefix_sums[ends - lengths]
