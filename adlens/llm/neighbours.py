"""Approximate nearest neighbour search by inner product, using forests of random-projection trees.

Vectors are hash-partitioned into shards of bounded size, with one forest per shard. A query traverses all trees of a
forest through one priority queue, always expanding the branch with the smallest split-margin penalty. Vectors in the
visited leaves are then scored exactly. Queries are sent to the shards in blocks, and each shard returns only its top k.

The number of leaves to probe depends on the data, so each forest measures its recall against brute force on a sample
of its vectors and stores the probe count that meets the target.
"""

import heapq
import io
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.frames import aggregate
from adlens.llm.tasks import (
    checkpoint,
    enumerate_runs,
    add_package_to_worker_path,
    find_run_starts,
)

_PART_BYTES = 1 << 20
_CALIBRATION_QUERIES = 100
_MAX_BROADCAST_LENGTHS = 100_000


@dataclass(frozen=True, eq=False)
class Forest:
    """Balanced trees over the distinct ``points`` of a shard. Node ``n`` has children ``2n`` and ``2n + 1``.

    Point ``p`` maps to ``ids[id_bounds[p]:id_bounds[p + 1]]``. Leaf ``l`` of tree ``t`` holds the points
    ``layouts[t, leaf_bounds[l]:leaf_bounds[l + 1]]``.
    """

    points: np.ndarray
    ids: np.ndarray
    id_bounds: np.ndarray
    normals: np.ndarray
    cuts: np.ndarray
    layouts: np.ndarray
    leaf_bounds: np.ndarray

    @classmethod
    def grow(
        cls, ids: np.ndarray, vectors: np.ndarray, trees: int, leaf_size: int, seed: int
    ) -> Self:
        order = np.lexsort((ids, *vectors.T))
        starts = find_run_starts(*vectors[order].T)
        points = vectors[order[starts]]
        n_leaves = 1 << ((len(points) - 1) // leaf_size).bit_length()
        leaf_bounds = np.arange(n_leaves + 1) * len(points) // n_leaves
        unit_points = _project_to_unit_sphere(points)
        rng = np.random.default_rng(seed)
        tree_arrays = zip(
            *(_build_tree(unit_points, leaf_bounds, rng) for _ in range(trees)),
            strict=True,
        )
        return cls(
            points,
            ids[order],
            np.append(starts, len(ids)),
            *map(np.stack, tree_arrays),
            leaf_bounds,
        )

    @classmethod
    def from_bytes(cls, serialized: bytes) -> Self:
        forest = cls(**np.load(io.BytesIO(serialized)))
        return replace(
            forest,
            points=forest.points.astype(np.float64),
            normals=forest.normals.astype(np.float32),
        )

    def to_bytes(self) -> bytes:
        """Serialize the arrays, downcasting them where it is lossless."""
        with np.errstate(over="ignore"):
            points_f32 = self.points.astype(np.float32)
        downcast = replace(
            self,
            points=points_f32 if (points_f32 == self.points).all() else self.points,
            normals=self.normals.astype(np.float16),
            layouts=self.layouts.astype(np.min_scalar_type(len(self.points))),
        )
        np.savez(buffer := io.BytesIO(), **vars(downcast))
        return buffer.getvalue()

    @cached_property
    def _trees(self) -> list[tuple[list[np.ndarray], list[float], list[np.ndarray]]]:
        """Each tree's normals, split thresholds and leaves as lists, which are much faster to index than arrays."""
        return [
            (
                list(normals),
                thresholds.tolist(),
                np.split(layout.astype(np.intp), self.leaf_bounds[1:-1]),
            )
            for normals, thresholds, layout in zip(
                self.normals, self.cuts, self.layouts, strict=True
            )
        ]

    @cached_property
    def _lifted(self) -> np.ndarray:
        return _project_to_unit_sphere(self.points)

    def leaves(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the point indices of every leaf across all trees, in best-first order."""
        query_dot = _project_to_unit_sphere(query[None])[0].dot
        n_trees, n_leaves = self.cuts.shape
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            penalty, tree, node = heapq.heappop(queue)
            normals, thresholds, leaves = self._trees[tree]
            while node < n_leaves:
                margin = float(query_dot(normals[node])) - thresholds[node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (penalty + margin * margin, tree, node ^ 1))
            yield leaves[node - n_leaves]

    def probes_for(self, recall: float, k: int) -> int:
        """Estimate how many leaves to probe to reach the target recall@k, using sampled points as queries."""
        sample = np.random.default_rng(0).permutation(len(self.points))[
            :_CALIBRATION_QUERIES
        ]
        probe_counts = []
        for point in sample:
            scores = self.points @ self.points[point]
            nearest = np.argpartition(-scores, min(k, len(scores) - 1))[: k + 1]
            missing = np.zeros(len(scores), bool)
            missing[nearest[nearest != point]] = True
            expected_len = len(probe_counts) + missing.sum()
            for probes, leaf in enumerate(self.leaves(self.points[point]), start=1):
                probe_counts += [probes] * np.count_nonzero(missing[leaf])
                missing[leaf] = False
                if len(probe_counts) == expected_len:
                    break
        return max(
            len(self.cuts),
            int(np.quantile(probe_counts or [0], recall, method="higher")),
        )

    def nearest(
        self, query: np.ndarray, k: int, probes: int, without: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` vectors in the probed leaves, excluding id ``without``."""
        leaves = self.leaves(query)
        visited = np.zeros(len(self.points), bool)
        while np.count_nonzero(visited) <= k and (
            leaf_batch := list(islice(leaves, probes))
        ):
            visited[np.concatenate(leaf_batch)] = True
        candidates = self._contenders(np.flatnonzero(visited), query, k + 1)
        scores = np.einsum("ij,j->i", self.points[candidates], query)
        top_mask = ~(scores < np.sort(scores)[-(k + 1) :][0])
        candidates = candidates[top_mask]
        scores = scores[top_mask]

        candidate_idx, id_offsets = enumerate_runs(
            np.minimum(
                self.id_bounds[candidates + 1] - self.id_bounds[candidates], k + 1
            )
        )
        ids = self.ids[self.id_bounds[candidates][candidate_idx] + id_offsets]
        scores = scores[candidate_idx]
        ranked = np.lexsort((ids, -scores))
        ranked = ranked[ids[ranked] != without][:k]
        return ids[ranked], scores[ranked]

    def _contenders(
        self, candidates: np.ndarray, query: np.ndarray, k: int
    ) -> np.ndarray:
        """Prefilter by float32 score, keeping candidates that could be in the top ``k`` given worst-case rounding."""
        approx_scores = (
            self._lifted.take(candidates, axis=0)
            @ _project_to_unit_sphere(query[None])[0]
        )
        error_bound = (len(query) + 4) * np.finfo(np.float32).eps
        cutoff_idx = max(len(candidates) - k, 0)
        return candidates[
            approx_scores
            >= np.partition(approx_scores, cutoff_idx)[cutoff_idx] - 2 * error_bound
        ]


def build_index(
    vectors: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    trees: int = 32,
    leaf_size: int = 64,
    shard_values: int = 2 << 20,
    seed: int = 0,
) -> DataFrame:
    """Index every valid ``(vec_id, embedding)`` row, calibrated for a recall@k of about ``recall``.

    A shard holds about ``shard_values`` scalars. The index is a plain table, with a few rows per shard, that can be
    persisted and reused. A row is invalid if its id is null, or its vector is null, all zeros or has a null or
    non-finite value. Vectors with the same id and dimension are deduplicated to the lexicographically smallest. Other
    columns are ignored.
    """
    if min(k, trees) < 1 or leaf_size < 2 or not 0 < recall <= 1:
        raise ValueError(
            "An index needs a neighbour, a tree, leaves of two vectors and a recall above 0 and up to 1."
        )

    def build_shard_index(shard: pa.Table) -> pa.Table:
        forest = Forest.grow(*_extract_unique_vectors(shard), trees, leaf_size, seed)
        serialized = forest.to_bytes()
        parts = [
            serialized[start : start + _PART_BYTES]
            for start in range(0, len(serialized), _PART_BYTES)
        ]
        return pa.table(
            {
                **{
                    name: pa.repeat(shard[name][0], len(parts))
                    for name in ("dimensions", "shard")
                },
                "probes": np.full(len(parts), forest.probes_for(recall, k)),
                "part": np.arange(len(parts)),
                "forest": pa.array(parts, pa.binary()),
            }
        )

    add_package_to_worker_path(vectors.sparkSession)
    shards, _ = _deal(vectors, "shard", f"ceil(count(*) * dimensions / {shard_values})")
    schema = "dimensions int, shard bigint, probes bigint, part bigint, forest binary"
    return checkpoint(
        shards.groupBy("dimensions", "shard").applyInArrow(build_shard_index, schema)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    skip_own_id: bool = True,
    block_queries: int = 4096,
) -> DataFrame:
    """Find the approximate top ``k`` indexed vectors by inner product for each valid ``(vec_id, embedding)`` query.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, which is exact in double precision. Ties go to
    the smaller id. Only vectors of the same dimension are compared; if there are fewer than ``k``, all are returned.
    Queries are validated as in ``build_index``, and an empty index or query set gives an empty result.
    """

    def search_block(parts: pa.Table, block: pa.Table) -> pa.Table:
        if not len(parts) or not len(block):
            return pa.table({})
        buffers = (
            parts["forest"][row].as_buffer()
            for row in np.argsort(parts["part"].to_numpy())
        )
        forest = Forest.from_bytes(b"".join(buffers))
        (query_ids, vectors), probes = (
            _extract_unique_vectors(block),
            parts["probes"][0].as_py(),
        )
        results = [
            forest.nearest(query, k, probes, without=query_id if skip_own_id else None)
            for query_id, query in zip(query_ids, vectors, strict=True)
        ]
        ids, scores = map(np.concatenate, zip(*results, strict=True))
        repeated_query_ids = np.repeat(
            query_ids, [len(neighbour_ids) for neighbour_ids, _ in results]
        )
        return pa.table(
            {"query_id": repeated_query_ids, "vec_id": ids, "score": scores}
        )

    add_package_to_worker_path(index.sparkSession)
    blocks, block_counts = _deal(queries, "block", f"ceil(count(*) / {block_queries})")
    shard_counts = _count_groups_per_length(index, "max(shard) + 1")
    all_group_ids = F.expr("explode(sequence(0, groups - 1))")
    cogroup_keys = ("dimensions", "shard", "block")
    grouped_forests = (
        index.join(block_counts, "dimensions")
        .withColumn("block", all_group_ids)
        .groupBy(*cogroup_keys)
    )
    grouped_queries = (
        blocks.join(shard_counts, "dimensions")
        .withColumn("shard", all_group_ids)
        .groupBy(*cogroup_keys)
    )
    candidates = grouped_forests.cogroup(grouped_queries).applyInArrow(
        search_block, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _deal(
    vectors: DataFrame, group_col: str, n_groups_sql: str
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition valid vectors per dimension; return them with ``group_col`` added, and the group counts."""
    valid_vectors = vectors.selectExpr(
        "bigint(vec_id)", "embedding", "size(embedding) AS dimensions"
    ).filter(
        """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""
    )
    counts = _count_groups_per_length(valid_vectors, n_groups_sql)
    partitioned = valid_vectors.join(counts, "dimensions").withColumn(
        group_col, F.expr(f"pmod(xxhash64('{group_col}', vec_id), groups)")
    )
    return partitioned.drop("groups"), counts


def _count_groups_per_length(df: DataFrame, n_groups_sql: str) -> DataFrame:
    """Return the number of groups for each vector dimension. There is normally only one row."""
    counts = checkpoint(aggregate(df, ["dimensions"], f"{n_groups_sql} AS groups"))
    return F.broadcast(counts) if counts.count() <= _MAX_BROADCAST_LENGTHS else counts


def _extract_unique_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids, each with its lexicographically smallest vector as float64."""
    ids = table["vec_id"].to_numpy()
    vectors = (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    order = np.lexsort((*vectors.T[::-1], ids))
    first_rows = order[find_run_starts(ids[order])]
    return ids[first_rows], vectors[first_rows].astype(np.float64)


def _project_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Scale the vectors by a common factor and append a coordinate that gives each unit norm.

    A query's extra coordinate is 0, so its nearest points are those with the largest inner product.
    """
    scaled = vectors / np.abs(vectors).max()
    squared_norms = np.einsum("ij,ij->i", scaled, scaled)
    scaled /= np.sqrt(squared_norms.max())
    return np.concatenate(
        [scaled, np.sqrt(1 - squared_norms / squared_norms.max())[:, None]],
        axis=1,
        dtype=np.float32,
    )


def _build_tree(
    points: np.ndarray, leaf_bounds: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a tree by splitting each node at the median projection onto the line through two random points in it."""
    n_leaves = len(leaf_bounds) - 1
    normals = np.zeros((n_leaves, points.shape[1]), np.float32)
    thresholds = np.zeros(n_leaves, np.float32)
    layout = np.arange(len(points), dtype=np.int32)
    for node, draws in enumerate(rng.random((n_leaves - 1, 2)).tolist(), start=1):
        width = n_leaves >> (node.bit_length() - 1)
        first_leaf = node * width - n_leaves
        indices = layout[leaf_bounds[first_leaf] : leaf_bounds[first_leaf + width]]
        anchor = int(draws[0] * len(indices))
        direction = (
            points[indices[anchor]]
            - points[indices[anchor - 1 - int(draws[1] * (len(indices) - 1))]]
        )
        normals[node] = (direction / (np.sqrt(direction.dot(direction)) or 1)).astype(
            np.float16
        )
        projections = points[indices] @ normals[node]
        order = np.argsort(projections)
        middle = leaf_bounds[first_leaf + width // 2] - leaf_bounds[first_leaf]
        thresholds[node] = (
            projections[order[middle - 1]] + projections[order[middle]]
        ) / 2
        indices[:] = indices[order]
    return normals, thresholds, layout
