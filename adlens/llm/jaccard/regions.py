"""Distributed metric-space join (Silva and Reed, "Exploiting MapReduce-based similarity joins", 2012).

A region too large for one task is partitioned, slice by slice, around pivots sampled from it. The resulting Voronoi
cells become the next level's regions. Documents linked to the same pivot are transitively connected and need no
pairwise comparison, so a large cluster of near-duplicates takes one pass. If pivots cannot shrink a region, its
isolated documents are dropped and the rest are split into chunks, with one task per chunk pair left to compare.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.distributed.joins import SaltedJoin
from adlens.functions.frames import aggregate, stack
from adlens.llm.jaccard import voronoi
from adlens.llm.jaccard.blocking import drop_isolated_documents
from adlens.llm.jaccard.shingles import unpack_sets
from adlens.llm.tasks import checkpoint

REGION_BYTES = 8 << 20

# Count each document as at least 4 kB to cap the documents per task, and therefore the overlap matrix size.
_LOAD_BYTES_EXPR = "greatest(length(shingles), 4096)"

# Each level uses two bits of the marks bitmask: one for documents replicated from another cell (guests) and one for
# documents linked to their pivot. The two highest bits are reserved for chunks.
_MAX_LEVELS = voronoi.LOCAL_MARKS.start // 2
_LEFT_CHUNK = 1 << voronoi.LOCAL_MARKS.stop
_RIGHT_CHUNK = 2 << voronoi.LOCAL_MARKS.stop

_MEMBER_COLUMNS = ("doc_id", "copies", "shingles")
_PLACEMENT_SCHEMA = "doc_id bigint, copies bigint, shingles binary, parent_load bigint, region string, marks bigint, pivot bigint"
_LINK_SCHEMA = "doc_id bigint, linked_to bigint, n_links bigint"


@dataclass(frozen=True)
class RegionJoin:
    threshold: Fraction
    count_links: bool = False
    region_bytes: int = REGION_BYTES

    def links(self, members: DataFrame) -> DataFrame:
        """Run a similarity self-join on ``(region, doc_id, copies, shingles)`` rows within each region.

        The returned ``(doc_id, linked_to)`` edges have the same connected components as the full similarity graph.
        With ``count_links``, a document's ``n_links`` values sum to the total ``copies`` of the documents it links to.
        """
        members = checkpoint(
            members.selectExpr("string(region)", "doc_id", "bigint(copies)", "shingles")
        )
        members = members.selectExpr("*", "0L AS marks", "bigint(NULL) AS parent_load")
        task_inputs, pivot_links = [], []
        for level in range(_MAX_LEVELS + 1):
            oversized = checkpoint(
                self._large_regions(members, last_level=level == _MAX_LEVELS)
            )
            strategies = {
                row.fate for row in oversized.select("fate").distinct().collect()
            }
            by_region = SaltedJoin(members, ["region"])
            task_inputs.append(
                by_region.join(oversized, "anti").select(
                    "region", "marks", *_MEMBER_COLUMNS
                )
            )
            if "chunk" in strategies:
                stalled = by_region.join(
                    oversized.filter("fate = 'chunk'"), "semi"
                ).select("region", "marks", *_MEMBER_COLUMNS)
                task_inputs.append(
                    self._chunk_pairs(
                        checkpoint(drop_isolated_documents(stalled, self.threshold))
                    )
                )
            if "divide" not in strategies:
                break
            members = checkpoint(
                self._divide(by_region.join(oversized.filter("fate = 'divide'")), level)
            )
            pivot_links.append(
                members.filter("pivot IS NOT NULL").selectExpr(
                    "doc_id", "pivot AS linked_to"
                )
            )
        joined = (
            stack(task_inputs)
            .groupBy("region")
            .applyInArrow(lambda region: self._join(region), _LINK_SCHEMA)
        )
        return stack([joined, *pivot_links])

    def _large_regions(self, members: DataFrame, last_level: bool) -> DataFrame:
        strategy = f"""CASE WHEN bit_and(marks) != 0 THEN 'settled'
            WHEN {last_level} OR sum({_LOAD_BYTES_EXPR}) > {voronoi.STALL_RATIO} * max(parent_load) THEN 'chunk' ELSE 'divide' END"""
        return (
            aggregate(
                members,
                ["region"],
                f"sum({_LOAD_BYTES_EXPR}) AS load",
                "count(*) AS documents",
                f"{strategy} AS fate",
            )
            .filter(f"load > {self.region_bytes} AND documents > 2")
            .selectExpr(
                "region", "load", "fate", f"ceil(load / {self.region_bytes}) AS slices"
            )
        )

    def _divide(self, members: DataFrame, level: int) -> DataFrame:
        """Split regions into Voronoi cells. A region's slices get the same candidates, so they pick the same pivots."""
        sample_rank = F.row_number().over(
            Window.partitionBy("region").orderBy("draw", "doc_id")
        )
        candidates = (
            members.withColumn("draw", F.xxhash64(F.lit(level), "shingles"))
            .withColumn("drawn", sample_rank)
            .filter(F.col("drawn") <= voronoi.PIVOT_CANDIDATES)
            .selectExpr(
                "region AS divided",
                "explode(sequence(0, slices - 1)) AS part",
                "drawn",
                "doc_id AS pivot",
                "shingles AS pivot_shingles",
            )
        )
        return (
            members.selectExpr(
                "region",
                "pmod(xxhash64(doc_id), slices) AS slice",
                "load",
                "marks",
                *_MEMBER_COLUMNS,
            )
            .groupBy("region", "slice")
            .cogroup(candidates.groupBy("divided", "part"))
            .applyInArrow(
                lambda rows, sample: self._place(rows, sample.sort_by("drawn"), level),
                _PLACEMENT_SCHEMA,
            )
        )

    def _place(self, members: pa.Table, candidates: pa.Table, level: int) -> pa.Table:
        if not len(members):
            return pa.table({})
        pivots = candidates.take(
            voronoi.choose_pivots(
                unpack_sets(candidates["pivot_shingles"]), self.threshold
            )
        )
        assignments = voronoi.place(
            unpack_sets(members["shingles"]),
            unpack_sets(pivots["pivot_shingles"]),
            self.threshold,
        )
        pivot_linked = assignments.linked & (not self.count_links)
        assigned_rows = members.take(assignments.docs)
        region = members["region"][0].as_py()
        return pa.table(
            {
                **{name: assigned_rows[name] for name in _MEMBER_COLUMNS},
                "parent_load": assigned_rows["load"],
                "region": [f"{region}/{cell}" for cell in assignments.cells],
                "marks": assigned_rows["marks"].to_numpy()
                | (assignments.guest + 2 * pivot_linked) << 2 * level,
                "pivot": pivots["pivot"].take(
                    pa.array(assignments.cells, mask=~pivot_linked)
                ),
            }
        )

    def _chunk_pairs(self, members: DataFrame) -> DataFrame:
        """Create one region per pair of chunks with disjoint ``marks``. Documents in a chunk have equal ``marks``."""
        chunk_counts = aggregate(
            members,
            ["region", "marks"],
            f"ceil(2 * sum({_LOAD_BYTES_EXPR}) / {self.region_bytes}) AS chunks",
        )
        chunk_counts = checkpoint(chunk_counts)
        chunks = chunk_counts.selectExpr(
            "region", "marks", "explode(sequence(0, chunks - 1)) AS chunk"
        )
        other_chunks = chunks.selectExpr("region", "struct(marks, chunk) AS other")
        chunk_pairs = (
            chunks.selectExpr("*", "struct(marks, chunk) AS own")
            .join(other_chunks, "region")
            .filter("marks & other.marks = 0")
            .selectExpr(
                "region",
                "marks",
                "chunk",
                "concat(region, string(least(own, other)), string(greatest(own, other))) AS meeting",
                f"CASE WHEN own < other THEN {_LEFT_CHUNK} WHEN own > other THEN {_RIGHT_CHUNK} ELSE 0 END AS side",
            )
        )
        return (
            SaltedJoin(members, ["region", "marks"])
            .join(chunk_counts)
            .withColumn("chunk", F.expr("pmod(xxhash64(doc_id), chunks)"))
            .join(chunk_pairs, ["region", "marks", "chunk"])
            .selectExpr("meeting AS region", "marks | side AS marks", *_MEMBER_COLUMNS)
        )

    def _join(self, region: pa.Table) -> pa.Table:
        region = region.sort_by("doc_id")
        ids = region["doc_id"].to_numpy()
        copies = region["copies"].to_numpy()
        sets = unpack_sets(region["shingles"])
        results = [np.empty((3, 0), np.int64)]
        for indices, adjacency in voronoi.join_locally(
            sets, region["marks"].to_numpy(), self.threshold
        ):
            edges = np.stack(
                [
                    ids[indices],
                    ids[indices[voronoi.label_components(adjacency)]],
                    adjacency @ copies[indices],
                ]
            )
            results.append(edges[:, adjacency.any(axis=1)])
        return pa.table(
            list(np.concatenate(results, axis=1)), ["doc_id", "linked_to", "n_links"]
        )
