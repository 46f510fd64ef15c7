"""Partitions passages into size-bounded cells, searches each with a suffix array, and maps repeats to documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.distributed.joins import SaltedJoin
from adlens.functions.frames import aggregate
from adlens.llm.repeats.passages import find_shared_windows
from adlens.llm.repeats.suffix_array import SuffixArray
from adlens.llm.tasks import checkpoint

CELL_BYTES = 256 << 10

_PASSAGE_ID = "unhex(md5(passage)) AS passage_id"
_MATCH_SCHEMA = "passage_id binary, offset bigint, length bigint, first_doc_id bigint, content binary, undecided boolean"


@dataclass(frozen=True)
class CellSearch:
    """Finds repeated substrings using one suffix array per cell.

    If ``every_group`` is set, all occurrences of all repeats are reported. Otherwise, only enough are reported to cover
    every window that also occurs in an earlier document, which keeps the output linear for deeply nested repeats.
    """

    min_bytes: int
    cell_bytes: int = CELL_BYTES
    every_group: bool = False

    def occurrences(self, passages: DataFrame) -> DataFrame:
        """Return ``(doc_id, text_crc, start, length, first_doc_id, repeat_id)`` rows for checkpointed passages."""
        cells = self._deal(passages).groupBy("cell")
        matches = checkpoint(
            cells.applyInArrow(lambda cell: self._search(cell), _MATCH_SCHEMA)
        )
        repeats = (
            matches.filter("NOT undecided")
            .drop("undecided")
            .unionByName(self._across_cells(matches.filter("undecided")))
            .withColumn("repeat_id", F.md5("content"))
        )
        passage_locations = passages.selectExpr(
            "doc_id", "text_crc", "start", _PASSAGE_ID
        )
        return (
            SaltedJoin(passage_locations, ["passage_id"])
            .join(repeats)
            .selectExpr(
                "doc_id",
                "text_crc",
                "start + offset AS start",
                "length",
                "first_doc_id",
                "repeat_id",
            )
        )

    def _deal(self, passages: DataFrame) -> DataFrame:
        """Deduplicate passages and assign each to a cell. ``spread`` flags owners salted across multiple cells."""
        distinct_passages = checkpoint(
            aggregate(
                passages,
                ["owner", "passage"],
                "min(doc_id) AS first_doc_id",
                "count(*) > 1 AS copied",
            )
        )
        salt_counts = aggregate(
            distinct_passages,
            ["owner"],
            f"ceil(sum(length(passage)) / {self.cell_bytes}) AS salts",
        )
        skewed_owners = checkpoint(salt_counts.filter("salts > 1"))
        n_cells = (
            distinct_passages.agg(F.sum(F.length("passage"))).first()[0] or 0
        ) // self.cell_bytes + 1
        return (
            SaltedJoin(distinct_passages, ["owner"])
            .join(skewed_owners, "left")
            .selectExpr(
                f"pmod(xxhash64(owner, pmod(xxhash64(passage), salts)), {n_cells}) AS cell",
                "salts IS NOT NULL AS spread",
                _PASSAGE_ID,
                "passage",
                "first_doc_id",
                "copied",
            )
        )

    def _across_cells(self, unresolved: DataFrame) -> DataFrame:
        """Find windows repeated across cells by prefiltering on hash counts, then comparing bytes.

        A window can occur in every cell of its owner, so partial aggregation and a salted join are used to handle skew.
        """
        spans = unresolved.selectExpr(
            "passage_id", "offset", "first_doc_id AS doc_id", "content"
        )
        windows = checkpoint(find_shared_windows(spans, self.min_bytes))
        counts = aggregate(
            windows,
            ["content"],
            "min(doc_id) AS first_doc_id",
            "sum(size(offsets)) AS occurrences",
        )
        return (
            SaltedJoin(windows, ["content"])
            .join(counts.filter("occurrences > 1"))
            .selectExpr(
                "passage_id",
                "explode(offsets) AS offset",
                f"{self.min_bytes}L AS length",
                "first_doc_id",
                "content",
            )
        )

    def _search(self, cell: pa.Table) -> pa.Table:
        """Return the repeats within a cell and the spans that still need a cross-cell comparison.

        Spans are stored as arrays with four rows: passage index, offset, length and first document ID.
        """
        passages = cell["passage"].to_pylist()
        doc_ids = cell["first_doc_id"].to_numpy()
        sizes = np.array([len(passage) for passage in passages])
        passage_spans = np.stack(
            [np.arange(len(sizes)), np.zeros_like(sizes), sizes, doc_ids]
        )

        suffixes = SuffixArray(passages, self.min_bytes)
        duplicate_spans = _find_maximal_duplicates(suffixes, doc_ids)
        repeats = (
            _find_all_occurrences(suffixes, doc_ids)
            if self.every_group
            else duplicate_spans
        )
        resolved = np.concatenate(
            [repeats, passage_spans[:, cell["copied"].to_numpy()]], axis=1
        )
        unresolved = _find_uncovered_spans(
            passage_spans[:, cell["spread"].to_numpy()], duplicate_spans, self.min_bytes
        )
        return pa.concat_tables(
            [
                self._rows(cell, passages, resolved, False),
                self._rows(cell, passages, unresolved, True),
            ]
        )

    def _rows(
        self,
        cell: pa.Table,
        passages: list[bytes],
        spans: np.ndarray,
        is_unresolved: bool,
    ) -> pa.Table:
        passage_idx, offsets, lengths, first_doc_ids = spans
        content = pa.nulls(len(passage_idx), pa.binary())
        if is_unresolved or self.every_group:
            content = pa.array(
                [
                    passages[p][start : start + n]
                    for p, start, n in spans[:3].T.tolist()
                ],
                pa.binary(),
            )
        return pa.table(
            {
                "passage_id": cell["passage_id"].take(passage_idx),
                "offset": offsets,
                "length": lengths,
                "first_doc_id": first_doc_ids,
                "content": content,
                "undecided": np.full(len(passage_idx), is_unresolved),
            }
        )


def _find_all_occurrences(suffixes: SuffixArray, doc_ids: np.ndarray) -> np.ndarray:
    groups = [np.empty((4, 0), np.int64)]
    for length, entries in suffixes.maximal_repeats():
        passage_idx = suffixes.passages[entries]
        groups.append(
            np.stack(
                np.broadcast_arrays(
                    passage_idx,
                    suffixes.offsets[entries],
                    length,
                    doc_ids[passage_idx].min(),
                )
            )
        )
    return np.concatenate(groups, axis=1)


def _find_maximal_duplicates(suffixes: SuffixArray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the sorted spans that also occur in an earlier document, excluding spans contained in another."""
    suffix_doc_ids = doc_ids[suffixes.passages]
    lengths = np.zeros_like(suffix_doc_ids)
    first_doc_ids = np.zeros_like(suffix_doc_ids)
    for length, entries in suffixes.maximal_repeats():
        first_doc_id = suffix_doc_ids[entries].min()
        is_new_duplicate = (suffix_doc_ids[entries] > first_doc_id) & (
            lengths[entries] == 0
        )
        lengths[entries][is_new_duplicate], first_doc_ids[entries][is_new_duplicate] = (
            length,
            first_doc_id,
        )

    spans = np.stack([suffixes.passages, suffixes.offsets, lengths, first_doc_ids])[
        :, lengths > 0
    ]
    spans = spans[:, np.lexsort(spans[1::-1])]
    ends = (spans[0] << 32) + spans[1] + spans[2]
    return spans[:, np.diff(np.maximum.accumulate(ends), prepend=0) > 0]


def _find_uncovered_spans(
    passage_spans: np.ndarray, duplicate_spans: np.ndarray, width: int
) -> np.ndarray:
    """Return spans covering the passage windows not contained in any of ``duplicate_spans``, which must be sorted."""
    uncovered_spans = []
    for passage_idx, _, size, doc_id in passage_spans.T.tolist():
        covered = duplicate_spans[
            1:3,
            slice(*np.searchsorted(duplicate_spans[0], [passage_idx, passage_idx + 1])),
        ]
        window_start = 0
        for offset, length in [*covered.T.tolist(), (size - width + 1, 0)]:
            if offset > window_start:
                uncovered_spans.append(
                    (
                        passage_idx,
                        window_start,
                        offset - window_start + width - 1,
                        doc_id,
                    )
                )
            window_start = offset + length - width + 1
    return np.array(uncovered_spans, np.int64).reshape(-1, 4).T
