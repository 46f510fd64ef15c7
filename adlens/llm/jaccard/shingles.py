"""Build word shingle sets, stored as sorted arrays of 64-bit hashes, and compute their overlaps."""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adlens.llm.tasks import enumerate_runs, find_run_starts, mix_hashes
from adlens.llm.words import split_words

_SHINGLES_PER_PRODUCT = 2048


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle sets of all texts and the size of each set."""
    words = split_words(pc.ascii_lower(texts))
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    # Zero-pad each text so that one with fewer than `width` words still yields a shingle.
    padded = np.insert(words.hashes(), np.repeat(words.counts.cumsum(), width), 0)
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        window_hashes = mix_hashes(
            window_hashes + padded[offset : offset + len(window_hashes)]
        )

    text_indices, positions = enumerate_runs(counts)
    padded_lengths = words.counts + width
    shingles = window_hashes[
        (padded_lengths.cumsum() - padded_lengths)[text_indices] + positions
    ]
    for text_shingles in np.split(shingles, counts.cumsum()[:-1]):
        text_shingles.sort()
    unique_indices = find_run_starts(text_indices, shingles)
    return shingles[unique_indices], np.bincount(
        text_indices[unique_indices], minlength=len(texts)
    )


def unpack_sets(shingles: pa.ChunkedArray) -> list[np.ndarray]:
    """Deserialize a binary column into one shingle set per row."""
    return [np.frombuffer(packed, np.uint64) for packed in shingles.to_pylist()]


class Overlaps(NamedTuple):
    """Pairwise intersection and union sizes between two collections of sets."""

    common: np.ndarray
    union: np.ndarray

    def distances(self) -> np.ndarray:
        return 1 - self.common / self.union

    def reach(self, threshold: Fraction) -> np.ndarray:
        return self.common * threshold.denominator >= self.union * threshold.numerator


def compute_overlaps(
    sets: Sequence[np.ndarray], other_sets: Sequence[np.ndarray] | None = None
) -> Overlaps:
    """Compute overlaps of non-empty sets with ``other_sets`` (default: each other) using incidence matrix products."""
    is_self_join = other_sets is None
    other_sets = sets if is_self_join else other_sets
    shingles, doc_freqs = np.unique(np.concatenate(other_sets), return_counts=True)
    shingles = shingles[doc_freqs > is_self_join]
    left = _IncidenceMatrix(sets, shingles)
    right = left if is_self_join else _IncidenceMatrix(other_sets, shingles)

    intersections = np.zeros((len(sets), len(other_sets)), np.int64)
    for start in range(0, len(shingles), _SHINGLES_PER_PRODUCT):
        stop = min(start + _SHINGLES_PER_PRODUCT, len(shingles))
        left_block = left.columns(start, stop)
        intersections += (
            left_block @ (left_block if is_self_join else right.columns(start, stop)).T
        ).astype(np.int32)
    if is_self_join:
        np.fill_diagonal(intersections, left.sizes)
    return Overlaps(intersections, left.sizes[:, None] + right.sizes - intersections)


class _IncidenceMatrix:
    """A sparse membership matrix with one row per set and one column per shingle. ``shingles`` must be sorted."""

    def __init__(self, sets: Sequence[np.ndarray], shingles: np.ndarray) -> None:
        self.sizes = np.array([len(shingle_set) for shingle_set in sets])
        hashes = np.concatenate(sets)
        positions = np.searchsorted(shingles, hashes)
        matches = np.flatnonzero(positions < len(shingles))
        matches = matches[shingles[positions[matches]] == hashes[matches]]
        matches = matches[np.argsort(positions[matches])]
        self._rows = np.repeat(np.arange(len(sets)), self.sizes)[matches]
        self._columns = positions[matches]

    def columns(self, start: int, stop: int) -> np.ndarray:
        entries = slice(*np.searchsorted(self._columns, [start, stop]))
        dense = np.zeros((len(self.sizes), stop - start), np.float32)
        dense[self._rows[entries], self._columns[entries] - start] = 1
        return dense
