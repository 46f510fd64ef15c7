"""Voronoi partitioning for the similarity join: pivot selection, cell assignment and recursion within one task.

Two matching documents are at most ``radius = 1 - threshold`` apart. If they have different nearest pivots, then by
the triangle inequality each is at most ``2 * radius`` further from the other's pivot than from its own. Replicating
the documents in that boundary window to the lower-numbered cell co-locates every matching pair in exactly one cell.

Replicas carry a ``marks`` bitmask. Two documents that share a set bit are either compared in another cell or already
known to be connected, so the pair is skipped.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from adlens.llm.jaccard.shingles import compute_overlaps

PIVOT_CANDIDATES = 32

# A cell that retains more than this fraction of its parent region is not worth partitioning again.
STALL_RATIO = 0.75

# The last cell belongs to a virtual pivot at this distance from every document. It collects the documents that are
# far from all real pivots, which would otherwise fall in every boundary window.
_OUTER_DISTANCE = 0.5
_ROUNDING_TOLERANCE = 1e-9
_MAX_REPLICATION_FACTOR = 1.5

_MAX_BRUTE_FORCE_DOCUMENTS = 64
LOCAL_MARKS = range(48, 61)


class Placement(NamedTuple):
    """Document-to-cell assignments. ``guest`` flags boundary replicas and ``linked`` flags matches with the pivot."""

    docs: np.ndarray
    cells: np.ndarray
    guest: np.ndarray
    linked: np.ndarray


def choose_pivots(candidates: Sequence[np.ndarray], threshold: Fraction) -> list[int]:
    """Greedily select pivots outside each other's windows, most central first, within the replication limit."""
    distances = compute_overlaps(candidates).distances()
    selected = [distances.sum(axis=1).argmin()]
    for candidate in np.argsort(distances.sum(axis=1), kind="stable"):
        if (distances[candidate, selected] > 2 * float(1 - threshold)).all():
            _, cell_mask = _assign_cells(
                distances[:, [*selected, candidate]], threshold
            )
            selected += (
                [candidate]
                if cell_mask.sum() <= _MAX_REPLICATION_FACTOR * len(candidates)
                else []
            )
    return selected


def place(
    sets: Sequence[np.ndarray], pivots: Sequence[np.ndarray], threshold: Fraction
) -> Placement:
    """Assign each set to its nearest pivot's cell and to every lower-numbered cell whose window contains it."""
    overlaps = compute_overlaps(sets, pivots)
    home_cells, cell_mask = _assign_cells(overlaps.distances(), threshold)
    docs, cells = np.nonzero(cell_mask)
    matches_pivot = np.pad(overlaps.reach(threshold), ((0, 0), (0, 1)))
    return Placement(docs, cells, cells != home_cells[docs], matches_pivot[docs, cells])


def _assign_cells(
    pivot_distances: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's home cell and a mask of all the cells it is assigned to."""
    outer_cell = pivot_distances.shape[1]
    distances = np.pad(
        pivot_distances, ((0, 0), (0, 1)), constant_values=_OUTER_DISTANCE
    )
    home_cells = distances.argmin(axis=1)
    # Both documents of a pair are equidistant from the virtual pivot, so half the window is enough.
    window = (
        float(1 - threshold) * np.where(home_cells == outer_cell, 1, 2)
        + _ROUNDING_TOLERANCE
    )
    in_window = distances <= (distances.min(axis=1) + window)[:, None]
    return home_cells, in_window & (np.arange(outer_cell + 1) <= home_cells[:, None])


def join_locally(
    sets: Sequence[np.ndarray], marks: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Partition the sets recursively and yield each leaf cell's document indices and adjacency matrix."""
    stack = [(np.arange(len(sets)), marks, LOCAL_MARKS.start, True)]
    while stack:
        docs, marks, bit, is_shrinking = stack.pop()
        if len(docs) < 2 or np.bitwise_and.reduce(marks):
            continue
        cell_sets = [sets[doc] for doc in docs]
        if (
            len(docs) <= _MAX_BRUTE_FORCE_DOCUMENTS
            or not is_shrinking
            or bit not in LOCAL_MARKS
        ):
            adjacency = compute_overlaps(cell_sets).reach(threshold) & (
                marks[:, None] & marks == 0
            )
            np.fill_diagonal(adjacency, False)
            yield docs, adjacency
            continue
        candidates = [
            cell_sets[doc]
            for doc in np.random.default_rng(bit).choice(
                len(cell_sets), PIVOT_CANDIDATES, replace=False
            )
        ]
        placement = place(
            cell_sets,
            [candidates[pivot] for pivot in choose_pivots(candidates, threshold)],
            threshold,
        )
        new_marks = marks[placement.docs] | placement.guest.astype(np.int64) << bit
        for cell in np.unique(placement.cells):
            in_cell = placement.cells == cell
            stack.append(
                (
                    docs[placement.docs[in_cell]],
                    new_marks[in_cell],
                    bit + 1,
                    in_cell.sum() <= STALL_RATIO * len(docs),
                )
            )


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
