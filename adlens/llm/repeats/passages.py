"""Extracts candidate passages that may be duplicated in another document, with no false negatives.

Each window of ``min_bytes`` has a content-defined anchor about half its length, so identical windows have identical
anchors. Adjacent windows usually share an anchor (Groot Koerkamp and Pibiri, "The mod-minimizer", 2024), giving about
one anchor per 15 bytes. A window whose anchor occurs nowhere else is unique. All other windows inherit the ``owner``
key of their anchor, and consecutive windows with the same owner form a passage.
"""

from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adlens.llm.census import ShardKeys, SharedKeys, map_with_shared_keys
from adlens.llm.tasks import (
    enumerate_runs,
    select_id_and_text,
    find_run_starts,
    mix_hashes,
)

# To bound passage length, long documents are split into pages of this many windows, each a separate key holder.
_PAGE_WINDOWS = 1 << 14

_SEED_BYTES = 4
_MIN_WINDOW_BYTES = 12
_WINDOWS_PER_BATCH = 1 << 15


def find_shared_passages(
    docs: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return ``(doc_id, text_crc, start, owner, passage)`` rows. All occurrences of a window have the same owner."""
    if min_bytes < _MIN_WINDOW_BYTES:
        raise ValueError(f"Repeats must have at least {_MIN_WINDOW_BYTES} bytes.")
    return map_with_shared_keys(
        select_id_and_text(docs),
        lambda shard: _find_anchor_runs(shard, min_bytes).anchors,
        lambda shard, shared_keys: _extract_passages(shard, shared_keys, min_bytes),
        "doc_id bigint, text_crc bigint, start bigint, owner bigint, passage binary",
        shard_bytes,
    )


def find_shared_windows(spans: DataFrame, width: int) -> DataFrame:
    """Find the windows in ``(passage_id, offset, doc_id, content)`` rows whose hash also occurs in another row.

    Returns one row per window and passage, with all of the window's ``offsets`` in that passage. Every window produces
    a key here, so shards contain much less text.
    """

    def hash_windows(shard: pa.Table) -> tuple[ShardKeys, np.ndarray]:
        contents = shard["content"].to_pylist()
        sizes = np.array([len(content) for content in contents])
        row_idx, offsets = enumerate_runs(sizes - width + 1)
        keys = _hash_substrings(
            b"".join(contents), (sizes.cumsum() - sizes)[row_idx] + offsets, width
        )
        return ShardKeys(keys, row_idx, shard["doc_id"].to_numpy()), offsets

    def extract_windows(shard: pa.Table, shared_keys: SharedKeys) -> pa.Table:
        shard_keys, offsets = hash_windows(shard)
        match_idx = shared_keys.find(shard_keys.keys)[0]
        contents = shard["content"].to_pylist()
        row_idx, offsets = shard_keys.holders[match_idx], offsets[match_idx]
        window_contents = [
            contents[row][offset : offset + width]
            for row, offset in zip(row_idx, offsets, strict=True)
        ]
        group_keys = {
            "passage_id": shard["passage_id"].take(row_idx),
            "doc_id": shard["doc_id"].take(row_idx),
            "content": pa.array(window_contents, pa.binary()),
        }
        occurrences = pa.table(
            {**group_keys, "offset": shard["offset"].to_numpy()[row_idx] + offsets}
        )
        grouped = occurrences.group_by(list(group_keys), use_threads=False).aggregate(
            [("offset", "list")]
        )
        return grouped.rename_columns({"offset_list": "offsets"})

    schema = "passage_id binary, doc_id bigint, content binary, offsets array<bigint>"
    return map_with_shared_keys(
        spans,
        lambda shard: hash_windows(shard)[0],
        extract_windows,
        schema,
        512 << 10,
        "content",
    )


class _AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor, with each run's document index and first and last window start offsets."""

    anchors: ShardKeys
    docs: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _find_anchor_runs(shard: pa.Table, width: int) -> _AnchorRuns:
    texts = shard["text"].cast(pa.binary()).to_pylist()
    sizes = np.array([len(text) for text in texts])
    offsets = sizes.cumsum() - sizes
    content = b"".join([*texts, bytes(width)])

    window_counts = np.maximum(sizes - width + 1, 0)
    page_doc_idx, page_number = enumerate_runs(-(-window_counts // _PAGE_WINDOWS))
    page_start = offsets[page_doc_idx] + page_number * _PAGE_WINDOWS
    page_stop = np.minimum(
        page_start + _PAGE_WINDOWS, (offsets + window_counts)[page_doc_idx]
    )

    n_candidates = (width - _SEED_BYTES + 1) // 2
    anchor_starts = _pick_anchors(content, sizes.sum() + 1, n_candidates)
    is_boundary = np.append(True, anchor_starts[1:] != anchor_starts[:-1])
    is_boundary[page_start] = is_boundary[page_stop] = True
    bounds = np.flatnonzero(is_boundary)
    page_idx = np.searchsorted(page_start, bounds[:-1], side="right") - 1
    in_page = bounds[:-1] < np.append(page_stop, 0)[page_idx]
    starts = bounds[:-1][in_page]
    stops = bounds[1:][in_page]
    page_idx = page_idx[in_page]

    keys = _hash_substrings(content, anchor_starts[starts], width - n_candidates + 1)
    page_ids = shard["doc_id"].to_numpy()[page_doc_idx] * 1_000_003 + page_number
    doc_idx = page_doc_idx[page_idx]
    return _AnchorRuns(
        ShardKeys(keys, page_idx, page_ids),
        doc_idx,
        starts - offsets[doc_idx],
        stops - 1 - offsets[doc_idx],
    )


def _pick_anchors(content: bytes, n_windows: int, n_candidates: int) -> np.ndarray:
    """Return each window's anchor start. Its offset in the window is the minimizer's offset modulo ``n_candidates``."""
    seeds = _sliding_view(content, np.uint32)
    anchor_starts = np.empty(n_windows, np.uint32)
    seeds_per_window = 2 * n_candidates
    positions = np.arange(_WINDOWS_PER_BATCH + seeds_per_window, dtype=np.uint32)
    for start in range(0, n_windows, _WINDOWS_PER_BATCH):
        count = min(_WINDOWS_PER_BATCH, n_windows - start)
        seed_hashes = seeds[start : start + count + seeds_per_window - 1] * np.uint32(
            0x9E3779B1
        )
        sliding_min = (
            seed_hashes.astype(np.uint64) << np.uint64(32)
            | positions[: len(seed_hashes)]
        )
        n_covered = 1
        while n_covered < seeds_per_window:
            step = min(n_covered, seeds_per_window - n_covered)
            sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
            n_covered = n_covered + step
        min_pos = sliding_min.astype(np.uint32)
        anchor_starts[start : start + count] = (
            min_pos
            + start
            - (min_pos - positions[:count] >= n_candidates) * np.uint32(n_candidates)
        )
    return anchor_starts


def _hash_substrings(content: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    blocks = _sliding_view(content, np.uint64)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = mix_hashes(hashes + blocks[starts + offset])
    return hashes


def _sliding_view(content: bytes, dtype: type) -> np.ndarray:
    """Return a view of overlapping ``dtype`` values, one starting at each byte offset."""
    return np.ndarray(
        len(content) - np.dtype(dtype).itemsize + 1, dtype, content, strides=1
    )


def _extract_passages(shard: pa.Table, shared_keys: SharedKeys, width: int) -> pa.Table:
    runs = _find_anchor_runs(shard, width)
    match_idx, owners, _ = shared_keys.find(runs.anchors.keys)
    first_match = find_run_starts(
        match_idx - np.arange(len(match_idx)), owners, runs.anchors.holders[match_idx]
    )
    last_match = first_match + np.diff(first_match, append=len(match_idx)) - 1
    doc_idx = runs.docs[match_idx[first_match]]
    starts = runs.first[match_idx[first_match]]
    ends = runs.last[match_idx[last_match]] + width
    texts = shard["text"].cast(pa.binary()).to_pylist()
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(doc_idx),
            "text_crc": np.array([crc32(text) for text in texts])[doc_idx],
            "start": starts,
            "owner": owners[first_match],
            "passage": pa.array(
                [texts[i][a:b] for i, a, b in zip(doc_idx, starts, ends, strict=True)],
                pa.binary(),
            ),
        }
    )
