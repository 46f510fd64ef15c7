"""Enhanced suffix array construction and maximal repeat search for one cell of passages.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from adlens.llm.tasks import find_run_starts

# End-of-passage sentinel; bytes map to symbols 1 to 256. As a suffix's preceding symbol, it never counts as a match.
_BOUNDARY = 0
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


class SuffixArray:
    """Suffix array and longest common prefix (LCP) array for a collection of passages.

    Only suffixes that can belong to a maximal repeat of at least ``min_length`` are kept. Entry ``i`` starts at
    ``offsets[i]`` in passage ``passages[i]``.
    """

    def __init__(self, passages: Sequence[bytes], min_length: int) -> None:
        sizes = np.array([len(passage) + 1 for passage in passages])
        ends = sizes.cumsum() - 1
        symbols = np.frombuffer(b"\0".join([*passages, b""]), np.uint8) + np.uint16(1)
        symbols[ends] = _BOUNDARY

        suffix_array = sort_suffixes(symbols)
        suffix_lengths = np.repeat(ends, sizes) - np.arange(len(symbols))
        lcp = np.minimum(
            compute_lcp_array(symbols, suffix_array), suffix_lengths[suffix_array]
        )
        lcp[lcp < min_length] = 0
        prev_symbols = symbols[suffix_array - 1]

        # If all suffixes sharing a ``min_length`` prefix have the same preceding symbol, none starts a maximal repeat.
        is_left_diverse = (lcp > 0) & (
            (prev_symbols != np.roll(prev_symbols, 1)) | (prev_symbols == _BOUNDARY)
        )
        subtree_ids = np.cumsum(lcp == 0)
        keep_mask = (
            np.bincount(subtree_ids[is_left_diverse], minlength=subtree_ids[-1] + 1)[
                subtree_ids
            ]
            > 0
        )

        self.passages = np.searchsorted(ends, suffix_array[keep_mask])
        self.offsets = suffix_array[keep_mask] - (ends - sizes + 1)[self.passages]
        self._common = lcp[keep_mask]
        self._before = prev_symbols[keep_mask]

    def maximal_repeats(self) -> Iterator[tuple[int, slice]]:
        """Yield each maximal repeat's length and the slice of entries where it occurs, longest first on each branch.

        The stack holds open LCP intervals as ``[length, first entry, preceding symbol]``. Every interval is
        right-maximal, so it is a maximal repeat if its suffixes do not all have the same preceding symbol.
        """
        stack: list[list[int]] = []
        next_lcps = np.roll(self._common, -1).tolist()
        for entry, (prev_symbol, next_lcp) in enumerate(
            zip(self._before.tolist(), next_lcps, strict=True)
        ):
            first_entry = entry
            while stack:
                interval = stack[-1]
                if interval[0] >= next_lcp and interval[2] != prev_symbol:
                    interval[2] = _BOUNDARY
                if interval[0] <= next_lcp:
                    break
                length, first_entry, prev_symbol = stack.pop()
                if prev_symbol == _BOUNDARY:
                    yield length, slice(first_entry, entry + 1)
            if next_lcp > (stack[-1][0] if stack else 0):
                stack.append([next_lcp, first_entry, prev_symbol])


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(symbols)
    padded = np.pad(symbols, (0, _SYMBOLS_PER_KEY)) + (
        np.arange(size + _SYMBOLS_PER_KEY) < size
    )
    keys = np.zeros(size, np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size]

    suffix_array = np.arange(size)
    tied_idx = np.arange(size)
    rank = np.zeros(size + 1, np.int32)
    prefix_length = _SYMBOLS_PER_KEY
    while len(tied_idx):
        sort_order = np.argsort(
            keys, kind="stable" if prefix_length > _SYMBOLS_PER_KEY else None
        )
        suffix_array[tied_idx] = suffixes = suffix_array[tied_idx][sort_order]
        run_starts = find_run_starts(keys[sort_order])
        run_lengths = np.diff(run_starts, append=len(tied_idx))
        rank[suffixes] = new_ranks = np.repeat(tied_idx[run_starts] + 1, run_lengths)
        is_tied = np.repeat(run_lengths > 1, run_lengths)
        tied_idx = tied_idx[is_tied]
        keys = (
            new_ranks[is_tied] << 32
            | rank[np.minimum(suffixes[is_tied] + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


def compute_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each sorted suffix and its predecessor.

    If both have the same preceding symbol, the LCP is one less than that of the suffix starting one position earlier.
    Only the remaining (irreducible) pairs are compared directly
    (Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array", 2009).
    """
    size, block_size = len(symbols), 16
    padded = np.pad(symbols, (0, block_size), constant_values=1 << _SYMBOL_BITS)
    blocks = sliding_window_view(padded, block_size)
    prev_symbols = padded[suffix_array - 1]
    irreducible_pairs = np.flatnonzero(prev_symbols[1:] != prev_symbols[:-1])
    suffixes = pos = suffix_array[irreducible_pairs + 1]
    prev_pos = suffix_array[irreducible_pairs]

    match_ends = np.arange(size)
    while len(suffixes):
        mismatches = blocks[pos] != blocks[prev_pos]
        match_ends[suffixes] = pos + mismatches.argmax(axis=1)
        is_equal = ~mismatches.any(axis=1)
        suffixes = suffixes[is_equal]
        pos = pos[is_equal] + block_size
        prev_pos = prev_pos[is_equal] + block_size
    lcp = np.maximum.accumulate(match_ends)[suffix_array] - suffix_array
    lcp[0] = 0
    return lcp
