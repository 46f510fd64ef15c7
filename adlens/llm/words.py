"""Word splitting and Unicode helpers. Words are delimited by ASCII whitespace."""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def extract_words(text: Column) -> Column:
    """Split text into an array of words. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"{NOT_SPACE}+"), 0)


class WordBatch(NamedTuple):
    """The words in a batch of texts, in order, dictionary-encoded as indices into a vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Hashes are stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]


def split_words(texts: pa.Array) -> WordBatch:
    """Split non-null texts into words. ``counts`` holds the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    # Leading or trailing whitespace produces empty strings.
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    counts = np.diff(offsets - np.searchsorted(np.flatnonzero(~non_empty), offsets))
    encoded = (
        words if non_empty.all() else words.filter(non_empty)
    ).dictionary_encode()
    return WordBatch(encoded.dictionary, encoded.indices.to_numpy(), counts)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def unicode_categories() -> np.ndarray:
    """Return the Unicode general category, such as ``Lu``, of every code point."""
    code_points = range(sys.maxunicode + 1)
    return np.fromiter(
        (unicodedata.category(chr(code_point)) for code_point in code_points),
        "U2",
        len(code_points),
    )
