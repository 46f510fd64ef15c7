"""Encode full texts as token IDs using a tokenizer file from the ``tokenizers`` library."""

import os
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from adlens.llm.words import split_words

_REMEMBERED_WORDS = 1_000_000
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Words are tokenized in batches, delimited by this control character so their IDs can be split afterwards.
_SENTINEL = "\x01"
_PROBE_TEXT = " Don't  stop,\tnaïve 12 3\r\n\n- - 中文 end.\x0b\x0cEnd "


class TextEncoder:
    """Tokenizer wrapper that caches token IDs per word when they do not depend on whitespace.

    This makes tokenizers that discard whitespace several times faster. Other tokenizers encode each text in full.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, self._fence, *word_ids = self._encode_each(
            [_PROBE_TEXT, _SENTINEL, *_PROBE_TEXT.split()]
        ).to_pylist()
        self._wordwise = text_ids == list(chain(*word_ids)) and len(self._fence) == 1
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the end offset of each text."""
        if not self._wordwise:
            ids = self._encode_each(texts.to_pylist())
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()[1:]
        words = split_words(texts)
        ids = self._recall(words.vocabulary.cast(pa.string())).take(words.codes)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[words.counts.cumsum()]

    def _recall(self, vocabulary: pa.Array) -> pa.ListArray:
        """Return token IDs for each distinct word. The cache retains the first words seen, which tend to be common."""
        vocab_indices = (
            pc.index_in(self._known_words, vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        uncached_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(uncached_words)
        )
        encoded = map(
            self._encode_words,
            batched(uncached_words.to_numpy(zero_copy_only=False), 256),
        )
        ids = pa.concat_arrays([self._known_ids, *encoded])
        self._known_words = pa.concat_arrays([self._known_words, uncached_words])[
            :_REMEMBERED_WORDS
        ]
        self._known_ids = ids[:_REMEMBERED_WORDS]
        return ids.take(cache_indices)

    def _encode_words(self, words: tuple[str, ...]) -> pa.ListArray:
        ids = (
            self._encode_each([f" {_SENTINEL} ".join([*words, ""])])
            .flatten()
            .to_numpy()
        )
        sentinel_indices = np.flatnonzero(ids == self._fence[0])
        if len(sentinel_indices) != len(words):
            return self._encode_each(list(words))
        offsets = np.append(
            0, sentinel_indices - np.arange(len(sentinel_indices))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, sentinel_indices))

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        return pa.array(
            [encode([text], add_special_tokens=False)[0].ids for text in texts],
            _TOKEN_IDS_TYPE,
        )


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> TextEncoder:
    """Return this Python worker's encoder, reusing its word cache across tasks."""
    return TextEncoder(path)
