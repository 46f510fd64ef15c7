"""Tests for sequence packing against the reference tokenizer and a brute-force best-fit search."""

import os
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adlens.llm import jobs, tokens
from adlens.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    documents,
    generate_text,
    with_conflicting_columns,
)


def tokenizer_path(filename: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def best_fit_offsets(lengths: list[int], capacity: int) -> list[int]:
    fill_levels, offsets = [], []
    for length in lengths:
        offsets.append(
            max(
                (level for level in fill_levels if level + length <= capacity),
                default=0,
            )
        )
        if offsets[-1]:
            fill_levels.remove(offsets[-1])
        fill_levels.append(offsets[-1] + length)
    return offsets


def get_fill_levels(pieces) -> dict[int, int]:
    fill_levels = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == fill_levels[piece.sequence_id]
        fill_levels[piece.sequence_id] += piece.length
    return fill_levels


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=80)
        )
    )
)
def test_packer_matches_brute_force_best_fit(case):
    capacity, lengths = case
    packer = BestFitPacker(capacity)
    assert [packer.place(length)[1] for length in lengths] == best_fit_offsets(
        lengths, capacity
    )


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 40)
    encoder = tokens.TextEncoder(tokenizer_path(name))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    edge_case_fragments = st.sampled_from(
        [*" \t\n\x0b\x1c\x85 ́\x01Σa1.", "'s", "<|endoftext|>"]
    )

    @settings(max_examples=200, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.text() | st.lists(edge_case_fragments).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_encodings_match(texts):
        token_ids, end_offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        actual = [
            token_ids[start:end].tolist()
            for start, end in zip([0, *end_offsets], end_offsets, strict=False)
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


def test_splits_and_packs_edge_case_rows_without_losing_tokens(spark, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(0, 20_000),
        *(generate_text(n, n % 50) for n in range(150)),
    ]
    rows = [*enumerate(texts), (3, "x"), (3, "x"), (None, "no id")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    packed_df = pack_documents(
        docs_df, tokenizer_path(), end_id=1, capacity=64, shard_bytes=60_000
    )
    pieces = packed_df.collect()

    expected = [
        (
            doc_id,
            start // 64,
            start,
            len(token_ids[start : start + 64]),
            pack_token_ids(token_ids[start : start + 64]),
        )
        for doc_id, token_ids in ((doc_id, [*encode(text), 1]) for doc_id, text in rows)
        for start in range(0, len(token_ids), 64)
    ]
    assert sorted((tuple(piece[:5]) for piece in pieces), key=repr) == sorted(
        expected, key=repr
    )
    fill_levels = get_fill_levels(pieces)
    assert (
        max(fill_levels.values()) <= 64
        and len(fill_levels) <= 1.01 * sum(fill_levels.values()) / 64
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )
    repacked_df = pack_documents(
        docs_df.repartition(5),
        tokenizer_path(),
        end_id=1,
        capacity=64,
        shard_bytes=60_000,
    )
    assert sorted(repacked_df.collect(), key=repr) == sorted(pieces, key=repr)


def test_job_sequence_count_matches_best_fit_decreasing(spark, encode, tmp_path):
    texts = [generate_text(n, 37 * n % 1900) for n in range(120)]
    pieces = jobs.best_fit_packing(
        spark, write_data_dir(tmp_path, documents=documents(spark, enumerate(texts)))
    ).collect()
    lengths = sorted((piece.length for piece in pieces), reverse=True)
    assert lengths[0] == 4096 and len(get_fill_levels(pieces)) == best_fit_offsets(
        lengths, 4096
    ).count(0)
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            pack_token_ids([*encode(texts[piece.doc_id]), 1][piece.start :][:4096])
        )


def test_equal_length_pieces_with_null_ids_do_not_skew_shards(spark):
    docs_df = documents(spark, [(None, f"{n:04d}") for n in range(2000)])
    packed_df = pack_documents(docs_df, tokenizer_path(), end_id=1, shard_bytes=20_000)
    shard_sizes = Counter(row.sequence_id >> 32 for row in packed_df.collect())
    assert shard_sizes.total() == 2000 and max(shard_sizes.values()) < 500


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(documents(spark, []), tokenizer_path(), end_id=1).collect() == []
    )
