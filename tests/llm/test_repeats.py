"""Tests for suffix array construction and substring deduplication against brute-force references."""

import hashlib
import os
import random
from collections import defaultdict
from itertools import compress, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.llm import jobs
from adlens.llm.repeats import maximal_repeats, remove_repeats
from adlens.llm.repeats.passages import find_shared_windows
from adlens.llm.repeats.suffix_array import (
    SuffixArray,
    compute_lcp_array,
    sort_suffixes,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_as_dict

hypothesis_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
short_passages = st.lists(st.sampled_from(b"\x00a\xff"), min_size=1, max_size=40).map(
    bytes
)


def brute_force_dedup(rows, width: int) -> list[tuple]:
    """Return the document ID, retained bytes and number of removed spans for each row."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, content in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(content) - width + 1):
            first_doc_by_window.setdefault(content[start : start + width], doc_id)
    results = []
    for doc_id, content in encoded_docs:
        keep_mask = [True] * len(content)
        for start in range(0 if doc_id is None else len(content) - width + 1):
            if first_doc_by_window[content[start : start + width]] < doc_id:
                keep_mask[start : start + width] = [False] * width
        results.append(
            (
                doc_id,
                bytes(compress(content, keep_mask)),
                sum(not is_kept for is_kept, _ in groupby(keep_mask)),
            )
        )
    return results


@hypothesis_settings
@given(
    st.lists(st.sampled_from([0, 1, 1, 256]), min_size=1, max_size=30),
    st.integers(1, 5),
)
def test_suffix_and_lcp_arrays_match_brute_force(pattern, repetitions):
    symbols = pattern * repetitions
    suffix_order = sort_suffixes(np.array(symbols, np.uint16))
    suffixes = [symbols[start:] for start in suffix_order]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip([[], *suffixes], suffixes, strict=False)
    ]
    assert (
        compute_lcp_array(np.array(symbols, np.uint16), suffix_order).tolist()
        == expected_lcp
    )


@hypothesis_settings
@given(st.lists(short_passages, min_size=1, max_size=4), st.integers(1, 4))
def test_maximal_repeats_and_occurrences_match_brute_force(passages, min_length):
    substring_index = defaultdict(list)
    for passage_id, passage in enumerate(passages):
        for start in range(len(passage)):
            for end in range(start + min_length, len(passage) + 1):
                context = (
                    passage[start - 1 : start] or passage_id,
                    passage[end : end + 1] or passage_id,
                )
                substring_index[passage[start:end]].append(
                    ((passage_id, start), *context)
                )
    expected = []
    for substring, matches in substring_index.items():
        occurrences, left_contexts, right_contexts = zip(*matches, strict=True)
        if len(set(left_contexts)) > 1 and len(set(right_contexts)) > 1:
            expected.append((len(substring), sorted(occurrences)))

    suffix_array = SuffixArray(passages, min_length)
    actual = [
        (
            length,
            sorted(
                zip(
                    suffix_array.passages[entries],
                    suffix_array.offsets[entries],
                    strict=True,
                )
            ),
        )
        for length, entries in suffix_array.maximal_repeats()
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("width, cell_bytes", [(50, 256 << 10), (50, 1500), (13, 3000)])
def test_remove_repeats_matches_brute_force(spark, width, cell_bytes):
    rng = random.Random(width)
    line = generate_text("line", 14)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 40_000,
        "a" * 49,
        "a" * 50,
        "b" + "a" * 70,
        "ab" * 300,
        "ba" * 90,
    ]
    texts += ["中文😀" * 30, "文😀中" * 20]
    texts += [
        generate_text("long", 9000),
        replace_random_words(generate_text("long", 9000), 1, 3),
        generate_text("long", 9000),
    ]
    texts += [
        replace_random_words(generate_text(n % 2, 80), n, rng.randrange(4))
        for n in range(90)
    ]
    texts += [
        f"{generate_text(n, 8)} {line} {generate_text(-n, 8)} {line * (n % 3)}"
        for n in range(90)
    ]
    texts += ["".join(rng.choices(["xxxxxxx", "y"], k=40)) for _ in range(30)]
    rows = [*zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True)]
    rows += [
        (900, generate_text("twice", 40)),
        (900, generate_text("twice", 40)),
        (900, f"z {line}"),
        (None, line),
        (2**63 - 1, line),
    ]

    result_df = remove_repeats(
        with_conflicting_columns(documents(spark, rows)),
        width,
        shard_bytes=40_000,
        cell_bytes=cell_bytes,
    )
    actual = [
        (row.doc_id, row.kept_bytes, len(row.removed_spans))
        for row in result_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, width), key=repr)


def test_periodic_window_is_emitted_once_per_passage(spark):
    rows = [
        (b"p", 10, 1, b"ab" * 500),
        (b"q", 0, 2, b"ab" * 25),
        (b"r", 0, 3, b"c" * 60),
    ]
    spans_df = spark.createDataFrame(
        rows, "passage_id binary, offset bigint, doc_id bigint, content binary"
    )
    windows = [
        (row.doc_id, row.content, row.offsets)
        for row in find_shared_windows(spans_df, 50).collect()
    ]
    assert sorted(windows) == [
        (1, b"ab" * 25, list(range(10, 961, 2))),
        (2, b"ab" * 25, [0]),
    ]


def test_partially_removed_utf8_character_is_dropped_from_text(spark):
    passage = "0123456789" * 6
    result_df = remove_repeats(
        documents(spark, [(1, f"{passage}é"), (2, f"own {passage}è rest"), (3, None)])
    )
    assert collect_as_dict(result_df, "doc_id", "text", "kept_bytes") == {
        1: (f"{passage}é", f"{passage}é".encode()),
        2: ("own  rest", b"own \xa8 rest"),
        3: (None, b""),
    }


def test_repeat_group_includes_all_occurrences_of_shared_passage(spark):
    passage = generate_text("planted", 70, "ba ke di lo mu")
    docs_df = documents(spark, [(n, f"{'-' * n}{n}{passage}{n}") for n in range(8)])
    occurrences = maximal_repeats(docs_df).collect()
    assert len({row.repeat_id for row in occurrences}) == 1
    assert sorted(tuple(row[1:]) for row in occurrences) == [
        (n, n + 1, len(passage)) for n in range(8)
    ]


def test_handles_empty_input_and_input_without_repeats(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
    assert maximal_repeats(documents(spark, enumerate(EDGE_CASE_TEXTS))).collect() == []


def test_job_reports_removal_stats_and_hash_of_retained_bytes(spark, datasets):
    rows = (
        jobs.read_table(spark, datasets["tiny"], "documents")
        .select("doc_id", "text")
        .collect()
    )
    byte_counts = {doc_id: len(text.encode()) for doc_id, text in rows}
    result_df = jobs.suffix_array_dedup(spark, datasets["tiny"])
    assert collect_as_dict(result_df, *result_df.columns) == {
        doc_id: (
            byte_counts[doc_id],
            byte_counts[doc_id] - len(kept_bytes),
            span_count,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, span_count in brute_force_dedup(rows, 50)
    }
