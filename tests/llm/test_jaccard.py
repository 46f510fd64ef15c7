"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from adlens.functions.frames import create_local_dataframe
from adlens.llm import jobs
from adlens.llm.jaccard import drop_near_duplicates, jaccard_components, voronoi
from adlens.llm.jaccard.blocking import profile_documents, drop_isolated_documents
from adlens.llm.jaccard.shingles import build_shingle_sets
from adlens.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    run_sql,
    split,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_as_dict


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in split(text)]
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def find_similar_pairs(
    shingle_sets: list[set], threshold: Fraction
) -> list[tuple[int, int]]:
    non_empty = [
        (doc_id, shingles) for doc_id, shingles in enumerate(shingle_sets) if shingles
    ]
    return [
        (a, b)
        for (a, x), (b, y) in combinations(non_empty, 2)
        if (overlap := len(x & y)) and overlap >= threshold * len(x | y)
    ]


def brute_force_clusters(
    texts: list[str | None], width: int, similarity: float
) -> dict[int, tuple[int, int, int]]:
    shingle_sets = [get_shingles(text, width) for text in texts]
    labels, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in find_similar_pairs(shingle_sets, Fraction(str(similarity))):
        degrees[a] += 1
        degrees[b] += 1
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return {
        doc_id: (len(shingle_sets[doc_id]), labels[doc_id], degrees[doc_id])
        for doc_id in range(len(texts))
    }


def generate_varied_texts(seed: int) -> list[str | None]:
    """Generate a shuffled mix of near-duplicates, sliding windows, nested suffixes, boilerplate and short texts."""
    rng = random.Random(seed)
    words = generate_text((seed, "stream"), 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        "É",
        "é",
        generate_text(seed, 20_000),
        replace_random_words(generate_text(seed, 20_000), 1, 150),
    ]
    texts += [
        replace_random_words(generate_text((seed, n % 3), 120), n, rng.randrange(5))
        for n in range(150)
    ]
    texts += [" ".join(words[start : start + 90]) for start in range(0, 160, 4)]
    texts += [" ".join(words[-length:]) for length in range(1, 90, 2)]
    texts += [
        f"{generate_text((seed, 'boilerplate'), 60)} {generate_text((seed, n), n)}"
        for n in range(40)
    ]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(12))) for _ in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, similarity, count_links, region_bytes",
    [
        (3, 0.9, True, 8 << 20),
        (5, 0.8, False, 100_000),
        (3, 0.9, True, 100_000),
        (1, 0.4, False, 8 << 20),
    ],
)
def test_components_match_brute_force(
    spark, width, similarity, count_links, region_bytes
):
    texts = generate_varied_texts(seed=width)
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    result_df = jaccard_components(
        docs_df,
        width,
        similarity,
        count_links,
        shard_bytes=50_000,
        region_bytes=region_bytes,
    )
    expected = {
        doc_id: row[: 2 + count_links]
        for doc_id, row in brute_force_clusters(texts, width, similarity).items()
    }
    assert collect_as_dict(result_df, *result_df.columns) == expected


@pytest.mark.parametrize("threshold", [Fraction(9, 10), Fraction(4, 5), Fraction(1, 2)])
def test_voronoi_join_finds_each_similar_pair_exactly_once(threshold):
    texts = [text for text in generate_varied_texts(seed=7) if split(text)]
    shingles, sizes = build_shingle_sets(pa.array(texts), 3)
    cells = list(
        voronoi.join_locally(
            np.split(shingles, sizes.cumsum()[:-1]),
            np.zeros(len(texts), int),
            threshold,
        )
    )
    pairs = [
        (doc_ids[a], doc_ids[b])
        for doc_ids, adjacency in cells
        for a, b in np.argwhere(np.triu(adjacency))
    ]
    assert sorted(pairs) == find_similar_pairs(
        [get_shingles(text, 3) for text in texts], threshold
    )
    assert (
        threshold < 0.9
        or sum(len(doc_ids) ** 2 for doc_ids, _ in cells) < len(texts) ** 2 / 3
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(10)]
    texts = [" ".join(words), " ".join(words[:9]), " ".join(words[1:9])]
    assert collect_as_dict(
        jaccard_components(documents(spark, enumerate(texts)), 1, 0.9),
        "doc_id",
        "component_id",
    ) == {
        0: 0,
        1: 0,
        2: 2,
    }


def test_shared_line_does_not_produce_candidates(spark):
    docs_df = documents(
        spark,
        [
            (n, f"{generate_text('line', 15)}\n{generate_text(n, 100)}")
            for n in range(300)
        ],
    )
    assert (
        profile_documents(docs_df, 5, Fraction(4, 5), 50_000)
        .filter("shingles IS NOT NULL")
        .count()
        == 0
    )


def test_documents_sharing_only_a_template_are_pruned_from_region(spark):
    texts = [
        f"{generate_text('template', 150)} {generate_text(n, 50)}"
        for n in (*range(40), 0, 1)
    ]
    shingles, sizes = build_shingle_sets(pa.array(texts), 5)
    shingle_sets = np.split(shingles, sizes.cumsum()[:-1])
    rows = [
        ("apart" if n == 41 else "together", n, shingle_set.tobytes())
        for n, shingle_set in enumerate(shingle_sets)
    ]
    members_df = create_local_dataframe(
        spark, rows, "region string, doc_id bigint, shingles binary"
    )
    assert sorted(
        row.doc_id
        for row in drop_isolated_documents(members_df, Fraction(4, 5)).collect()
    ) == [0, 40]


def test_large_near_duplicate_cluster_forms_one_component(spark):
    texts = [
        (
            replace_random_words(generate_text("hot", 300), n, 1)
            if n % 3 == 0
            else generate_text(n, 30)
        )
        for n in range(1800)
    ]
    result_df = jaccard_components(
        documents(spark, enumerate(texts)), 3, 0.9, region_bytes=100_000
    )
    assert collect_as_dict(result_df, "doc_id", "component_id") == {
        n: n if n % 3 else 0 for n in range(1800)
    }


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(0, 200)
    rows = [
        (5, text),
        (-2, replace_random_words(text, 0, 1)),
        (7, None),
        (8, None),
        (9, "b"),
        (9, "b"),
        (None, text),
        (None, text),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        -2,
        7,
        8,
        9,
        None,
        None,
    ]


def test_duplicate_ids_resolve_to_longest_text(spark):
    short_text = generate_text(0, 100)
    long_text = generate_text(1, 200)
    rows = [
        (1, short_text),
        (2, short_text),
        (2, long_text),
        (3, long_text),
        (3, "short"),
        (4, None),
        (4, "b"),
        (4, "a"),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*rows, (5, None), (5, None)])
    )
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        (1, short_text),
        (2, long_text),
        (4, "b"),
        (5, None),
    ]


def test_handles_null_ids_and_empty_input(spark):
    assert [
        tuple(row)
        for row in jaccard_components(documents(spark, [(None, "a b")])).collect()
    ] == [(None, 1, None)]
    assert jaccard_components(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, datasets):
    docs_df = jobs.read_table(spark, datasets["tiny"], "documents")
    assert_same_rows(
        jobs.jaccard_join(spark, datasets["tiny"]),
        run_sql(NEAR_DUPLICATE_GROUPS_SQL, documents=docs_df),
    )
