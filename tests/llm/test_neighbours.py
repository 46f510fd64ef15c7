"""Tests for forest-based approximate nearest neighbour search against brute force."""

from collections import defaultdict

import numpy as np
import pytest

from adlens.functions.frames import create_local_dataframe
from adlens.llm import jobs
from adlens.llm.neighbours import Forest, build_index, search
from tests.llm.corpora import with_conflicting_columns


def make_embeddings_df(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id bigint, embedding array<double>")


def collect_ranked_neighbours(result_df) -> dict[int, list[tuple[int, float]]]:
    neighbours = defaultdict(list)
    for row in sorted(result_df.collect()):
        neighbours[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def recall_at_k(neighbours: dict, vectors: np.ndarray, k: int) -> float:
    hits = 0
    for query_id, matches in neighbours.items():
        scores = vectors @ vectors[query_id]
        assert [score for _, score in matches] == pytest.approx(
            sorted((scores[vec_id] for vec_id, _ in matches), reverse=True)
        )
        scores[query_id] = -np.inf
        hits += len({vec_id for vec_id, _ in matches} & set(np.argsort(-scores)[:k]))
    return hits / (k * len(neighbours))


@pytest.mark.parametrize("shape", ["uniform", "uneven lengths", "one tight cluster"])
def test_recall_across_multiple_shards_and_query_blocks(spark, shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 24))
    if shape == "uneven lengths":
        vectors *= rng.lognormal(size=(6000, 1))
    if shape == "one tight cluster":
        vectors[::3] = 1 + 1e-3 * vectors[::3]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, k=10, trees=8, leaf_size=16, shard_values=50_000)
    neighbours = collect_ranked_neighbours(
        search(index, embeddings_df.filter("vec_id % 50 = 0"), k=10, block_queries=50)
    )
    assert (
        sorted(neighbours) == list(range(0, 6000, 50))
        and recall_at_k(neighbours, vectors, 10) >= 0.9
    )


def test_clustered_data_requires_few_probes():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(100, 32)).repeat(80, axis=0) + 0.3 * rng.normal(
        size=(8000, 32)
    )
    forest = Forest.grow(np.arange(8000), vectors, trees=8, leaf_size=32, seed=0)
    assert 32 * forest.probes_for(0.96, 10) < 800
    assert all(
        sorted(layout) == list(range(8000)) for layout in forest.layouts.tolist()
    )


def test_skips_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    nan, inf = float("nan"), float("inf")
    invalid_rows = [
        (1, None),
        (2, []),
        (3, [0.0, -0.0]),
        (4, [1.0, None]),
        (5, [nan, 1.0]),
        (6, [-inf, 1.0]),
    ]
    invalid_rows += [(None, [9.0, 9.0])]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (9, [2.0, 5.0]),
        (8, [2.0, -1.0]),
        (7, [-1.0, 0.0]),
        (10, [1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, invalid_rows + valid_rows)
    )
    neighbours = collect_ranked_neighbours(
        search(build_index(embeddings_df), embeddings_df)
    )
    assert sorted(neighbours) == [0, 7, 8, 9] and neighbours[0] == [
        (8, 2.0),
        (9, 2.0),
        (7, -1.0),
    ]


def test_returns_smallest_ids_among_duplicate_vectors(spark):
    vectors = np.random.default_rng(2).uniform(-1, 1, size=(3000, 8))
    vectors[::3] = 2
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    neighbours = collect_ranked_neighbours(
        search(
            build_index(embeddings_df, k=3, shard_values=10_000),
            embeddings_df.filter("vec_id IN (3, 2997)"),
            k=3,
        )
    )
    assert neighbours == {
        3: [(0, 32), (6, 32), (9, 32)],
        2997: [(0, 32), (3, 32), (6, 32)],
    }


def test_empty_index_returns_no_neighbours(spark):
    assert (
        search(
            build_index(make_embeddings_df(spark, [])),
            make_embeddings_df(spark, [(0, [1.0])]),
        ).collect()
        == []
    )


def test_job_returns_neighbours_for_every_twentieth_embedding(spark, datasets):
    rows = sorted(jobs.read_table(spark, datasets["sample"], "embeddings").collect())
    neighbours = collect_ranked_neighbours(
        jobs.nearest_neighbours(spark, datasets["sample"])
    )
    assert {
        query_id: len(matches) for query_id, matches in neighbours.items()
    } == dict.fromkeys(range(0, len(rows), 20), 20)
    assert recall_at_k(neighbours, np.array([row.embedding for row in rows]), 20) >= 0.9


@pytest.mark.parametrize("outlier", [1.0, 1e30])
def test_reranking_resolves_differences_below_float32_precision(outlier):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(4, 16)).repeat(100, axis=0) + 1e-8 * rng.normal(
        size=(400, 16)
    )
    vectors[0] *= outlier
    forest = Forest.from_bytes(
        Forest.grow(np.arange(400), vectors, trees=2, leaf_size=16, seed=0).to_bytes()
    )
    for query in rng.normal(size=(20, 16)):
        ids, _ = forest.nearest(query, k=5, probes=64, without=None)
        assert ids.tolist() == np.argsort(-vectors @ query)[:5].tolist()
