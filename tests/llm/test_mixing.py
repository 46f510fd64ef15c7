"""Tests for source mixing against iterative redistribution, and for hypergeometric shard assignment."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adlens.functions.frames import create_local_dataframe
from adlens.llm import jobs
from adlens.llm.mixing import (
    assign_cyclic_weights,
    assign_blocks_to_shards,
    fetch_drawn_rows,
    sample_hypergeometric,
    plan_mix,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    generate_text,
    split,
    with_conflicting_columns,
)
from tests.support import collect_as_dict

# Covers a large source, small sources that hit their repetition cap, a wordless source, nulls, edge cases and duplicates.
ROWS = [
    *((n, "hot", generate_text(n, 20 + n % 70)) for n in range(300)),
    *(
        (
            300 + n,
            ["A", "b", "é", "\U0001f600", "￿", None][n % 6],
            generate_text(-n, 5 + n),
        )
        for n in range(50)
    ),
    *((400 + n, "b", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    *[
        (500, "empty", None),
        (501, "A", "said twice"),
        (501, "A", "said twice"),
        (None, "A", "no id"),
    ],
]


def make_documents_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, source string, text string")
    )


def compute_expected_targets(rows) -> dict:
    word_counts = Counter()
    for _, source, text in rows:
        word_counts[source] += len(split(text))
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        words_per_weight = (word_counts.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * word_counts[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * word_counts[source]
            del weights[source]


@pytest.mark.parametrize(
    "good, total, draws", [(7, 20, 9), (19, 20, 10), (5, 5, 3), (3, 9, 0)]
)
def test_samples_follow_hypergeometric_distribution(spark, good, total, draws):
    sample_col = sample_hypergeometric(
        *(F.lit(n).cast("long") for n in (good, total, draws)), F.col("id")
    )
    counts = collect_as_dict(
        spark.range(10_000).groupBy(sample_col.alias("drawn")).count(), "drawn", "count"
    )
    expected_pmf = [
        math.comb(good, k)
        * math.comb(total - good, draws - k)
        / math.comb(total, draws)
        for k in range(draws + 1)
    ]
    assert [counts.get(k, 0) / 10_000 for k in range(draws + 1)] == pytest.approx(
        expected_pmf, abs=0.015
    )


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    sample_col = sample_hypergeometric(
        *(F.lit(n).cast("long") for n in (40_000, 10**10, 5 * 10**9)), F.col("id")
    )
    mean, stddev = (
        spark.range(200)
        .select(sample_col.alias("n"))
        .agg(F.avg("n"), F.std("n"))
        .first()
    )
    assert mean == pytest.approx(20_000, abs=25) and stddev == pytest.approx(
        100, rel=0.2
    )


@pytest.mark.parametrize("shards, streams", [(1, 3), (13, 5), (300, 260)])
def test_assigns_each_block_once_and_balances_shards(spark, shards, streams):
    quotas = [
        (stream, 3000 if stream == 1 else stream % 7 * 10) for stream in range(streams)
    ]
    assignments = assign_blocks_to_shards(
        create_local_dataframe(spark, quotas, "stream bigint, blocks bigint"),
        shards,
        seed=0,
    ).collect()
    assert sorted(row[:2] for row in assignments) == [
        (stream, block) for stream, n_blocks in quotas for block in range(n_blocks)
    ]
    shard_sizes = Counter(row.shard for row in assignments)
    assert (
        sorted(shard_sizes) == list(range(shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1 + streams // 256
    )


def test_job_meets_word_target_for_each_source(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, documents=make_documents_df(spark, ROWS))
    result_df = jobs.source_mixing(spark, data_dir)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    result_rows = result_df.collect()
    targets = compute_expected_targets(ROWS)
    words_by_source = defaultdict(int)
    assert Counter(row[:2] for row in result_rows) == Counter(
        (doc_id, len(split(text))) for doc_id, _, text in ROWS
    )
    source_by_id = {doc_id: source for doc_id, source, _ in ROWS}
    for row in result_rows:
        assert (
            row.target == pytest.approx(targets[source_by_id[row.doc_id]])
            and 0 <= row.taken <= 3 * row.size
        )
        words_by_source[source_by_id[row.doc_id]] += row.taken
    assert words_by_source == pytest.approx(targets, abs=0.5)

    reordered_dir = write_data_dir(
        tmp_path / "again",
        documents=make_documents_df(spark, ROWS[::-1]).repartition(5),
    )
    assert sorted(
        jobs.source_mixing(spark, reordered_dir).collect(), key=repr
    ) == sorted(result_rows, key=repr)


@pytest.mark.parametrize("whole_documents", [False, True])
def test_mix_produces_balanced_shuffled_shards(spark, whole_documents):
    docs_df = make_documents_df(spark, ROWS)
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    mix_plan = plan_mix(
        docs_df,
        weights_df,
        whole_documents=whole_documents,
        block_words=100,
        shard_words=4000,
    )
    mixed_rows = mix_plan.apply().collect()

    words_by_source = Counter()
    shard_sizes = Counter()
    for row in mixed_rows:
        words_by_source[row.source] += len(split(row.text))
        shard_sizes[row.shard] += len(split(row.text))
    targets = {
        source: target
        for source, target in compute_expected_targets(ROWS).items()
        if target
    }
    assert dict(words_by_source) == pytest.approx(
        targets, abs=45 if whole_documents else 0.5
    )
    assert ({row[:3] for row in mixed_rows} <= set(ROWS)) == whole_documents
    assert len(shard_sizes) == mix_plan.shards == 5 and max(
        shard_sizes.values()
    ) < 1.25 * min(shard_sizes.values())
    assert (
        len({row.source for row in mixed_rows[:40]}) > 2
        and mixed_rows[0].words == "extra"
    )


def test_unweighted_sources_and_empty_input_produce_no_rows(spark):
    docs_df = make_documents_df(
        spark, [(1, "a", "one two"), (2, "b", "three four"), (3, "c", "five six seven")]
    )
    weights_df = create_local_dataframe(
        spark,
        [("a", 1.0), ("b", 0.0), ("unknown", 9.0)],
        "source string, weight double",
    )
    assert [row.doc_id for row in plan_mix(docs_df, weights_df).apply().collect()] == [
        1,
        1,
        1,
    ]
    assert plan_mix(docs_df.limit(0), weights_df).apply().collect() == []


def test_preserves_rows_that_differ_only_in_passthrough_columns(spark):
    rows = [
        (1, "a", "one two", *extra_values)
        for extra_values in [("en", None), (None, "en"), ("de", "x"), ("de", "x")]
    ]
    docs_df = create_local_dataframe(
        spark,
        rows,
        "doc_id bigint, source string, text string, lang string, `a.b` string",
    )
    docs_df = docs_df.withColumn("tags", F.create_map(F.lit("lang"), "lang"))
    mixed_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, [1])).apply()
    assert Counter(row[:5] for row in mixed_df.collect()) == Counter(rows)


def test_fetch_spreads_skewed_join_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    draws_df = session.range(9000).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id)) AS row_key"
    )
    fetched_df = fetch_drawn_rows(
        draws_df, draws_df.selectExpr("row_key", "concat('text ', row_key) AS text")
    )
    result_rows = fetched_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((row.id, row.text) for row in result_rows) == [
        (n, f"text {n if n % 3 else 0}") for n in range(9000)
    ]
    assert (
        max(Counter(row.task for row in result_rows if row.row_key == "0").values())
        < 1000
    )
