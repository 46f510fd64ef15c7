"""Integration tests that run the pipeline stages in order on a synthetic corpus with known defects."""

from collections import Counter

import pytest

import corpus_pipeline
from adlens.functions.frames import create_local_dataframe
from adlens.session import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    replace_random_words,
    generate_text,
    split,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_as_dict

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = {
    n: generate_text(n, 150 + n, "ba ke di lo mu sa ri no vu pel gor")
    for n in range(60)
}

# Synthetic low-quality text, exact and near-duplicates, and repeated passages.
DIRTY_DOCS = {
    100: "### ".join(split(CLEAN_DOCS[0])),
    101: CLEAN_DOCS[1],
    102: replace_random_words(CLEAN_DOCS[2], 0, 2),
    103: f"{generate_text(103, 90)}A{PASSAGE}",
    104: f"{generate_text(104, 90)}B{PASSAGE}",
    105: CLEAN_DOCS[59][:500],
    **dict(enumerate(EDGE_CASE_TEXTS, start=200)),
}


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], len(text or ""))
        for doc_id, text in (CLEAN_DOCS | DIRTY_DOCS).items()
    ]
    return with_conflicting_columns(
        create_local_dataframe(spark, [*rows, rows[5]], SCHEMA)
    )


@pytest.fixture(scope="module")
def stages(spark, corpus) -> dict:
    docs_df, stage_outputs = corpus, {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stage_outputs[name] = materialize(stage(spark, docs_df, ""))
    return stage_outputs


def ids(docs_df) -> list[int]:
    return sorted(row.doc_id for row in docs_df.collect())


def test_intermediate_stages_return_document_schema(spark, stages):
    assert [df.dtypes for df in stages.values()][:-1] == [
        create_local_dataframe(spark, [], SCHEMA).dtypes
    ] * 4


def test_filters_low_quality_documents_then_deduplicates(stages):
    assert ids(stages["quality_rules"]) == sorted(
        [*CLEAN_DOCS, 5, 101, 102, 103, 104, 105]
    )
    assert ids(stages["jaccard_join"]) == [*CLEAN_DOCS, 103, 104, 105]


def test_keeps_only_first_occurrence_of_repeated_passage(stages):
    expected_texts = CLEAN_DOCS | {
        103: DIRTY_DOCS[103],
        104: f"{generate_text(104, 90)}B",
    }
    actual = collect_as_dict(stages["suffix_array_dedup"], "doc_id", "text", "n_chars")
    assert actual == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }


def test_mix_matches_source_weights_and_is_fully_packed(stages):
    words_by_source = Counter()
    for row in stages["source_mixing"].collect():
        words_by_source[row.source] += len(split(row.text))
    assert [
        8 * words_by_source[source] / words_by_source.total()
        for source in ("a", "b", None)
    ] == pytest.approx([5, 2, 1], abs=0.15)
    assert ids(stages["best_fit_packing"].filter("piece = 0")) == ids(
        stages["source_mixing"]
    )


def test_end_to_end_run_matches_stage_by_stage_output(spark, corpus, stages, tmp_path):
    assert_same_rows(
        corpus_pipeline.run(spark, write_data_dir(tmp_path, documents=corpus)),
        stages["best_fit_packing"],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark,
            write_data_dir(
                tmp_path, documents=create_local_dataframe(spark, [], SCHEMA)
            ),
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "name, n_rows",
    list(zip(dict(corpus_pipeline.STAGES), [0, 3, 3, 0, 3], strict=True)),
)
def test_each_stage_handles_null_rows(spark, name, n_rows):
    docs_df = with_conflicting_columns(
        create_local_dataframe(
            spark, [(None,) * 5, (1, *(None,) * 4), (2, "", None, None, 0)], SCHEMA
        )
    )
    assert (
        len(dict(corpus_pipeline.STAGES)[name](spark, docs_df, "").collect()) == n_rows
    )
