"""Tests for the language and quality classifiers on held-out documents and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adlens.functions.frames import create_local_dataframe
from adlens.llm import jobs
from adlens.llm.language import fit_language_model
from adlens.llm.quality_model import (
    STATISTICS,
    extract_document_features,
    fit_quality_model,
    compute_text_statistics,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_as_dict

# Synthetic languages. The last one is written in two scripts.
SYLLABLES = [
    ("aa", "ba ke di lo mu"),
    ("bb", "sch ung ei ber ke"),
    ("cc", "ján zo šte vi"),
    ("cc", "ян зо ште ви"),
]
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 40, SYLLABLES[n % 4][1]), SYLLABLES[n % 4][0])
        for n in range(400)
    ]
    rows += [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, "qqq xxx", None),
        *[rows[0]] * 300,
    ]
    return fit_language_model(
        with_conflicting_columns(create_local_dataframe(spark, rows, LABELLED_SCHEMA)),
        sample_per_language=30,
    )


class TestLanguage:
    def test_predicts_language_of_unseen_texts_in_both_scripts(self, spark, model):
        texts = [
            generate_text(-n, 20_000 if n == 1 else 15, SYLLABLES[n % 4][1]).upper()
            for n in range(1, 80)
        ]
        predictions = collect_as_dict(
            model.predict(documents(spark, enumerate(texts, start=1))),
            "doc_id",
            "language",
        )
        assert predictions == {n: SYLLABLES[n % 4][0] for n in range(1, 80)}
        assert (
            set(model.languages) == {"aa", "bb", "cc"}
            and model.languages.count("cc") > 1
        )

    def test_rejects_unknown_language_by_distance(self, model):
        language, nearest, score = model.classify(generate_text(0, 60, "αλ φα βη τα"))
        assert language == "und" and nearest in model.languages and 0 <= score < 0.2

    def test_texts_without_letters_are_undetermined(self, spark, model):
        rows = [*enumerate(EDGE_CASE_TEXTS), (None, "́"), (None, "́")]
        predictions = model.predict(
            with_conflicting_columns(documents(spark, rows))
        ).collect()
        undetermined_ids = [
            row.doc_id
            for row in predictions
            if row.nearest_language == "und" and row.score == 0
        ]
        assert len(predictions) == len(rows) and sorted(undetermined_ids, key=str) == [
            0,
            1,
            2,
            6,
            None,
            None,
        ]

    def test_handles_empty_training_data(self, spark):
        model = fit_language_model(create_local_dataframe(spark, [], LABELLED_SCHEMA))
        assert (
            model.classify("text") == ("und", "und", 0)
            and model.predict(documents(spark, [])).collect() == []
        )

    def test_job_is_accurate_without_label_leakage(self, spark, datasets, tmp_path):
        docs = jobs.read_table(spark, datasets["sample"], "documents")
        masked_df = docs.withColumn(
            "lang", F.expr("if(crc32(string(doc_id)) % 4 = 2, 'leak', lang)")
        )
        predictions = jobs.language_id(
            spark, write_data_dir(tmp_path, documents=masked_df)
        ).collect()
        true_labels = collect_as_dict(docs, "doc_id", "lang")
        assert len(predictions) == len(true_labels)
        assert all(
            row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
            and 0 <= row.score <= 1
            for row in predictions
        )
        assert (
            np.mean(
                [
                    row.lang_pred == true_labels[row.doc_id]
                    for row in predictions
                    if row.held_out
                ]
            )
            > 0.97
        )


class TestQuality:
    @staticmethod
    def labelled(spark, statistics, labels):
        rows = zip(np.asarray(statistics).tolist(), labels, strict=True)
        return create_local_dataframe(
            spark, rows, "statistics array<double>, label int"
        )

    def test_scores_match_gaussian_posterior(self, spark):
        rng = np.random.default_rng(0)
        num_features = len(STATISTICS)
        class_samples = [
            rng.normal(size=(n, num_features)) @ rng.normal(np.eye(num_features), 0.1)
            for n in (80, 300)
        ]
        features = np.concatenate(class_samples)
        model = fit_quality_model(
            self.labelled(spark, features, [0] * 80 + [1] * 300),
            pooling=0.2,
            shrinkage=0.3,
        )

        global_cov = np.cov(features.T, bias=True)
        densities = []
        for samples in class_samples:
            class_cov_weight = 0.8 * len(samples) / (len(samples) + num_features)
            covariance = 0.7 * (
                class_cov_weight * np.cov(samples.T, bias=True)
                + (1 - class_cov_weight) * global_cov
            )
            covariance += np.diag(0.3 * global_cov.diagonal() + 1e-4)
            centered = features - samples.mean(axis=0)
            distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
            densities.append(
                (len(samples) + 1)
                * np.exp(-distances / 2)
                / np.sqrt(np.linalg.det(covariance))
            )
        assert model.probabilities(features) == pytest.approx(
            densities[1] / sum(densities)
        )

    def test_statistics_are_independent_of_batching(self):
        texts = [
            *(text or "" for text in EDGE_CASE_TEXTS),
            "x x x x",
            "x x",
            generate_text(0, 30_000),
        ]
        batch_stats = compute_text_statistics(pa.array(texts))
        assert np.isfinite(batch_stats).all()
        assert batch_stats.tolist() == [
            compute_text_statistics(pa.array([text]))[0].tolist() for text in texts
        ]

    @pytest.mark.parametrize(
        "labels, score",
        [([], 0.5), ([None, 7], 0.5), ([1, 1], 0.75), ([0, 1, 0, 0], 1 / 3)],
    )
    def test_uninformative_training_data_falls_back_to_prior(
        self, spark, labels, score
    ):
        model = fit_quality_model(
            self.labelled(spark, np.ones((len(labels), len(STATISTICS))), labels)
        )
        rows = [*enumerate(EDGE_CASE_TEXTS), (None, "same"), (None, "same")]
        scored_df = model.score(
            with_conflicting_columns(
                extract_document_features(
                    with_conflicting_columns(documents(spark, rows))
                )
            )
        )
        assert [row.score for row in scored_df.collect()] == pytest.approx(
            [score] * len(rows)
        )
        assert (
            model.score(extract_document_features(documents(spark, []))).collect() == []
        )

    def test_job_is_accurate_without_label_leakage(self, spark, datasets, tmp_path):
        docs, labels_df = (
            jobs.read_table(spark, datasets["sample"], table)
            for table in ("documents", "labels")
        )
        scored_df = jobs.quality_classifier(spark, datasets["sample"])
        held_out = scored_df.filter("held_out").join(labels_df, "doc_id").collect()
        assert (
            scored_df.count() == docs.count()
            and np.mean([row.predicted == row.quality for row in held_out]) > 0.95
        )

        flipped_df = labels_df.withColumn(
            "quality", F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
        )
        assert_same_rows(
            jobs.quality_classifier(
                spark, write_data_dir(tmp_path, documents=docs, labels=flipped_df)
            ),
            scored_df,
        )

    def test_duplicate_labels_do_not_cause_join_fanout(self, spark, tmp_path):
        doc_rows = [(n, generate_text(n, 40 + n)) for n in range(40)]
        docs = documents(spark, doc_rows + doc_rows[:4] * 50)
        labels = [(n, n % 2) for n in range(40)]

        def run_job(subdir, label_rows):
            labels_df = create_local_dataframe(
                spark, label_rows, "doc_id int, quality int"
            )
            return jobs.quality_classifier(
                spark,
                write_data_dir(tmp_path / subdir, documents=docs, labels=labels_df),
            )

        assert_same_rows(
            run_job("repeated", labels + labels[:4] * 50 + [(None, 1), (5, None)]),
            run_job("once", labels),
        )
