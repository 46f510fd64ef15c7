"""Language identification with a nearest-centroid classifier.

Each text is a unit vector of TF-IDF weights over its hashed character n-grams. Spherical k-means fits several
centroids per language to cover different scripts, registers and text lengths. A text is assigned the language of the
centroid with the highest cosine similarity, unless that falls below a threshold fitted on the language's own texts.
"""

from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.frames import aggregate
from adlens.llm.expressions import uniform
from adlens.llm.tasks import (
    checkpoint,
    select_id_and_text,
    map_text_batches,
    find_run_starts,
)
from adlens.llm.words import to_code_points, unicode_categories

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_CLUSTERING_PASSES = 8

# The model is broadcast to every executor, at 256 kB per centroid.
_MAX_CENTROIDS = 1024


class _Sparse(NamedTuple):
    features: np.ndarray
    weights: np.ndarray

    def weighted(self, idf: np.ndarray) -> "_Sparse":
        weights = self.weights * idf[self.features]
        return _Sparse(self.features, weights / np.sqrt(weights.dot(weights)))


@dataclass(frozen=True)
class LanguageModel:
    """Each entry of ``languages`` has a unit-norm column in ``centroids`` and a minimum similarity in ``floors``."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray

    def classify(self, text: str) -> tuple[str, str, float]:
        """Return the accepted language, the nearest language, and the cosine similarity to the nearest centroid."""
        term_freqs = _compute_term_frequencies(text)
        if not self.languages or not len(term_freqs.features):
            return UNDETERMINED, UNDETERMINED, 0.0
        vector = term_freqs.weighted(self.idf)
        cosines = vector.weights @ self.centroids.take(vector.features, axis=0)
        best = cosines.argmax()
        nearest = self.languages[best]
        return (
            nearest if cosines[best] >= self.floors[best] else UNDETERMINED,
            nearest,
            min(float(cosines[best]), 1.0),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``language``, ``nearest_language`` and ``score`` (cosine, 0 to 1) for each input row.

        ``language`` is the nearest language, or ``und`` if the score is below its threshold. Both are ``und``, with
        score 0, if the text is null or has no letters, or if the model is empty. Long texts are not truncated. Ties
        are broken by language name. Null and duplicate ids pass through, other columns are ignored, and empty input
        gives empty output.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def classify_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            predictions = zip(
                *map(broadcast_model.value.classify, batch["text"].to_pylist()),
                strict=True,
            )
            names = ["doc_id", "language", "nearest_language", "score"]
            return pa.record_batch(
                [batch["doc_id"], *map(pa.array, predictions)], names
            )

        schema = "doc_id bigint, language string, nearest_language string, score double"
        return map_text_batches(select_id_and_text(docs), classify_batch, schema)


def fit_language_model(
    labelled: DataFrame,
    n_centroids: int = 4,
    sample_per_language: int = 2000,
    tolerance: float = 0.5,
) -> LanguageModel:
    """Fit a model on a random sample of at most ``sample_per_language`` untruncated ``(text, lang)`` rows per language.

    A language's threshold is ``tolerance`` times the first percentile of its sample's cosine similarities. Rows with
    a null language or no letters are ignored, and texts are deduplicated within each language. Sampling depends only
    on the texts, so the same rows give the same model.
    """
    sample = checkpoint(
        _sample_term_frequencies(
            labelled, sample_per_language, _MAX_CENTROIDS // n_centroids
        )
    )
    doc_freqs = np.zeros(_NUM_FEATURES)
    for row in (
        sample.groupBy("lang")
        .applyInArrow(_count_document_frequencies, "holders binary")
        .collect()
    ):
        doc_freqs += np.frombuffer(row.holders, np.int32)
    idf = (1 + np.log((1 + sample.count()) / (1 + doc_freqs))).astype(np.float32)

    def fit_centroids(texts: pa.Table) -> pa.Table:
        centroids, cosines = _fit_spherical_kmeans(
            [tf.weighted(idf) for tf in _unpack_vectors(texts.sort_by("draw"))],
            n_centroids,
        )
        return pa.table(
            {
                "lang": pa.repeat(texts["lang"][0], len(centroids)),
                "centroid": [centroid.tobytes() for centroid in centroids],
                "floor": np.full(
                    len(centroids), tolerance * float(np.quantile(cosines, 0.01))
                ),
            }
        )

    centroid_rows = sorted(
        sample.groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centroid binary, floor double")
        .collect()
    )
    centroid_matrix = np.array(
        [np.frombuffer(row.centroid, np.float32) for row in centroid_rows]
    ).T.copy()
    return LanguageModel(
        idf,
        [row.lang for row in centroid_rows],
        centroid_matrix,
        np.array([row.floor for row in centroid_rows]),
    )


def _sample_term_frequencies(
    labelled: DataFrame, sample_per_language: int, max_languages: int
) -> DataFrame:
    """Sample and vectorize texts. Map-side downsampling limits each language's task to about twice its sample size."""
    texts = labelled.selectExpr("string(lang)", "string(text)").filter(
        "lang IS NOT NULL AND text RLIKE r'\\p{L}'"
    )
    rates = checkpoint(
        aggregate(
            texts,
            ["lang"],
            f"{2 * sample_per_language} / approx_count_distinct(text) AS rate",
        )
    )
    if rates.count() > max_languages:
        raise ValueError(
            f"A model with so many centroids holds at most {max_languages} languages."
        )
    sample = (
        texts.join(F.broadcast(rates), "lang")
        .withColumn("draw", uniform("text"))
        .filter("draw < rate")
        .distinct()
        .withColumn(
            "drawn", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("drawn") <= sample_per_language)
    )

    def vectorize(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = zip(
            *map(_compute_term_frequencies, batch["text"].to_pylist()), strict=True
        )
        packed = (
            pa.array([values.tobytes() for values in column]) for column in vectors
        )
        return pa.record_batch(
            [batch["lang"], batch["draw"], *packed], ["lang", "draw", *_Sparse._fields]
        )

    return map_text_batches(
        sample, vectorize, "lang string, draw double, features binary, weights binary"
    )


def _unpack_vectors(texts: pa.Table) -> list[_Sparse]:
    return [
        _Sparse(np.frombuffer(features, np.uint32), np.frombuffer(weights, np.float32))
        for features, weights in zip(
            texts["features"].to_pylist(), texts["weights"].to_pylist(), strict=True
        )
    ]


def _count_document_frequencies(texts: pa.Table) -> pa.Table:
    doc_freqs = np.zeros(_NUM_FEATURES, np.int32)
    for vector in _unpack_vectors(texts):
        doc_freqs[vector.features] += 1
    return pa.table({"holders": [doc_freqs.tobytes()]})


def _fit_spherical_kmeans(
    vectors: list[_Sparse], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster, seeded with the first ``k`` vectors; return the centroids as rows and each vector's best cosine."""
    assignments = list(enumerate(vectors[:k]))
    for _ in range(_CLUSTERING_PASSES):
        sums = np.zeros((k, _NUM_FEATURES), np.float32)
        for cluster, vector in assignments:
            sums[cluster, vector.features] += vector.weights
        sums = sums[sums.any(axis=1)]
        centroid_matrix = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).T.copy()
        cosines = np.array(
            [
                vector.weights @ centroid_matrix.take(vector.features, axis=0)
                for vector in vectors
            ]
        )
        assignments = zip(cosines.argmax(axis=1), vectors, strict=True)
    return centroid_matrix.T, cosines.max(axis=1)


def _compute_term_frequencies(text: str) -> _Sparse:
    """Return log-scaled counts of a text's hashed letter n-grams, with a separator around each word."""
    lowercase_table, is_letter = _build_letter_tables()
    symbols = lowercase_table.take(to_code_points(f" {text} "))
    symbols = symbols[np.append(True, (symbols[1:] | symbols[:-1]) != 0)]
    if not is_letter.take(symbols).any():
        return _Sparse(np.empty(0, np.uint32), np.empty(0, np.float32))
    ngram_hashes = [np.ones(len(symbols) + 1, np.uint32)]
    for length in range(_MAX_NGRAM_LENGTH):
        prefixes = ngram_hashes[-1][:-1]
        ngram_hashes.append(
            ((prefixes ^ prefixes >> np.uint32(15)) + symbols[length:])
            * np.uint32(0x9E3779B1)
        )
    features = np.sort(
        np.concatenate(ngram_hashes[1:]) >> np.uint32(32 - _FEATURE_BITS)
    )
    starts = find_run_starts(features)
    return _Sparse(
        features[starts],
        1 + np.log(np.diff(starts, append=len(features)), dtype=np.float32),
    )


@cache
def _build_letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two code point lookup tables: the lowercase form (0 unless a letter or mark) and an is-letter flag."""
    is_letter, is_mark = (
        np.char.startswith(unicode_categories(), major) for major in "LM"
    )
    letters_and_marks = np.flatnonzero(is_letter | is_mark)
    lowercase_table = np.zeros(len(is_letter), np.uint32)
    lowercase_table[letters_and_marks] = [
        ord(chr(code_point).lower()[0]) for code_point in letters_and_marks.tolist()
    ]
    return lowercase_table, is_letter
