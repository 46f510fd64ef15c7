"""Text quality scoring with regularised quadratic discriminant analysis (Friedman, "Regularized discriminant
analysis", 1989).

Each class is modelled as a Gaussian over twelve transformed text features. High-quality text forms a tight cluster
with low-quality text scattered around it, which per-class covariances can capture but a linear decision boundary
cannot. Fitting requires a single aggregation over all labelled rows.
"""

from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.tasks import (
    select_id_and_text,
    add_package_to_worker_path,
    map_text_batches,
    find_run_starts,
    mix_hashes,
)
from adlens.llm.words import to_code_points, split_words, unicode_categories

_CHARACTER_CLASSES = (
    "other",
    "space",
    "lower",
    "upper",
    "digit",
    "pause",
    "emphasis",
    "symbol",
)

STATISTICS = (
    "log_words",
    "log_word_length",
    "upper_share",
    "digit_share",
    "symbol_share",
    "emphasis_share",
    "pause_share",
    "one_character_words",
    "long_words",
    "reused_words",
    "doubled_words",
    "reused_triples",
)

# Smooth the ratios with a pseudocount of ordinary words so that very short texts do not get extreme values.
_PRIOR_WORDS, _PRIOR_WORD_LENGTH = 20, 5
_LONG_WORD_LENGTH = 15
_MIN_VARIANCE = 1e-4


class Gaussian(NamedTuple):
    """Parameters of one class: the mean, the Cholesky factor of the covariance, and ``log(prior / det(factor))``."""

    mean: np.ndarray
    factor: np.ndarray
    log_weight: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        whitened = (features - self.mean).T.copy()
        for row, weights in enumerate(self.factor):
            whitened[row] /= weights[row]
            whitened[row + 1 :] -= np.outer(self.factor[row + 1 :, row], whitened[row])
        return self.log_weight - 0.5 * sum(whitened**2)


@dataclass(frozen=True)
class QualityModel:
    bad: Gaussian
    good: Gaussian

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            (self.good.log_density(features) - self.bad.log_density(features)) / 2
        )

    def score(self, doc_features: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability of the good class, on ``extract_document_features`` output."""

        def score_batch(features: pa.Array) -> pa.Array:
            return pa.array(
                self.probabilities(
                    features.flatten().to_numpy().reshape(-1, len(STATISTICS))
                )
            )

        add_package_to_worker_path(doc_features.sparkSession)
        return doc_features.withColumn(
            "score", F.arrow_udf(score_batch, "double")("statistics")
        )


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and a ``statistics`` array with the ``STATISTICS`` of its full text.

    Null text is treated as empty, and text of any length, including empty text, can be scored. Null and duplicate IDs
    are preserved, other columns are ignored, and empty input produces an empty result.
    """

    def extract_batch_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = compute_text_statistics(batch["text"])
        vectors = pa.FixedSizeListArray.from_arrays(
            features.ravel(), len(STATISTICS)
        ).cast(pa.list_(pa.float64()))
        return pa.record_batch({"doc_id": batch["doc_id"], "statistics": vectors})

    return map_text_batches(
        select_id_and_text(docs),
        extract_batch_features,
        "doc_id bigint, statistics array<double>",
    )


def fit_quality_model(
    training_data: DataFrame, pooling: float = 0.05, shrinkage: float = 0.1
) -> QualityModel:
    """Fit the model on all ``(statistics, label)`` rows labelled 0 (bad) or 1 (good), including duplicates.

    Each class covariance is blended with the overall covariance by ``pooling``, more strongly for small classes. It is
    then shrunk towards the diagonal of the overall covariance by ``shrinkage``, so a Cholesky factor always exists. If
    a class has no rows, both share one distribution and differ only in their priors. With no rows, every score is 0.5.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("Pooling and shrinkage must lie between 0 and 1.")
    counts, means, covariances = _compute_class_moments(training_data)
    weights = counts / max(counts.sum(), 1)
    overall_mean = weights @ means
    overall_cov = np.tensordot(weights, covariances, 1) + (
        means - overall_mean
    ).T * weights @ (means - overall_mean)

    gaussians = []
    for count, mean, covariance in zip(counts, means, covariances, strict=True):
        class_cov_weight = (1 - pooling) * count / (count + len(STATISTICS))
        covariance = (
            class_cov_weight * covariance + (1 - class_cov_weight) * overall_cov
        )
        covariance = (1 - shrinkage) * covariance + np.diag(
            shrinkage * overall_cov.diagonal() + _MIN_VARIANCE
        )
        factor = np.linalg.cholesky(
            covariance if counts.all() else np.eye(len(STATISTICS))
        )
        gaussians.append(
            Gaussian(
                mean if count else overall_mean,
                factor,
                np.log(count + 1) - np.log(factor.diagonal()).sum(),
            )
        )
    return QualityModel(*gaussians)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text.

    To stabilise variance, sizes use a log transform and ratios use an arcsine square root transform.
    """
    class_table = _build_character_class_table()
    histograms = [
        np.bincount(
            class_table[to_code_points(text)], minlength=len(_CHARACTER_CLASSES)
        )
        for text in texts.to_pylist()
    ]
    char_counts = dict(zip(_CHARACTER_CLASSES, np.transpose(histograms), strict=True))
    n_characters = (
        sum(char_counts.values())
        - char_counts["space"]
        + _PRIOR_WORDS * _PRIOR_WORD_LENGTH
    )

    words = split_words(texts)
    n_words = words.counts + _PRIOR_WORDS
    text_idx = np.repeat(np.arange(len(texts)), words.counts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    codes = words.codes.astype(np.uint64)
    trigram_hashes = mix_hashes(
        mix_hashes(mix_hashes(codes[:-2]) + codes[1:-1]) + codes[2:]
    )
    in_same_text = text_idx[2:] == text_idx[:-2]

    def count_per_text(row_idx: np.ndarray) -> np.ndarray:
        return np.bincount(row_idx, minlength=len(texts))

    def count_duplicates(row_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
        sorted_values = np.concatenate(
            [np.sort(group) for group in np.split(values, find_run_starts(row_idx)[1:])]
        )
        return count_per_text(row_idx) - count_per_text(
            row_idx[find_run_starts(row_idx, sorted_values)]
        )

    ratios = [
        *(
            char_counts[char_class] / n_characters
            for char_class in ("upper", "digit", "symbol", "emphasis", "pause")
        ),
        count_per_text(text_idx[word_lengths == 1]) / n_words,
        count_per_text(text_idx[word_lengths >= _LONG_WORD_LENGTH]) / n_words,
        count_duplicates(text_idx, codes) / n_words,
        count_per_text(
            text_idx[1:][(codes[1:] == codes[:-1]) & (text_idx[1:] == text_idx[:-1])]
        )
        / n_words,
        count_duplicates(text_idx[2:][in_same_text], trigram_hashes[in_same_text])
        / n_words,
    ]
    return np.column_stack(
        [np.log(n_words), np.log(n_characters / n_words), *np.arcsin(np.sqrt(ratios))]
    )


@cache
def _build_character_class_table() -> np.ndarray:
    """Map each code point to its index in ``_CHARACTER_CLASSES``. Uncased letters are treated as lowercase."""
    categories = unicode_categories()
    class_table = np.zeros(len(categories), np.uint8)
    for prefix, char_class in {
        "Z": "space",
        "L": "lower",
        "M": "lower",
        "Lu": "upper",
        "N": "digit",
        "S": "symbol",
    }.items():
        class_table[np.char.startswith(categories, prefix)] = _CHARACTER_CLASSES.index(
            char_class
        )
    for chars, char_class in {
        "\t\n\v\f\r": "space",
        ".,;:。，、": "pause",
        "!?！？": "emphasis",
        "#*%&@/\\_": "symbol",
    }.items():
        class_table[to_code_points(chars)] = _CHARACTER_CLASSES.index(char_class)
    return class_table


def _compute_class_moments(
    training_data: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the count, mean and covariance of each class, or zeros for a class with no rows."""
    n_features = len(STATISTICS)
    rows, columns = np.triu_indices(n_features)
    features = F.col("statistics")
    moments = (
        training_data.filter("label IN (0, 1)")
        .groupBy(F.col("label").cast("int"))
        .agg(
            F.count("*"),
            F.array(*(F.avg(features[i]) for i in range(n_features))),
            F.array(
                *(
                    F.avg(features[i] * features[j])
                    for i, j in zip(rows.tolist(), columns.tolist(), strict=True)
                )
            ),
        )
    )

    counts = np.zeros(2)
    means = np.zeros((2, n_features))
    covariances = np.zeros((2, n_features, n_features))
    for label, count, mean, second_moments in moments.collect():
        counts[label], means[label] = count, mean
        covariances[label, rows, columns] = covariances[label, columns, rows] = (
            second_moments
        )
        covariances[label] -= np.outer(mean, mean)
    return counts, means, covariances
