"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is a Gaussian over the features, with a covariance that is shrunk towards the variances
of all labelled documents (Friedman, "Regularized Discriminant Analysis", 1989). Fitting is one
aggregation of moments over every labelled row, and scoring is one pass without a shuffle.
"""

import string
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, posexplode

from threadmill.llm.batches import as_bytes, with_arrow_columns
from threadmill.operators.membership import prefilter
from threadmill.operators.skew import lookup
from threadmill.runtime import spread

FEATURE_NAMES = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "symbols",
    "prose_marks",
    "echoed_words",
    "reused_words",
)
# Added to every variance so that a near-constant feature cannot dominate the score.
RIDGE = 5e-4

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in (
            string.ascii_uppercase,
            string.digits,
            set(string.punctuation) - set(_PROSE_PUNCTUATION),
            _PROSE_PUNCTUATION,
        )
    ],
    np.int64,
)
# Ratios are computed as if each text had this many extra plain words, to reduce noise in short texts.
_SMOOTHING_WORDS = 20
_TYPICAL_WORD_BYTES = 6


def _compute_text_statistics(text: bytes) -> list[float]:
    """Return raw statistics in `FEATURE_NAMES` order: two sizes, then byte and word ratios."""
    words = text.split()
    n_words = len(words) + _SMOOTHING_WORDS
    n_bytes = len(text) + _SMOOTHING_WORDS * _TYPICAL_WORD_BYTES
    class_counts = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return [
        n_words,
        n_bytes / n_words,
        *(class_counts / n_bytes),
        sum(map(eq, words, words[1:])) / n_words,
        (len(words) - len(set(words))) / n_words,
    ]


def extract_features(texts: list[bytes]) -> np.ndarray:
    """Return one feature row per text: the log of each size and the arcsine square root of each ratio."""
    stats = np.array([_compute_text_statistics(text) for text in texts])
    return np.hstack([np.log(stats[:, :2]), np.arcsin(np.sqrt(stats[:, 2:]))])


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal distribution with a precomputed Cholesky `factor` of its covariance."""

    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density, omitting the constant shared by all Gaussians of this dimension."""
        whitened = np.linalg.solve(self.factor, (features - self.mean).T)
        return -0.5 * (whitened**2).sum(axis=0) - np.log(np.diag(self.factor)).sum()


@dataclass(frozen=True)
class QualityModel:
    """Prior log odds of a good document, plus the bad and good class distributions if both were fitted."""

    prior_log_odds: float
    classes: tuple[Gaussian, Gaussian] | None

    def probability(self, features: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.classes:
            bad, good = self.classes
            log_odds += good.log_density(features) - bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products `x x^T` per class, where `x` is the feature vector with a leading 1."""
    size = len(FEATURE_NAMES) + 1
    index_pairs = list(zip(*np.triu_indices(size)))
    x = [lit(1.0), *(col("features")[i] for i in range(size - 1))]
    products = array(*(x[i] * x[j] for i, j in index_pairs))
    sums = (
        examples.select("quality", posexplode(products))
        .groupBy("quality", "pos")
        .sum("col")
    )
    moments = np.zeros((2, size, size))
    for quality, pos, value in sums.collect():
        i, j = index_pairs[pos]
        moments[quality, i, j] = moments[quality, j, i] = value
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, shrinkage: float = 0.05
) -> QualityModel:
    """Fit a model on all `docs` labelled 0 (bad) or 1 (good) in `labels` `(doc_id, quality)`.

    Other label values, null ids and ids with conflicting labels are ignored, and duplicate labels
    count once. If either class has no examples, every score is the smoothed proportion of good
    examples, which is 0.5 when there are no examples at all.

    Args:
        shrinkage: The weight of the overall feature variances in each class's covariance.
    """
    if not 0 <= shrinkage <= 1:
        raise ValueError("The shrinkage must be from 0 to 1.")
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            expr("int(IF(min(quality) = max(quality), min(quality), NULL)) AS quality")
        )
        .filter("quality IS NOT NULL")
    )
    doc_features = with_arrow_columns(
        prefilter(
            spread(docs.select("doc_id", "text")),
            _cast_label_ids(docs, valid_labels),
            ["doc_id"],
        ),
        ["text"],
        lambda texts: {"features": list(extract_features(as_bytes(texts)))},
        "features array<double>",
    )
    moments = _compute_class_moments(
        lookup(doc_features.drop("text"), valid_labels, ["doc_id"])
    )
    n_bad, n_good = moments[:, 0, 0]
    prior_log_odds = float(np.log((n_good + 1) / (n_bad + 1)))
    if not (n_bad and n_good):
        return QualityModel(prior_log_odds, None)

    _, overall_covariance = _mean_and_covariance(moments.sum(axis=0))
    regulariser = np.diag(shrinkage * np.diag(overall_covariance) + RIDGE)
    bad, good = (
        Gaussian(mean, np.linalg.cholesky((1 - shrinkage) * covariance + regulariser))
        for mean, covariance in map(_mean_and_covariance, moments)
    )
    return QualityModel(prior_log_odds, (bad, good))


def _cast_label_ids(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Cast the label ids to the `doc_id` type of `docs` so that equal ids have equal hashes."""
    return labels.select(
        col("doc_id").try_cast(docs.select("doc_id").schema[0].dataType)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score`, the probability that a text is good, and `predicted`, 1 if `score >= threshold`.

    Scoring uses the full text and no other column. Null and empty texts are scored like any other,
    and identical texts get identical scores.

    Texts may be of any length. Empty input gives empty output. Existing output columns are overwritten.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        scores = model.probability(extract_features(as_bytes(texts)))
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return with_arrow_columns(
        spread(docs), ["text"], score_batch, "score double, predicted int"
    )
