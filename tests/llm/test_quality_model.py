"""Test quality classifier scores against the closed-form posterior and the class prior."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    generate_prose,
    write_table,
)
from tests.support import create_df, read_table
from threadmill.llm import quality_model
from threadmill.llm.quality_model import (
    extract_features,
    fit_quality_model,
    score_quality,
)

LABELS_SCHEMA = "doc_id long, quality int"
# Every third text is deliberately corrupted, some only slightly.
TEXTS = [
    generate_prose(random.Random(n), 30 + 3 * n).replace(" ", " ## ", (n % 3 == 0) * n)
    for n in range(90)
]
QUALITY_LABELS = [(n, int(n % 3 > 0)) for n in range(90)]


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    texts = [*TEXTS, *EDGE_CASE_TEXTS, generate_prose(random.Random(0), 200_000)]
    ignored_labels = [
        (1, 1),
        (90, None),
        (91, 7),
        (92, 0),
        (92, 1),
        (None, 1),
        (5000, 0),
    ]
    docs = create_documents_df(spark, texts)
    model = fit_quality_model(
        docs,
        create_df(spark, QUALITY_LABELS + ignored_labels, "doc_id int, quality int"),
        0.3,
    )

    features = extract_features([(text or "").encode() for text in texts])
    train_features = features[:90]
    train_labels = np.array(QUALITY_LABELS)[:, 1]
    log_joint = []
    for class_features in (
        train_features[train_labels == 0],
        train_features[train_labels == 1],
    ):
        covariance = 0.7 * np.cov(class_features.T, bias=True) + 0.3 * np.diag(
            train_features.var(axis=0)
        )
        covariance += quality_model.RIDGE * np.eye(len(covariance))
        centered = features - class_features.mean(axis=0)
        mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        _, log_det = np.linalg.slogdet(covariance)
        log_joint.append(
            np.log(len(class_features) + 1) - (mahalanobis_sq + log_det) / 2
        )
    expected = np.exp(log_joint[1] - np.logaddexp(*log_joint))

    actual = collect_sorted(score_quality(docs, model))
    assert [row.score for row in actual] == pytest.approx(expected, abs=1e-7)
    assert [row.predicted for row in actual] == (expected >= 0.3).tolist()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(0, 0)], 1 / 3)]
)
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    docs = create_documents_df(spark, TEXTS[:5])
    actual = score_quality(
        docs, fit_quality_model(docs, create_df(spark, labels, LABELS_SCHEMA))
    ).collect()
    assert [row.score for row in actual] == pytest.approx([score] * 5)
