import math

import numpy as np
import pyarrow as pa
import pytest

from kerbstream.llm.quality import Gaussian, QualityClassifier
from kerbstream.llm.quality_features import FEATURES, extract_text_features
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_edge_case_rows, words
from tests.support import collect_rows

LABELS_SCHEMA = "doc_id long, quality int"


def example(seed: int) -> tuple[str, int]:
    """Generate synthetic prose (label 1) or one of four deliberately corrupted variants (label 0)."""
    tokens = words(seed, 30 + seed % 200)
    corrupted = [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        "### ".join(tokens),
        " ".join(tokens[:1] * len(tokens)),
    ]
    return (
        (corrupted[seed // 3 % 4], 0)
        if seed % 3 == 0
        else (" ".join(tokens).replace("a ", "a. "), 1)
    )


def scores(spark, classifier, texts):
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", classifier.score("text")
    )
    return [score for _, score in sorted(collect_rows(scored_df))]


def test_classifies_unseen_texts_despite_edge_case_rows_and_noisy_labels(spark):
    docs_df = documents(
        spark,
        [*((seed, example(seed)[0]) for seed in range(300)), *make_edge_case_rows()],
    )
    labels = [
        *((seed, example(seed)[1]) for seed in range(300)),
        (1, 1),
        (2, 0),
        (4, None),
        (5, 7),
        (None, 0),
        (-5, 1),
    ]
    classifier = QualityClassifier.fit(docs_df, documents(spark, labels, LABELS_SCHEMA))
    assert classifier.prior_log_odds == pytest.approx(math.log(200 / 101))

    texts, true_labels = zip(*map(example, range(1000, 1200)))
    assert (
        np.mean((np.array(scores(spark, classifier, texts)) >= 0.3) == true_labels)
        >= 0.98
    )
    null_score, empty_score, blank_score, *other_scores = scores(
        spark, classifier, [text for _, text in make_edge_case_rows()]
    )
    assert null_score == empty_score == blank_score == 0 and all(
        0 <= score <= 1 for score in other_scores
    )


@pytest.mark.parametrize(
    ("labels", "share"), [([], 1 / 2), ([(1, 1)], 2 / 3), ([(1, 0), (2, 0)], 1 / 4)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, share
):
    classifier = QualityClassifier.fit(
        documents(spark, [(1, "a b"), (2, "C!")]),
        documents(spark, labels, LABELS_SCHEMA),
    )
    assert scores(spark, classifier, ["a b", "!", example(1)[0]]) == pytest.approx(
        [share] * 3
    )


def test_cholesky_log_density_matches_multivariate_normal_formula():
    points = np.random.default_rng(0).normal(size=(20, 3)) @ np.triu(np.ones((3, 3)))
    mean = points.mean(axis=0)
    covariance = np.cov(points.T)
    mahalanobis_sq = np.einsum(
        "ij,jk,ik->i", points - mean, np.linalg.inv(covariance), points - mean
    )
    expected = -(mahalanobis_sq + np.log(np.linalg.det(math.tau * covariance))) / 2
    assert Gaussian.of(mean, covariance).log_density(points) == pytest.approx(expected)


def test_features_are_finite_and_independent_of_batching():
    batch_features = extract_text_features(pa.array(EDGE_CASE_TEXTS))
    assert (
        batch_features.shape == (len(EDGE_CASE_TEXTS), len(FEATURES))
        and np.isfinite(batch_features).all()
    )
    assert batch_features == pytest.approx(
        np.vstack(
            [
                extract_text_features(pa.array([text], pa.string()))
                for text in EDGE_CASE_TEXTS
            ]
        )
    )
