"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over ``quality_features``. Spark aggregates the moments of all
labelled documents, so fitting needs no sampling, and the model is just two small matrices.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from kerbstream.llm.calibration import sigmoid
from kerbstream.llm.documents import doc_id, text_or_empty
from kerbstream.llm.quality_features import FEATURES, has_words, extract_text_features
from kerbstream.llm.tables import temporary_tables
from kerbstream.llm.udfs import map_blocks, text_udf
from kerbstream.operators.lookups import Lookup

_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal distribution with a precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        squared_distances = np.square((points - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return (
            np.log(np.diag(self.whitening)).sum()
            - (squared_distances + len(self.mean) * math.log(math.tau)) / 2
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Class-conditional distributions for poor and good documents, with the prior log-odds of the good class."""

    poor: Gaussian
    good: Gaussian
    prior_log_odds: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        pooling: float = 0.1,
        shrinkage: float = 0.1,
    ) -> "QualityClassifier":
        """Train on all ``docs`` whose ``doc_id`` has a ``label_col`` value of 0 (poor) or 1 (good) in ``labels``.

        Null ids, other label values and ids with conflicting labels are ignored. Repeated labels are deduplicated.
        """
        valid = (
            labels.select(doc_id(), col(label_col).cast("int").alias("label"))
            .dropna()
            .where("label IN (0, 1)")
        )
        doc_labels = valid.groupBy("doc_id").agg(
            expr("if(min(label) = max(label), min(label), NULL) AS label")
        )
        with temporary_tables(docs.sparkSession) as materialise:
            texts = docs.select(doc_id(), text_or_empty())
            examples = (
                Lookup(doc_labels, "doc_id", "label", keep=materialise)
                .enrich(texts, "doc_id", "label")
                .dropna()
            )
            cells = (
                map_blocks(examples, _compute_block_moments, "cell int, total double")
                .groupBy("cell")
                .sum("total")
                .collect()
            )
        moments = np.zeros((2, len(FEATURES) + 1, len(FEATURES) + 1))
        for cell, total in cells:
            moments.flat[cell] = total
        return cls.from_moments(moments, pooling, shrinkage)

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> "QualityClassifier":
        """Build the model from per-class sums of ``outer(x, x)``, where ``x`` is the feature vector with a leading 1.

        Each class covariance is shrunk towards the pooled covariance by ``pooling`` (more for small
        classes), then towards its own diagonal by ``shrinkage``. A class with no examples uses the
        other class's distribution, so the score reduces to the smoothed fraction of good examples.
        """
        counts = moments[:, 0, 0]
        sums = moments[:, 0, 1:]
        products = moments[:, 1:, 1:]
        n_features = sums.shape[1]
        global_mean = sums.sum(axis=0) / max(counts.sum(), 1)
        means = [
            total / count if count else global_mean
            for total, count in zip(sums, counts)
        ]
        scatters = [
            product - count * np.outer(mean, mean)
            for product, count, mean in zip(products, counts, means)
        ]
        pooled_cov = sum(scatters) / max(counts.sum(), 1)

        def fit_gaussian(
            count: float, mean: np.ndarray, scatter: np.ndarray
        ) -> Gaussian:
            blended = (1 - pooling) * (scatter + n_features * pooled_cov) / (
                count + n_features
            ) + pooling * pooled_cov
            diagonal = np.diag(shrinkage * np.diag(blended) + _MIN_VARIANCE)
            return Gaussian.of(mean, (1 - shrinkage) * blended + diagonal)

        return cls(
            *map(fit_gaussian, counts, means, scatters),
            math.log((counts[1] + 1) / (counts[0] + 1))
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(
            self.prior_log_odds
            + self.good.log_density(features)
            - self.poor.log_density(features)
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good quality. Null texts and texts with no words score 0."""

        def score_block(texts: pa.Array) -> pa.Array:
            features = extract_text_features(texts)
            return pa.array(self.probability(features) * has_words(features))

        return text_udf(score_block, "double")(text)


def _compute_block_moments(block: pa.RecordBatch) -> Sequence[dict]:
    features = np.insert(extract_text_features(block["text"]), 0, 1, axis=1)
    labels = block["label"].to_numpy()
    moments = np.array(
        [features[labels == label].T @ features[labels == label] for label in (0, 1)]
    )
    return [{"cell": np.arange(moments.size), "total": moments.ravel()}]
