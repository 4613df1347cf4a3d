"""Probability calibration by Platt scaling (Platt, "Probabilistic outputs for support vector machines", 1999)."""

from dataclasses import dataclass

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class Calibration:
    """A logistic model that maps a score to a probability."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, positives: np.ndarray, negatives: np.ndarray) -> "Calibration":
        """Fit by Newton's method. Targets are smoothed by sample size, so small samples give a flat curve."""
        sizes = [len(positives), len(negatives)]
        targets = np.repeat(
            [(sizes[0] + 1) / (sizes[0] + 2), 1 / (sizes[1] + 2)], sizes
        )
        features = np.column_stack(
            [np.concatenate([positives, negatives]), np.ones(len(targets))]
        )
        weights = np.zeros(2)
        for _ in range(50):
            probs = sigmoid(features @ weights)
            hessian = (features.T * (probs * (1 - probs))) @ features + 1e-3 * np.eye(2)
            weights += np.linalg.solve(hessian, features.T @ (targets - probs))
        return cls(*weights.tolist())

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)
