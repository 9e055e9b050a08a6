"""Logistic regression on a bounded sample, small enough to refit repeatedly and to serialize with every task."""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 50


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class Logistic:
    """A binary logistic regression model."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, penalty: float
    ) -> "Logistic":
        """Fit by Newton's method with an L2 ``penalty``; Platt's label smoothing keeps weights finite on separable data."""
        n_positive = np.count_nonzero(labels)
        n_negative = np.count_nonzero(labels == 0)
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        design = np.column_stack(
            [features, np.ones(len(features), dtype=features.dtype)]
        )
        ridge = np.append(np.full(features.shape[1], penalty), 1e-6)

        def loss(coefficients: np.ndarray) -> float:
            log_odds = design @ coefficients.astype(design.dtype)
            return (
                np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
                + ridge @ coefficients**2 / 2
            )

        coefficients = np.zeros(design.shape[1])
        for _ in range(_MAX_ITERATIONS):
            probabilities = sigmoid(design @ coefficients.astype(design.dtype))
            gradient = (
                design.T @ (probabilities - targets).astype(design.dtype)
                + ridge * coefficients
            )
            weighted_design = (
                design * np.sqrt(probabilities * (1 - probabilities))[:, None]
            )
            step = np.linalg.solve(
                weighted_design.T @ weighted_design + np.diag(ridge), gradient
            )
            if gradient @ step < 1e-3:
                break
            current_loss = loss(coefficients)
            while loss(coefficients - step) > current_loss:
                step /= 2
            coefficients -= step
        return cls(coefficients[:-1], float(coefficients[-1]))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row."""
        return features @ self.weights + self.bias

    def followed_by(self, calibration: "Logistic") -> "Logistic":
        """Return a single model equivalent to applying ``calibration`` to this model's log odds."""
        [slope] = calibration.weights
        return Logistic(slope * self.weights, slope * self.bias + calibration.bias)
