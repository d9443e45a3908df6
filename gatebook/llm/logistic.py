"""Logistic regression on a bounded sample of rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 50
_TOLERANCE = 1e-3
_INTERCEPT_PENALTY = 1e-3
_CALIBRATION_L2_PENALTY = 0.1


@dataclass(frozen=True)
class LinearModel:
    """Linear model that predicts log-odds. The last coefficient is the intercept."""

    coefficients: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.coefficients[:-1] + self.coefficients[-1]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert ``log_odds`` to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    l2_penalty: float,
    weights: np.ndarray | float = 1.0,
    start: LinearModel | None = None,
) -> LinearModel:
    """Minimize the weighted log-loss with L2 regularization, using damped Newton steps."""
    design = np.column_stack([features, np.ones(len(features))])
    penalties = np.append(np.full(features.shape[1], l2_penalty), _INTERCEPT_PENALTY)

    def compute_loss(coefficients: np.ndarray) -> float:
        log_odds = design @ coefficients
        losses = np.logaddexp(0, log_odds) - targets * log_odds
        return np.sum(weights * losses) + penalties @ coefficients**2 / 2

    coefficients = start.coefficients if start else np.zeros(len(penalties))
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(design @ coefficients)
        gradient = (
            design.T @ (weights * (predicted - targets)) + penalties * coefficients
        )
        weighted_design = (
            design * np.sqrt(weights * predicted * (1 - predicted))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalties), gradient
        )
        if gradient @ step < _TOLERANCE:
            break
        while compute_loss(coefficients - step) > compute_loss(coefficients):
            step /= 2
        coefficients = coefficients - step
    return LinearModel(coefficients)


def calibrate(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray | float = 1.0
) -> LinearModel:
    """Fit Platt scaling (Platt, 1999) with smoothed targets, mapping ``scores`` to calibrated log-odds."""
    n_positive = np.sum(counts * labels)
    n_negative = np.sum(counts * (1 - labels))
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    return fit_logistic(scores, targets, _CALIBRATION_L2_PENALTY, counts)
