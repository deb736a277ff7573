"""Logistic regression on a small number of features, used to calibrate scores as probabilities."""

from __future__ import annotations

import numpy as np

MAX_STEPS = 100


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: tuple[float, ...], pull: float
) -> np.ndarray:
    """Fit MAP weights with Newton's method, under a Gaussian prior with precision ``pull``.

    The prior keeps the weights finite on separable data. Empty input returns its mean, ``prior``.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.sum(np.logaddexp(0, logits) - labels * logits)
        return log_loss + pull / 2 * np.sum((weights - prior) ** 2)

    weights = np.array(prior, float)
    for _ in range(MAX_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + pull * (weights - prior)
        hessian = (features.T * (probs * (1 - probs))) @ features + pull * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
