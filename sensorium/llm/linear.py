"""Logistic regression on small feature tables."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Logistic:
    """Weights for standardised features; `probability` takes raw ones."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        score = (features - self.mean) / self.scale @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(score, -40, 40)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, weight: np.ndarray | None = None,
                 penalty: float = 1.0, steps: int = 30) -> Logistic:
    """Newton's method with a squared penalty on the weights. Without rows of both
    labels, the result is the smoothed share of ones, whatever the features."""
    weight = np.ones(len(labels)) if weight is None else weight
    share = (weight @ labels + 0.5) / (weight.sum() + 1)
    n = features.shape[1]
    if not 0 < (weight @ labels) < weight.sum():
        return Logistic(np.zeros(n), np.ones(n), np.zeros(n), float(np.log(share / (1 - share))))
    mean, scale = features.mean(axis=0), features.std(axis=0)
    scale[scale == 0] = 1
    x = np.hstack([(features - mean) / scale, np.ones((len(features), 1))])
    ridge = np.diag([penalty] * n + [1e-6])
    w = np.zeros(n + 1)
    w[-1] = np.log(share / (1 - share))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        gradient = x.T @ (weight * (p - labels)) + ridge @ w * (np.arange(n + 1) < n)
        change = np.linalg.solve((x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + ridge, gradient)
        w -= change * min(1, 5 / max(np.abs(change).max(), 1e-12))
        if np.abs(change).max() < 1e-6:
            break
    return Logistic(mean, scale, w[:-1], float(w[-1]))
