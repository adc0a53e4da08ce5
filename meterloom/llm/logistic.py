"""Logistic curves that turn the raw scores of a classifier into probabilities."""

from __future__ import annotations

import numpy as np


def probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, share: float | None = None, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method.

    The first column of ``x`` is 1. Where rows were drawn by label, ``share`` is
    the true share of label 1, to which the first weight is shifted.
    """
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = probability(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
    if share is not None:
        drawn = y.mean()
        w[0] += np.log(share / (1 - share)) - np.log(drawn / (1 - drawn))
    return w
