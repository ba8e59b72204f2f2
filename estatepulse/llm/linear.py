"""A linear hinge-loss model over sparse rows, with calibrated scores."""

from __future__ import annotations

import numpy as np


def fit_hinge(rows, labels: np.ndarray, width: int, cost: float = 1.0, epochs: int = 20, seed: int = 7):
    """Dual coordinate descent for an L2-regularised hinge loss.

    ``rows`` are (indices, values) pairs, ``labels`` are +1 or -1. Returns the
    weights and the bias; the bias is learned as a constant feature.
    """
    weights, bias, alpha = np.zeros(width), 0.0, np.zeros(len(rows))
    diagonal = np.array([values @ values + 1.0 for _, values in rows])
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        largest = 0.0
        for i in order.permutation(len(rows)):
            indices, values = rows[i]
            gradient = labels[i] * (weights[indices] @ values + bias) - 1.0
            moved = min(max(alpha[i] - gradient / diagonal[i], 0.0), cost) - alpha[i]
            if moved:
                alpha[i] += moved
                weights[indices] += moved * labels[i] * values
                bias += moved * labels[i]
                largest = max(largest, abs(moved))
        if largest < 1e-3:
            break
    return weights, bias


def fit_sigmoid(margins: np.ndarray, positive: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Newton steps with smoothed targets)."""
    n_pos, n_neg = positive.sum(), (~positive).sum()
    target = np.where(positive, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    beta = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * beta)
        beta = beta + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(beta[0], 1e-3)), float(beta[1])


def probability(margins: np.ndarray, slope: float, offset: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
