"""Small models fitted on the driver from a bounded sample: linear models and trees."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, rounds: int = 600) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic model with an L1 penalty on the weights.

    Accelerated proximal gradient steps; the intercept is not penalised.
    """
    n, k = x.shape
    full = np.hstack([x, np.ones((n, 1))]).astype(np.float64)
    guess = np.ones(k + 1)
    for _ in range(20):
        guess = full.T @ (full @ guess)
        guess /= np.linalg.norm(guess) or 1
    step = 1 / (0.25 * np.linalg.norm(full @ guess) ** 2 / n * 1.05 + 1e-12)
    weights, ahead, pace = np.zeros(k + 1), np.zeros(k + 1), 1.0
    for _ in range(rounds):
        moved = ahead - step * (full.T @ (sigmoid(full @ ahead) - y)) / n
        moved[:k] = np.sign(moved[:k]) * np.maximum(np.abs(moved[:k]) - step * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = moved + (pace - 1) / faster * (moved - weights)
        weights, pace = moved, faster
    return weights[:k], float(weights[k])


def fit_tree(x: np.ndarray, y: np.ndarray, depth: int, least: int, columns: np.ndarray | None = None):
    """A binary decision tree by Gini impurity.

    A node is ``(column, threshold, low, high)``, where ``low`` takes values up
    to the threshold; a leaf is the share of ones.
    """
    share = float(y.mean()) if len(y) else 0.0
    if depth == 0 or len(y) < 2 * least or share in (0.0, 1.0):
        return share
    best = (share * (1 - share) * len(y) - 1e-9, -1, 0.0)
    for column in range(x.shape[1]) if columns is None else columns:
        order = np.argsort(x[:, column], kind="stable")
        values, ones = x[order, column], np.cumsum(y[order])
        n = np.arange(1, len(y))
        fits = (values[1:] > values[:-1]) & (n >= least) & (len(y) - n >= least)
        if fits.any():
            low, high = ones[:-1] / n, (ones[-1] - ones[:-1]) / (len(y) - n)
            cost = np.where(fits, low * (1 - low) * n + high * (1 - high) * (len(y) - n), np.inf)
            at = int(cost.argmin())
            if cost[at] < best[0]:
                best = (cost[at], int(column), float((values[at] + values[at + 1]) / 2))
    if best[1] < 0:
        return share
    low = x[:, best[1]] <= best[2]
    return best[1], best[2], fit_tree(x[low], y[low], depth - 1, least, columns), fit_tree(x[~low], y[~low], depth - 1, least, columns)


def predict_tree(tree, x: np.ndarray) -> np.ndarray:
    """The leaf value of every row."""
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    column, threshold, low, high = tree
    below = x[:, column] <= threshold
    out = np.empty(len(x))
    out[below], out[~below] = predict_tree(low, x[below]), predict_tree(high, x[~below])
    return out


def tree_paths(tree, path: tuple = ()) -> list[tuple]:
    """Every path from the root to an inner node or leaf, as ``(column, is_low, threshold)`` conditions."""
    found = [path] if path else []
    if isinstance(tree, tuple):
        column, threshold, low, high = tree
        found += tree_paths(low, (*path, (column, True, threshold)))
        found += tree_paths(high, (*path, (column, False, threshold)))
    return found
