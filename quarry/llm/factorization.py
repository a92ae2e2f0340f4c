"""A factorization machine over sets of features: one weight per feature and one per pair.

The weight of a pair is the inner product of the two features' factors, so pairs
seen together rarely borrow from what each does with others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class FactorizationMachine:
    """``features`` maps a feature to its row in ``weights`` and ``factors``; row 0 is for all others."""

    features: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, owners: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        """Probabilities for ``n`` sets; set ``owners[i]`` has the feature in row ``rows[i]``."""
        return 1 / (1 + np.exp(-np.clip(self._raw(owners, rows, n)[0], -30, 30)))

    def _raw(self, owners: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        linear = np.bincount(owners, self.weights[rows], n)
        sums = np.stack([np.bincount(owners, f[rows], n) for f in self.factors.T], axis=1)
        squares = np.bincount(owners, (self.factors[rows] ** 2).sum(axis=1), n)
        return self.bias + linear + ((sums ** 2).sum(axis=1) - squares) / 2, sums


def fit(features: np.ndarray, owners: np.ndarray, rows: np.ndarray, labels: np.ndarray, size: int = 8,
        steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> FactorizationMachine:
    """Fit by logistic loss with adaptive gradient steps over all sets at once.

    Both labels weigh the same in total, however rare one of them is.
    """
    n, count = len(labels), int(features.max(initial=0)) + 1
    weigh = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max(n - labels.sum(), 1))
    start = np.random.default_rng(5).normal(0, 0.05, (count, size))
    model = FactorizationMachine(features, 0.0, np.zeros(count), start)
    seen_weights, seen_factors, seen_bias = np.full(count, 1e-8), np.full((count, size), 1e-8), 1e-8
    for _ in range(steps if n else 0):
        raw, sums = model._raw(owners, rows, n)
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels) * weigh
        own = error[owners]
        pull = np.bincount(rows, own, count)
        for f in range(size):
            column = model.factors[:, f]
            slope = np.bincount(rows, own * sums[owners, f], count) - pull * column + decay * column / count
            seen_factors[:, f] += slope ** 2
            model.factors[:, f] = column - rate / 4 * slope / np.sqrt(seen_factors[:, f])
        pull = pull + decay * model.weights / count
        seen_weights += pull ** 2
        model.weights -= rate * pull / np.sqrt(seen_weights)
        seen_bias += error.sum() ** 2
        model.bias -= rate * error.sum() / seen_bias ** 0.5
    return model
