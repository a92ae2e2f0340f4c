"""Singular values and right singular vectors of a small square matrix.

The matrix is brought to upper bidiagonal form by Householder reflections.  The
differential quotient-difference algorithm with shifts (dqds) finds the singular
values; it never subtracts squares that nearly cancel, so small ones are accurate too.
Twisted factorisations of the squared matrix then give a vector for each value.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def _reflection(x: np.ndarray) -> np.ndarray:
    """The unit vector v for which x - 2 v (v . x) has only a first element; zero for a zero x."""
    v = x / max(np.abs(x).max(initial=0.0), np.finfo(float).tiny)
    norm = np.linalg.norm(v)
    if norm:
        v[0] += np.copysign(norm, v[0])
        v /= np.linalg.norm(v)
    return v


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of ``u.T @ matrix @ w`` for orthogonal u and w, and w."""
    a = np.array(matrix, float)
    size = len(a)
    w = np.eye(size)
    for k in range(size):
        v = _reflection(a[k:, k].copy())
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < size:
            v = _reflection(a[k, k + 1:].copy())
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            w[:, k + 1:] -= 2 * np.outer(w[:, k + 1:] @ v, v)
    return np.diagonal(a).copy(), np.diagonal(a, 1).copy(), w


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float, float]:
    """One dqds transform; also the smallest of its running differences and the sum of their inverses."""
    d = q[0] - shift
    least, inverses, new_q, new_e = d, 1 / d if d > 0 else np.inf, [], []
    for i, own in enumerate(e):
        total = d + own
        if total <= 0:
            return q, e, -1.0, np.inf
        ratio = q[i + 1] / total
        new_q.append(total)
        new_e.append(own * ratio)
        d = d * ratio - shift
        least = min(least, d)
        inverses += 1 / d if d > 0 else np.inf
    return [*new_q, d], new_e, least, inverses


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, the largest first."""
    largest = max(np.square(diagonal).max(initial=0), np.square(above).max(initial=0))
    if not largest:
        return np.zeros(len(diagonal))
    # A zero on the diagonal would stop the recurrence; at this size it is lost in rounding.
    blocks = [(np.maximum(np.square(diagonal) / largest, 1e-40).tolist(), (np.square(above) / largest).tolist(), 0.0)]
    found = []
    while blocks:
        q, e, shifted = blocks.pop()
        while e:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= _EPS ** 2 * (shifted + min(q[i], q[i + 1]))), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], shifted))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            if q[0] < q[-1]:
                q, e = q[::-1], e[::-1]
            q, e, least, inverses = _sweep(q, e, 0.0)
            # The bold shift mostly works near the end; the other one is never above the smallest value.
            for shift in (least * (1 - 4 * (e[-1] / (q[-1] + e[-1])) ** 0.5), (1 - 4 * len(q) * _EPS) / inverses):
                if shift > _EPS * shifted / 4:
                    moved = _sweep(q, e, shift)
                    if moved[2] >= 0:
                        q, e, shifted = *moved[:2], shifted + shift
                        break
        found.append(q[0] + shifted)
    return np.sort(found)[::-1] * largest


class _Twisted:
    """T - value, factorised from both ends to the row where they meet best.

    T is the squared bidiagonal matrix, which must be scaled to a norm of about one.
    """

    def __init__(self, diagonal: np.ndarray, above: np.ndarray, value: float):
        size = len(diagonal)
        main = np.square(diagonal) + np.append(0, np.square(above)) - value
        self._beside = beside = (diagonal[:-1] * above).tolist()
        small = _EPS
        self._down, self._up = main.tolist(), main.tolist()
        down, up = self._down, self._up
        for i in range(size):
            down[i] -= beside[i - 1] ** 2 / down[i - 1] if i else 0
            down[i] = down[i] if abs(down[i]) > small else small
        for i in range(size - 1, -1, -1):
            up[i] -= beside[i] ** 2 / up[i + 1] if i + 1 < size else 0
            up[i] = up[i] if abs(up[i]) > small else small
        met = np.array(down) + np.array(up) - main
        self.twist = int(np.argmin(np.abs(met)))
        self._middle = met[self.twist] if abs(met[self.twist]) > small else small

    def solve(self, right: np.ndarray) -> np.ndarray:
        x, k, beside = right.tolist(), self.twist, self._beside
        for i in range(1, k + 1):
            x[i] -= beside[i - 1] / self._down[i - 1] * x[i - 1]
        for i in range(len(x) - 2, k - 1, -1):
            x[i] -= beside[i] / self._up[i + 1] * x[i + 1]
        x[k] /= self._middle
        for i in range(k - 1, -1, -1):
            x[i] = (x[i] - beside[i] * x[i + 1]) / self._down[i]
        for i in range(k + 1, len(x)):
            x[i] = (x[i] - beside[i - 1] * x[i - 1]) / self._up[i]
        return np.array(x) / np.linalg.norm(x)


def right_singular(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``most`` largest squared singular values, their vectors as columns, and the sum of all squares.

    Values that are zero but for rounding are left out.  Vectors of equal or very
    close values are made orthogonal by further inverse iterations.
    """
    diagonal, above, w = bidiagonalise(matrix)
    squares = squared_singular_values(diagonal, above)
    kept = squares[:most][squares[:most] > (len(squares) * _EPS) ** 2 * squares[:1].sum()]
    scale = np.sqrt(squares[:1].sum()) or 1.0
    vectors = np.zeros((len(squares), len(kept)))
    random = np.random.default_rng(17)
    for j, value in enumerate(kept):
        twisted = _Twisted(diagonal / scale, above / scale, value / scale ** 2)
        start = np.eye(1, len(squares), twisted.twist)[0]
        for _ in range(12):
            x = twisted.solve(start)
            for _ in range(2):
                x = x - vectors[:, :j] @ (vectors[:, :j].T @ x)
            if np.linalg.norm(x) > 0.5:
                break
            start = random.normal(size=len(squares)) if np.linalg.norm(x) < 1e-3 else x
            start -= vectors[:, :j] @ (vectors[:, :j].T @ start)
            start /= np.linalg.norm(start)
        vectors[:, j] = x / np.linalg.norm(x)
    return kept, w @ vectors, float(squares.sum())
