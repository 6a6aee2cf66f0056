"""Gradient-boosted trees with monotonic constraints, held as flat node arrays.

Fitting runs on a bounded sample with features cut into quantile bins. Scoring
walks all rows down one tree at a time by array indexing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Nodes of all trees in one row per node; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row of features."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    monotone: np.ndarray,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    penalty: float = 1.0,
    min_rows: int = 5,
) -> Trees:
    """Fit boosted trees on the log-loss.

    ``monotone`` holds -1, 0 or 1 for each feature: the score may only fall, do
    anything, or only rise as that feature grows. A split that breaks this is
    refused, and both sides keep to the middle of the split's two values.
    """
    features = x.shape[1]
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(features)]
    binned = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    rate_good = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    base = float(np.log(rate_good / (1 - rate_good)))
    total = np.full(len(y), base)
    nodes: list[list[float]] = []
    roots = []

    def best_split(rows, grad, hess, low, high):
        best = None
        g_all, h_all = grad[rows].sum(), hess[rows].sum()
        for f in range(features):
            size = len(cuts[f]) + 1
            b = binned[rows, f]
            g = np.cumsum(np.bincount(b, grad[rows], size))[:-1]
            h = np.cumsum(np.bincount(b, hess[rows], size))[:-1]
            n = np.cumsum(np.bincount(b, minlength=size))[:-1]
            if not len(g):
                continue
            left = np.clip(-g / (h + penalty), low, high)
            right = np.clip(-(g_all - g) / (h_all - h + penalty), low, high)
            gain = -(g * left + 0.5 * (h + penalty) * left**2)
            gain -= (g_all - g) * right + 0.5 * (h_all - h + penalty) * right**2
            allowed = (n >= min_rows) & (len(rows) - n >= min_rows) & (monotone[f] * (right - left) >= 0)
            gain = np.where(allowed, gain, -np.inf)
            k = int(np.argmax(gain))
            if np.isfinite(gain[k]) and (best is None or gain[k] > best[0]):
                best = (gain[k], f, k, left[k], right[k])
        own = np.clip(-g_all / (h_all + penalty), low, high)
        stay = -(g_all * own + 0.5 * (h_all + penalty) * own**2)
        return best if best is not None and best[0] > stay + 1e-9 else None

    def grow(rows, grad, hess, level, low, high) -> int:
        at = len(nodes)
        value = float(np.clip(-grad[rows].sum() / (hess[rows].sum() + penalty), low, high)) * rate
        nodes.append([0, np.inf, at, at, value])
        split = best_split(rows, grad, hess, low, high) if level < depth else None
        if split is None:
            total[rows] += value
            return at
        _, f, k, left, right = split
        middle = (left + right) / 2
        sides = [(low, high), (low, high)]
        if monotone[f]:
            sides = [(low, middle), (middle, high)] if monotone[f] > 0 else [(middle, high), (low, middle)]
        goes_left = binned[rows, f] <= k
        children = [
            grow(rows[side], grad, hess, level + 1, *bounds)
            for side, bounds in zip((goes_left, ~goes_left), sides, strict=True)
        ]
        nodes[at] = [f, cuts[f][k], *children, 0.0]
        return at

    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        roots.append(grow(np.arange(len(y)), p - y, p * (1 - p), 0, -np.inf, np.inf))
    table = np.array(nodes)
    return Trees(
        table[:, 0].astype(int), table[:, 1], table[:, 2].astype(int), table[:, 3].astype(int), table[:, 4],
        np.array(roots), depth, base,
    )
