"""Gradient-boosted trees for two classes, fitted and scored with numpy.

Trees are complete binary trees stored as node arrays: the children of node i
are 2i + 1 and 2i + 2, so a table of rows walks down all trees level by level
without a branch. Chosen features can be made monotonic: the score never falls
(or never rises) as they grow.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class TreeModel:
    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    value: np.ndarray  # trees x leaves, in log-odds

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        total = np.full(len(x), self.base)
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while inner and len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return total

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(x), -30, 30)))


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    trend: np.ndarray,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    penalty: float = 1.0,
    least_rows: int = 10,
) -> TreeModel:
    """Boosted trees for labels 0 and 1; ``trend`` is +1, -1 or 0 for each feature.

    Monotonic features: a split that would go against the trend is refused,
    and both sides stay within the midpoint of their parents' split for good.
    """
    inner, leaves = 2**depth - 1, 2**depth
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    model = TreeModel(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)))
    if not len(y):
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)])  # row goes right of edge k if its bin is above k
    odds = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, weight = y - p, np.maximum(p * (1 - p), 1e-6)
        node, low, high = np.zeros(len(y), np.int64), np.full(inner + leaves, -np.inf), np.full(inner + leaves, np.inf)
        for n in range(inner):
            rows = np.flatnonzero(node == n)
            best = (1e-6, 0, 0, 0.0, 0.0)
            for f in range(len(edges)) if len(rows) >= 2 * least_rows else ():
                b = binned[f, rows]
                g, h, c = (np.cumsum(np.bincount(b, w, len(edges[f]) + 1)) for w in (slope[rows], weight[rows], None))
                left, right = g[:-1] / (h[:-1] + penalty), (g[-1] - g[:-1]) / (h[-1] - h[:-1] + penalty)
                gain = g[:-1] * left + (g[-1] - g[:-1]) * right - g[-1] ** 2 / (h[-1] + penalty)
                allowed = (c[:-1] >= least_rows) & (c[-1] - c[:-1] >= least_rows) & (trend[f] * (right - left) >= 0)
                gain = np.where(allowed, gain, -np.inf)
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (float(gain[k]), f, k, float(left[k]), float(right[k]))
            gain, f, k, left, right = best
            for child in (2 * n + 1, 2 * n + 2):
                low[child], high[child] = low[n], high[n]
            if gain <= 1e-6:  # no split: every row goes left
                node[rows] = 2 * n + 1
                continue
            model.feature[t, n], model.threshold[t, n] = f, edges[f][k]
            node[rows] = 2 * n + 1 + (binned[f, rows] > k)
            if trend[f]:
                middle = np.clip((left + right) / 2, low[n], high[n])
                below, above = (2 * n + 1, 2 * n + 2) if trend[f] > 0 else (2 * n + 2, 2 * n + 1)
                high[below], low[above] = middle, middle
        leaf = node - inner
        sums, weights = np.bincount(leaf, slope, leaves), np.bincount(leaf, weight, leaves)
        model.value[t] = rate * np.clip(sums / (weights + penalty), low[inner:], high[inner:])
        odds += model.value[t][leaf]
    return model
