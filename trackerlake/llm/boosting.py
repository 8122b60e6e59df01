"""Histogram gradient-boosted trees, kept as flat arrays.

Every tree is a complete binary tree of one depth: the children of node i are
2i + 1 and 2i + 2, and a node that does not split sends all rows left. All rows
and trees then walk down together, one numpy step for each level. The same
arrays also become a Spark column, for scoring without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Forest:
    feature: np.ndarray    # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); a row goes right above it
    value: np.ndarray      # (trees, leaves)
    start: float           # log-odds before any tree

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        trees, inner = self.feature.shape
        rows, every = np.arange(len(x))[:, None], np.arange(trees)[None, :]
        node = np.zeros((len(x), trees), np.int64)
        for _ in range(int(inner + 1).bit_length() - 1):
            right = x[rows, self.feature[every, node]] > self.threshold[every, node]
            node = 2 * node + 1 + right
        return _sigmoid(self.start + self.value[every, node - inner].sum(axis=1))

    def column(self, features: list[Column]) -> Column:
        """The same probability as an expression over one column for each feature."""
        inner = self.feature.shape[1]

        def walk(tree: int, node: int) -> Column:
            if node >= inner:
                return F.lit(float(self.value[tree, node - inner]))
            limit = self.threshold[tree, node]
            if np.isinf(limit):
                return walk(tree, 2 * node + 1)
            return (F.when(features[self.feature[tree, node]] > F.lit(float(limit)), walk(tree, 2 * node + 2))
                     .otherwise(walk(tree, 2 * node + 1)))

        total = F.lit(float(self.start))
        for tree in range(len(self.feature)):
            total = total + walk(tree, 0)
        return 1 / (1 + F.exp(-total))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64,
        rate: float = 0.15, l2: float = 5.0, weights: np.ndarray | None = None) -> Forest:
    """Fits logistic boosted trees on finite features ``x`` and 0/1 labels ``y``.

    A row with a weight counts as so many equal rows. Without rows, or with one label only, the forest returns the smoothed share
    of label 1 for every row.
    """
    n, width = x.shape
    inner = 2 ** depth - 1
    counts = np.ones(n) if weights is None else weights
    share = ((counts * y).sum() + 0.5) / (counts.sum() + 1)
    start = float(np.log(share / (1 - share)))
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if n == 0 or y.min() == y.max():
        return Forest(feature, threshold, value, start)
    method = {} if weights is None else {"weights": weights, "method": "inverted_cdf"}
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1], **method)) for f in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], axis=1)
    log_odds = np.full(n, start)
    for tree in range(trees):
        p = _sigmoid(log_odds)
        gradient, weight = counts * (y - p), counts * p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, width_here = 2 ** level - 1, 2 ** level
            best = np.zeros(width_here)
            for f, e in enumerate(edges):
                if not len(e):
                    continue
                cell = (node - first) * bins + binned[:, f]
                g = np.bincount(cell, gradient, width_here * bins).reshape(width_here, bins)
                h = np.bincount(cell, weight, width_here * bins).reshape(width_here, bins)
                gl, hl = g.cumsum(1)[:, :len(e)], h.cumsum(1)[:, :len(e)]
                gs, hs = g.sum(1, keepdims=True), h.sum(1, keepdims=True)
                gain = gl ** 2 / (hl + l2) + (gs - gl) ** 2 / (hs - hl + l2) - gs ** 2 / (hs + l2)
                at = gain.argmax(1)
                top = gain[np.arange(width_here), at]
                better = np.flatnonzero(top > best + 1e-9)
                best[better] = top[better]
                feature[tree, first + better] = f
                threshold[tree, first + better] = e[at[better]]
            right = x[np.arange(n), feature[tree, node]] > threshold[tree, node]
            node = 2 * node + 1 + right
        leaf = node - inner
        g, h = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, weight, inner + 1)
        value[tree] = rate * g / (h + l2)
        log_odds += value[tree, leaf]
    return Forest(feature, threshold, value, start)
