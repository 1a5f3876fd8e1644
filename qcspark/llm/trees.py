"""Gradient-boosted trees on histograms, stored as flat arrays.

Every tree is complete: the children of node i are 2i + 1 and 2i + 2.  All
trees lie in three arrays, so a batch of rows walks down all trees at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # a row goes right when its value is larger
    leaf: np.ndarray  # (trees, leaves)
    prior: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        trees, inner = self.feature.shape
        node = np.zeros((len(rows), trees), dtype=np.int64)
        tree, row = np.arange(trees)[None, :], np.arange(len(rows))[:, None]
        for _ in range(int(np.log2(inner + 1))):
            node = 2 * node + 1 + (rows[row, self.feature[tree, node]] > self.threshold[tree, node])
        return self.prior + self.leaf[tree, node - inner].sum(axis=1)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(rows), -30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64,
        penalty: float = 1.0) -> Forest:
    """Fit a forest for labels 0 and 1.  Without rows of both labels every
    score is the (smoothed) share of label 1."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    prior = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if len(labels) == 0 or labels.min() == labels.max():
        return Forest(feature, threshold, leaf, prior)
    n_features = rows.shape[1]
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins)[1:-1])) for f in range(n_features)]
    binned = np.stack([np.searchsorted(c, rows[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    cells = (binned + np.arange(n_features) * bins).ravel()
    score = np.full(len(labels), prior)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = labels - p, np.maximum(p * (1 - p), 1e-9)
        node = np.zeros(len(labels), dtype=np.int64)
        for level in range(depth):
            first, n = 2**level - 1, 2**level
            at = np.repeat((node - first) * n_features * bins, n_features) + cells
            size = n * n_features * bins
            g = np.bincount(at, np.repeat(slope, n_features), size).reshape(n, n_features, bins).cumsum(axis=2)
            h = np.bincount(at, np.repeat(curve, n_features), size).reshape(n, n_features, bins).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + penalty) + (all_g - g)**2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
            gain[(h < 1) | (all_h - h < 1)] = 0
            best = gain.reshape(n, -1).argmax(axis=1)
            for k in np.flatnonzero(gain.reshape(n, -1).max(axis=1) > 1e-6):
                f, b = divmod(int(best[k]), bins)
                if b < len(cuts[f]):
                    feature[t, first + k], threshold[t, first + k] = f, cuts[f][b]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[t, node]] > threshold[t, node])
        g = np.bincount(node - inner, slope, inner + 1)
        h = np.bincount(node - inner, curve, inner + 1)
        leaf[t] = rate * g / (h + penalty)
        score += leaf[t, node - inner]
    return Forest(feature, threshold, leaf, prior)
