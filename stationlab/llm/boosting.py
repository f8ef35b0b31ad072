"""Gradient-boosted trees for two classes, in numpy, for small training tables."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of fixed depth on the log-odds; a node is split where the second-order gain of
    the log loss is greatest. ``splits[t, i]`` and ``limits[t, i]`` hold node i of tree t,
    numbered level by level; a value above the limit goes right."""

    def __init__(self, trees: int = 40, depth: int = 4, rate: float = 0.3, least_weight: float = 1.0):
        self.depth, self.rate, self.least_weight = depth, rate, least_weight
        self.splits = np.zeros((trees, 2**depth - 1), np.int64)
        self.limits = np.full((trees, 2**depth - 1), np.inf, np.float32)
        self.leaves = np.zeros((trees, 2**depth), np.float32)

    def _best_split(self, x: np.ndarray, g: np.ndarray, h: np.ndarray) -> tuple[float, int, float]:
        best = (1e-6, 0, np.inf)
        for feature in range(x.shape[1]):
            order = np.argsort(x[:, feature], kind="stable")
            v = x[order, feature]
            cut = np.flatnonzero(v[1:] > v[:-1])
            if not len(cut):
                continue
            left_g, left_h = np.cumsum(g[order])[cut], np.cumsum(h[order])[cut]
            right_g, right_h = g.sum() - left_g, h.sum() - left_h
            gain = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1) - g.sum() ** 2 / (h.sum() + 1)
            gain[(left_h < self.least_weight) | (right_h < self.least_weight)] = 0
            i = int(gain.argmax())
            if gain[i] > best[0]:
                best = (float(gain[i]), feature, float((v[cut[i]] + v[cut[i] + 1]) / 2))
        return best

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        margin = np.zeros(len(y))
        for t in range(len(self.leaves)):
            p = 1 / (1 + np.exp(-margin))
            g, h = y - p, p * (1 - p)
            node = np.zeros(len(y), np.int64)
            for level in range(self.depth):
                for i in range(2**level - 1, 2 ** (level + 1) - 1):
                    rows = np.flatnonzero(node == i)
                    if len(rows) > 1:
                        _, self.splits[t, i], self.limits[t, i] = self._best_split(x[rows], g[rows], h[rows])
                node = 2 * node + 1 + (x[np.arange(len(y)), self.splits[t, node]] > self.limits[t, node])
            leaf = node - (2**self.depth - 1)
            sums = [np.bincount(leaf, w, 2**self.depth) for w in (g, h)]
            self.leaves[t] = self.rate * sums[0] / (sums[1] + 1)
            margin += self.leaves[t, leaf]
        return self

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(x), np.float32), np.arange(len(x))
        for splits, limits, leaves in zip(self.splits, self.limits, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, splits[node]] > limits[node])
            total += leaves[node - (2**self.depth - 1)]
        return total
