"""Small gradient-boosted trees for a few thousand training rows and many rows to score."""

from __future__ import annotations

import numpy as np

DEPTH = 3
TREES = 60
RATE = 0.3
_SMOOTH = 1.0


class BoostedTrees:
    """Binary classifier: the sum of small trees is the log-odds of the positive class.

    Every tree has ``DEPTH`` levels and one test per inner node, stored level by level, so that
    scoring is a few array look-ups.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        odds = np.zeros(len(x))
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[1:-1])) for column in x.T]
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-odds))
            tree = self._grow(x, y - chance, chance * (1 - chance), cuts)
            self.trees.append(tree)
            odds += self._leaf_values(x, tree)

    @staticmethod
    def _grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, cuts: list[np.ndarray]):
        feature, cut = np.zeros(2**DEPTH - 1, int), np.full(2**DEPTH - 1, np.inf)
        node = np.zeros(len(x), int)
        for at in range(2**DEPTH - 1):
            inside = node == at
            g, h, rows = slope[inside], curve[inside], x[inside]
            best = g.sum() ** 2 / (h.sum() + _SMOOTH) + 1e-6
            for f, values in enumerate(cuts):
                left = rows[:, f, None] <= values
                gl, hl = g @ left, h @ left
                gain = gl**2 / (hl + _SMOOTH) + (g.sum() - gl) ** 2 / (h.sum() - hl + _SMOOTH)
                if len(values) and gain.max() > best:
                    best, feature[at], cut[at] = gain.max(), f, values[gain.argmax()]
            node[inside] = 2 * at + 1 + (rows[:, feature[at]] > cut[at])
        leaf = node - (2**DEPTH - 1)
        sums = [np.bincount(leaf, v, 2**DEPTH) for v in (slope, curve)]
        return feature, cut, RATE * sums[0] / (sums[1] + _SMOOTH)

    @staticmethod
    def _leaf_values(x: np.ndarray, tree: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        feature, cut, value = tree
        node = np.zeros(len(x), int)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
        return value[node - (2**DEPTH - 1)]

    def chance(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class per row."""
        return 1 / (1 + np.exp(-sum(self._leaf_values(x, tree) for tree in self.trees)))
