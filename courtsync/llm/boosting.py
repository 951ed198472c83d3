"""Gradient-boosted regression trees for two classes, in numpy, on binned features."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Trees of equal depth; each inner node sends a row right if its feature lies above a bound."""

    def __init__(self, depth: int):
        self.depth, self.base = depth, 0.0
        self.features, self.bounds, self.leaves = [], [], []

    def odds(self, x: np.ndarray) -> np.ndarray:
        """Log odds of class 1 for each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for features, bounds, leaves in zip(self.features, self.bounds, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, features[node]] > bounds[node])
            total += leaves[node - (1 << self.depth) + 1]
        return total


def boost(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, ridge: float = 1.0) -> BoostedTrees:
    """Fit trees to the log loss with second-order steps."""
    model, n, width = BoostedTrees(depth), *x.shape
    share = np.clip(y.mean(), 0.01, 0.99)
    model.base = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, f], "left") for f, c in enumerate(cuts)], 1)
    cell = binned + np.arange(width) * BINS
    odds = np.full(n, model.base)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, bend = p - y, p * (1 - p)
        node = np.zeros(n, np.int64)
        features, bounds = np.zeros((1 << depth) - 1, np.int64), np.full((1 << depth) - 1, np.inf)
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            spot = ((node - first)[:, None] * (width * BINS) + cell).ravel()
            g, h = (np.bincount(spot, np.repeat(v, width), count * width * BINS).reshape(count, width, BINS).cumsum(2) for v in (slope, bend))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g ** 2 / (all_h + ridge)
            for f, c in enumerate(cuts):
                gain[:, f, len(c):] = -1
            best = gain.reshape(count, -1).argmax(1)
            for k, b in enumerate(best):
                f, at = divmod(int(b), BINS)
                if gain[k, f, at] > 1e-6:
                    features[first + k], bounds[first + k] = f, cuts[f][at]
            node = 2 * node + 1 + (x[np.arange(n), features[node]] > bounds[node])
        leaf = node - (1 << depth) + 1
        leaves = -rate * np.bincount(leaf, slope, 1 << depth) / (np.bincount(leaf, bend, 1 << depth) + ridge)
        odds += leaves[leaf]
        model.features.append(features)
        model.bounds.append(bounds)
        model.leaves.append(leaves)
    return model
