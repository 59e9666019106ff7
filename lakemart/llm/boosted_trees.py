"""Gradient-boosted decision trees for two classes, small enough to ship to every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete trees of one depth; ``split`` and ``cut`` hold the inner nodes, ``leaf`` the values."""

    depth: int
    split: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    start: float

    def logits(self, rows: np.ndarray) -> np.ndarray:
        """The log odds of class 1 per row."""
        at = np.zeros((len(self.split), len(rows)), np.int64)
        every, trees = np.arange(len(rows))[None, :], np.arange(len(self.split))[:, None]
        for _ in range(self.depth):
            at = 2 * at + 1 + (rows[every, self.split[trees, at]] > self.cut[trees, at])
        return self.start + self.leaf[trees, at - (2**self.depth - 1)].sum(axis=0)


def fit_boosted_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.3, bins: int = 32) -> BoostedTrees:
    """Fit to the gradient of the logistic loss, with Newton steps in the leaves."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T, strict=True)], axis=1)
    width, inner = binned.shape[1], 2**depth - 1
    flat = binned + np.arange(width) * bins
    share = labels.mean()
    start = float(np.log(share / (1 - share)))
    logits = np.full(len(rows), start)
    splits, cuts, leaves = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, 2**depth))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-logits))
        slope, bend = labels - chance, np.maximum(chance * (1 - chance), 1e-9)
        at = np.zeros(len(rows), np.int64)
        for node in range(inner):
            own = np.flatnonzero(at == node)
            if len(own) >= 10:
                index = flat[own].ravel()
                g = np.bincount(index, np.repeat(slope[own], width), width * bins).reshape(width, bins).cumsum(axis=1)
                h = np.bincount(index, np.repeat(bend[own], width), width * bins).reshape(width, bins).cumsum(axis=1)
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1)
                feature, place = divmod(int(gain.argmax()), bins)
                if place < len(edges[feature]):
                    splits[tree, node], cuts[tree, node] = feature, edges[feature][place]
            at[own] = 2 * node + 1 + (rows[own, splits[tree, node]] > cuts[tree, node])
        leaf = at - inner
        leaves[tree] = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, bend, 2**depth) + 1)
        logits = logits + leaves[tree][leaf]
    return BoostedTrees(depth, splits, cuts, leaves, start)
