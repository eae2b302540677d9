"""Gradient-boosted decision trees on binned features, for a yes-or-no label.

Every feature is cut at its training quantiles into at most BINS bins. Trees of a fixed
depth grow level by level from histograms of gradients, and are stored as flat arrays: a
whole batch descends one level of all trees with a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS, DEPTH, TREES, RATE, SHRINK, LEAST = 64, 4, 80, 0.15, 1.0, 5


@dataclass
class Trees:
    """feature and cut per inner node (trees x 2^DEPTH - 1), value per leaf (trees x 2^DEPTH)."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    start: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        tree = np.arange(len(self.feature))
        for low in range(0, len(rows), 20_000):
            part = rows[low : low + 20_000]
            node = np.zeros((len(part), len(tree)), dtype=np.int64)
            row = np.arange(len(part))[:, None]
            for _ in range(DEPTH):
                right = part[row, self.feature[tree, node]] > self.cut[tree, node]
                node = 2 * node + 1 + right
            total[low : low + 20_000] += self.value[tree, node - (2**DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Fit trees; with labels of one class, or none, every probability is near that class, or 0.5."""
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(rate / (1 - rate)))
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    trees = Trees(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, leaves)), start)
    if not 0 < labels.sum() < len(labels):
        return trees
    n_features = rows.shape[1]
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(n_features)]
    binned = np.stack([np.searchsorted(c, rows[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    margin = np.full(len(rows), start)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-margin))
        gradient, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(DEPTH):
            width, first = 2**level, 2**level - 1
            best = np.full(width, 1e-9)
            at = node - first
            for f in range(n_features):
                cell = at * BINS + binned[:, f]
                sums = [
                    np.bincount(cell, weights=w, minlength=width * BINS).reshape(width, BINS).cumsum(axis=1)
                    for w in (gradient, weight, None)
                ]
                (g, h, n), (total_g, total_h, total_n) = sums, [s[:, -1:] for s in sums]
                gain = g**2 / (h + SHRINK) + (total_g - g) ** 2 / (total_h - h + SHRINK) - total_g**2 / (total_h + SHRINK)
                gain = np.where((n >= LEAST) & (total_n - n >= LEAST), gain, 0)[:, : len(cuts[f])]
                if not gain.shape[1]:
                    continue
                chosen = gain.argmax(axis=1)
                better = gain[np.arange(width), chosen] > best
                best = np.where(better, gain[np.arange(width), chosen], best)
                places = first + np.flatnonzero(better)
                trees.feature[tree, places] = f
                trees.cut[tree, places] = cuts[f][chosen[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), trees.feature[tree, node]] > trees.cut[tree, node])
        leaf = node - inner
        top = np.bincount(leaf, weights=gradient, minlength=leaves)
        trees.value[tree] = RATE * top / (np.bincount(leaf, weights=weight, minlength=leaves) + SHRINK)
        margin += trees.value[tree, leaf]
    return trees
