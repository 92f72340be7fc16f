"""Gradient-boosted decision trees for two classes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class Trees:
    """Complete trees of one depth, stored level by level."""

    features: np.ndarray
    limits: np.ndarray
    values: np.ndarray
    start: float

    def log_odds(self, data: np.ndarray) -> np.ndarray:
        total = np.full(len(data), self.start)
        rows = np.arange(len(data))
        for features, limits, values in zip(self.features, self.limits, self.values, strict=True):
            at = np.zeros(len(data), int)
            while at.size and at[0] < len(features):
                at = 2 * at + 1 + (data[rows, features[at]] > limits[at])
            total += values[at - len(features)]
        return total


def boosted(data: np.ndarray, labels: np.ndarray, trees: int = 50, depth: int = 4, rate: float = 0.3) -> Trees:
    """Fits ``trees`` trees to the logistic loss."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in data.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, data.T, strict=True)], 1)
    width, inner = data.shape[1], 2**depth - 1
    share = labels.mean()
    start = float(np.log(share / (1 - share)))
    score = np.full(len(data), start)
    columns = np.arange(width) * BINS
    found = np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = labels - chance, chance * (1 - chance)
        at = np.zeros(len(data), int)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((at - first)[:, None] * width * BINS + columns + binned).ravel()
            sums = [np.bincount(cell, np.repeat(x, width), count * width * BINS).reshape(count, width, BINS).cumsum(2) for x in (slope, curve)]
            left, weight = sums
            all_left, all_weight = left[:, :, -1:], weight[:, :, -1:]
            gain = left**2 / (weight + 1) + (all_left - left) ** 2 / (all_weight - weight + 1) - all_left**2 / (all_weight + 1)
            best = gain.reshape(count, -1).argmax(1)
            for node, choice in enumerate(best):
                feature, cut = divmod(int(choice), BINS)
                if cut < len(edges[feature]):
                    found[0][tree, first + node], found[1][tree, first + node] = feature, edges[feature][cut]
            at = 2 * at + 1 + (data[np.arange(len(data)), found[0][tree, at]] > found[1][tree, at])
        leaf = at - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        found[2][tree] = value
        score += value[leaf]
    return Trees(*found, start)
