"""Gradient-boosted trees with monotonic constraints, kept as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """All nodes of all trees in one set of arrays; a leaf points at itself."""

    roots: np.ndarray
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``; all rows walk all trees together."""
        node = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return 1 / (1 + np.exp(-(self.base + self.value[node].sum(axis=1))))


def fit(x: np.ndarray, label: np.ndarray, signs: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.15) -> Trees:
    """Boost ``trees`` trees on the logistic loss.

    ``signs`` holds 1 where the score must not fall as the feature grows, -1
    where it must not rise, and 0 for free features.  A split that breaks
    its feature's sign is not taken, and both halves of a constrained split
    stay on their own side of the middle between them, so the rule holds for
    whole trees and their sum.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    offsets = np.arange(x.shape[1]) * BINS
    share = np.clip(label.mean(), 0.001, 0.999)
    base = float(np.log(share / (1 - share)))
    margin = np.full(len(x), base)
    nodes: list[list[float]] = []
    roots = []

    def grow(rows: np.ndarray, slope: np.ndarray, curve: np.ndarray, level: int, low: float, high: float) -> int:
        at, g, h = len(nodes), slope[rows].sum(), curve[rows].sum()
        worth = float(np.clip(-g / (h + 1), low, high))
        nodes.append([0, 0.0, at, at, rate * worth])
        if level == depth or len(rows) < 20:
            margin[rows] += rate * worth
            return at
        cells = (binned[rows] + offsets).ravel()
        each = x.shape[1]
        size = x.shape[1] * BINS
        g_left = np.bincount(cells, np.repeat(slope[rows], each), size).reshape(each, BINS).cumsum(axis=1)
        h_left = np.bincount(cells, np.repeat(curve[rows], each), size).reshape(each, BINS).cumsum(axis=1)
        n_left = np.bincount(cells, minlength=size).reshape(each, BINS).cumsum(axis=1)
        w_left = np.clip(-g_left / (h_left + 1), low, high)
        w_right = np.clip(-(g - g_left) / (h - h_left + 1), low, high)
        gain = -(g_left * w_left + (h_left + 1) * w_left**2 / 2 + (g - g_left) * w_right + (h - h_left + 1) * w_right**2 / 2)
        gain += g * worth + (h + 1) * worth**2 / 2
        allowed = (signs[:, None] * (w_right - w_left) >= 0) & (n_left >= 5) & (len(rows) - n_left >= 5)
        gain = np.where(allowed, gain, -np.inf)
        column, cut = np.unravel_index(gain.argmax(), gain.shape)
        if gain[column, cut] <= 1e-6:
            margin[rows] += rate * worth
            return at
        middle = (w_left[column, cut] + w_right[column, cut]) / 2
        left_bounds = {0: (low, high), 1: (low, middle), -1: (middle, high)}[int(signs[column])]
        right_bounds = {0: (low, high), 1: (middle, high), -1: (low, middle)}[int(signs[column])]
        goes_left = binned[rows, column] <= cut
        left = grow(rows[goes_left], slope, curve, level + 1, *left_bounds)
        right = grow(rows[~goes_left], slope, curve, level + 1, *right_bounds)
        nodes[at] = [column, edges[column][cut], left, right, 0.0]
        return at

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        roots.append(grow(np.arange(len(x)), chance - label, chance * (1 - chance), 0, -np.inf, np.inf))
    feature, threshold, left, right, value = np.array(nodes, float).T
    whole = [a.astype(np.int64) for a in (feature, left, right)]
    return Trees(np.array(roots), depth, whole[0], threshold, whole[1], whole[2], value, base)
