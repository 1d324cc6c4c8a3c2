"""Gradient-boosted trees on feature histograms, for two classes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class TreeEnsemble:
    """All trees of a model in flat arrays; a leaf points to itself.

    `roots` holds the first node of each tree. A row steps from a node to `left`
    when its feature is at most the node's threshold, else to `right`.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of a (rows, features) matrix."""
        total = np.full(len(features), self.base)
        rows = np.arange(len(features))
        for root in self.roots:
            node = np.full(len(features), root)
            for _ in range(self.depth):
                below = features[rows, self.feature[node]] <= self.threshold[node]
                node = np.where(below, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _best_split(bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, n_bins: int, smooth: float, least: float):
    """(gain, feature, last bin on the left) over the histograms of all features."""
    rows, width = bins.shape
    keys = (bins + np.arange(width) * n_bins).ravel()
    sums = [np.bincount(keys, np.repeat(v, width), width * n_bins).reshape(width, n_bins).cumsum(axis=1) for v in (gradient, hessian)]
    g, h = sums[0][:, :-1], sums[1][:, :-1]
    all_g, all_h = gradient.sum(), hessian.sum()
    gain = g**2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
    gain[(h < least) | (all_h - h < least)] = -np.inf
    feature, at = np.unravel_index(np.argmax(gain), gain.shape)
    return gain[feature, at], int(feature), int(at)


def fit(features: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, n_bins: int = 64,
        smooth: float = 1.0, least: float = 2.0) -> TreeEnsemble:
    """Trains on log loss; each feature is cut into at most `n_bins` bins at its quantiles.

    With rows of one class only, or none, the model is their smoothed share.
    """
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(mean / (1 - mean)))
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots: list[int] = []
    if len(labels) and 0 < labels.sum() < len(labels):
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, n_bins + 1)[1:-1])) for column in features.T]
        bins = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, features.T)], axis=1)
        total = np.full(len(labels), base)
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-total))
            gradient, hessian = labels - chance, chance * (1 - chance)
            roots.append(len(nodes))
            nodes.append([0, 0, len(nodes), len(nodes), 0])
            open_nodes = [(len(nodes) - 1, np.arange(len(labels)), 0)]
            while open_nodes:
                node, rows, level = open_nodes.pop()
                gain, feature, at = _best_split(bins[rows], gradient[rows], hessian[rows], n_bins, smooth, least) if level < depth else (0, 0, 0)
                if gain <= 1e-6 or at >= len(cuts[feature]):
                    nodes[node][4] = rate * gradient[rows].sum() / (hessian[rows].sum() + smooth)
                    total[rows] += nodes[node][4]
                    continue
                low = bins[rows, feature] <= at
                nodes[node][:4] = [feature, cuts[feature][at], len(nodes), len(nodes) + 1]
                for part in (rows[low], rows[~low]):
                    nodes.append([0, 0, len(nodes), len(nodes), 0])
                    open_nodes.append((len(nodes) - 1, part, level + 1))
    table = np.array(nodes, dtype=float).reshape(-1, 5)
    return TreeEnsemble(table[:, 0].astype(int), table[:, 1], table[:, 2].astype(int), table[:, 3].astype(int), table[:, 4], np.array(roots, dtype=int), depth, base)
