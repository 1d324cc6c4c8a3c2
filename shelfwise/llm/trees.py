"""A small decision tree for tables of a few dozen labelled rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class DecisionTree:
    """Nodes in flat arrays; a leaf has feature -1."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    label: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Label of each row of a (rows, features) matrix."""
        node = np.zeros(len(rows), dtype=int)
        while True:
            inner = np.flatnonzero(self.feature[node] >= 0)
            if len(inner) == 0:
                return self.label[node]
            at = node[inner]
            node[inner] = np.where(rows[inner, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 8) -> DecisionTree:
    """Splits on Gini impurity, halfway between neighbouring values, until the leaves are pure or `depth` is reached."""
    nodes: list[list[float]] = [[-1, 0, 0, 0, 0]]
    waiting = [(0, np.arange(len(labels)), 0)]
    while waiting:
        node, own, level = waiting.pop()
        truth = labels[own]
        nodes[node][4] = float(truth.mean() >= 0.5)
        best = (2 * len(own) * truth.mean() * (1 - truth.mean()) - 1e-9, -1, 0.0)
        for feature in range(rows.shape[1]) if level < depth else ():
            order = np.argsort(rows[own, feature], kind="stable")
            values, sums = rows[own, feature][order], np.cumsum(truth[order])
            n = np.arange(1, len(own))
            left, right = sums[:-1], sums[-1] - sums[:-1]
            impurity = 2 * left * (1 - left / n) + 2 * right * (1 - right / (len(own) - n))
            impurity[values[1:] == values[:-1]] = np.inf
            if len(impurity) and impurity.min() < best[0]:
                at = int(np.argmin(impurity))
                best = (impurity[at], feature, (values[at] + values[at + 1]) / 2)
        if best[1] >= 0:
            low = rows[own, best[1]] <= best[2]
            nodes[node][:4] = [best[1], best[2], len(nodes), len(nodes) + 1]
            for part in (own[low], own[~low]):
                nodes.append([-1, 0, 0, 0, 0])
                waiting.append((len(nodes) - 1, part, level + 1))
    table = np.array(nodes)
    return DecisionTree(table[:, 0].astype(int), table[:, 1], table[:, 2].astype(int), table[:, 3].astype(int), table[:, 4].astype(int))
