"""Gradient boosting of small decision trees for yes-or-no questions."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

Tree = tuple  # (feature, threshold, tree if value <= threshold, other tree) or (score,)


class BoostedTrees:
    """Logistic boosting with second-order leaf values on a few thousand rows."""

    def __init__(self, rounds: int = 40, depth: int = 3, rate: float = 0.3, cuts: int = 16):
        self.rounds, self.depth, self.rate, self.cuts = rounds, depth, rate, cuts
        self.trees: list[Tree] = []

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """rows: one line of numbers for each example; labels: 0 or 1."""
        score = np.zeros(len(rows))
        limits = [np.unique(np.quantile(column, np.linspace(0, 1, self.cuts + 1)[:-1])) for column in rows.T]
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            tree = self._grow(rows, labels - p, p * (1 - p), limits, self.depth)
            self.trees.append(tree)
            score += [_value(tree, row) for row in rows]
        return self

    def _grow(self, rows: np.ndarray, slope: np.ndarray, curve: np.ndarray, limits: list, depth: int) -> Tree:
        total, weight = slope.sum(), curve.sum() + 1
        best, split = total * total / weight + 1e-3, None
        for k, cuts in enumerate(limits) if depth else ():
            below = rows[:, k, None] <= cuts
            left, left_weight = slope @ below, curve @ below + 1
            gain = left**2 / left_weight + (total - left) ** 2 / (weight + 1 - left_weight)
            if gain.max() > best:
                best, split = gain.max(), (k, float(cuts[gain.argmax()]))
        if split is None:
            return (self.rate * total / weight,)
        side = rows[:, split[0]] <= split[1]
        return *split, *(self._grow(rows[s], slope[s], curve[s], limits, depth - 1) for s in (side, ~side))

    def probability(self, row: Sequence[float]) -> float:
        """How likely the answer is yes."""
        return 1 / (1 + math.exp(-sum(_value(tree, row) for tree in self.trees)))


def _value(tree: Tree, row: Sequence[float]) -> float:
    while len(tree) > 1:
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree[0]
