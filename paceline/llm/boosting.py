"""Gradient-boosted decision trees: fitted on a bounded sample, and applied as a SQL expression."""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from paceline.llm.fitting import sigmoid

_TREES = (
    "array<struct<features: array<int>, thresholds: array<int>, leaves: array<double>>>"
)

# Features are counts and flags. Splits are sought below this value.
_LEVELS = 48
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in level order. A feature above its threshold goes right."""

    features: list[int]
    thresholds: list[int]
    leaves: list[float]


@dataclass(frozen=True)
class BoostedTrees:
    trees: list[Tree]
    depth: int

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        rounds: int = 40,
        depth: int = 4,
        rate=0.4,
    ) -> "BoostedTrees":
        """Newton boosting of the logistic loss, on a matrix of non-negative integers."""
        levels = np.minimum(values, _LEVELS - 1)
        rows = np.arange(len(labels))
        margins = np.zeros(len(labels))
        trees = []
        for _ in range(rounds):
            chances = sigmoid(margins)
            slopes, curvatures = chances - labels, chances * (1 - chances)
            nodes, features, thresholds = np.zeros(len(labels), int), [], []
            for level in range(depth):
                feature, threshold = _best_splits(
                    levels, nodes, 2**level, slopes, curvatures
                )
                nodes = 2 * nodes + (levels[rows, feature[nodes]] > threshold[nodes])
                features += feature.tolist()
                thresholds += threshold.tolist()
            slope, curvature = (
                np.bincount(nodes, each, 2**depth) for each in (slopes, curvatures)
            )
            leaves = -rate * slope / (curvature + _L2_PENALTY)
            margins += leaves[nodes]
            trees.append(Tree(features, thresholds, leaves.tolist()))
        return cls(trees, depth)

    def margins(self, values: np.ndarray) -> np.ndarray:
        """The log-odds of each row of a matrix."""
        rows = np.arange(len(values))
        total = np.zeros(len(values))
        for tree in self.trees:
            nodes = np.zeros(len(values), int)
            for _ in range(self.depth):
                feature = np.take(tree.features, nodes)
                threshold = np.take(tree.thresholds, nodes)
                nodes = 2 * nodes + 1 + (values[rows, feature] > threshold)
            total += np.take(tree.leaves, nodes - len(tree.features))
        return total

    def margin(self, values: Column) -> Column:
        """The log-odds of an array of features, computed by built-in functions alone."""

        def add_leaf(total: Column, tree: Column) -> Column:
            def child(node: Column, _: Column) -> Column:
                goes_right = values[tree["features"][node]] > tree["thresholds"][node]
                return 2 * node + 1 + goes_right.cast("int")

            node = F.aggregate(F.array_repeat(F.lit(0), self.depth), F.lit(0), child)
            return total + tree["leaves"][node - (2**self.depth - 1)]

        trees = F.from_json(
            F.lit(json.dumps([asdict(tree) for tree in self.trees])), _TREES
        )
        return F.aggregate(trees, F.lit(0.0), add_leaf)


def _best_splits(
    levels: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    slopes: np.ndarray,
    curvatures: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """The feature and threshold that lower the loss most in each node, found from histograms."""
    width = levels.shape[1]
    cells = ((nodes[:, None] * width + np.arange(width)) * _LEVELS + levels).ravel()

    def left_and_right(each: np.ndarray) -> np.ndarray:
        sums = np.bincount(cells, np.repeat(each, width), n_nodes * width * _LEVELS)
        left = sums.reshape(n_nodes, width, _LEVELS).cumsum(axis=2)
        return np.stack([left, left[:, :, -1:] - left])[..., :-1]

    gains = (
        left_and_right(slopes) ** 2 / (left_and_right(curvatures) + _L2_PENALTY)
    ).sum(axis=0)
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _LEVELS - 1)
