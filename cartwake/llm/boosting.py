"""Gradient-boosted trees for binary classification on binned integer features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

NUM_BINS = 32


class Tree(NamedTuple):
    """A full binary tree. Node ``n`` has children ``2n`` and ``2n + 1``, and the root is 1."""

    features: np.ndarray
    limits: np.ndarray
    values: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        node_ids = np.ones(len(rows), np.int64)
        for _ in range(len(self.values).bit_length() - 1):
            node_ids = self.descend(rows, node_ids)
        return self.values[node_ids - len(self.values)]

    def descend(self, rows: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
        return 2 * node_ids + (
            rows[np.arange(len(rows)), self.features[node_ids]] > self.limits[node_ids]
        )


class BoostedTrees(NamedTuple):
    """A tree ensemble whose outputs sum to the log-odds of the positive class."""

    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        positives: np.ndarray,
        counts: np.ndarray,
        num_trees: int = 50,
        depth: int = 5,
        learning_rate: float = 0.4,
    ) -> BoostedTrees:
        """Fit by Newton boosting on the logistic loss. Each row represents ``counts`` examples."""
        trees, log_odds = [], np.zeros(len(rows))
        for _ in range(num_trees):
            probs = 1 / (1 + np.exp(-log_odds))
            tree = _grow_tree(
                rows, positives - counts * probs, counts * probs * (1 - probs), depth
            )
            trees.append(tree._replace(values=learning_rate * tree.values))
            log_odds += trees[-1](rows)
        return cls(trees)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return sum((tree(rows) for tree in self.trees), np.zeros(len(rows)))


def _grow_tree(
    rows: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    """Grow a tree level by level from feature histograms, with L2-regularized leaf values."""
    num_leaves = 1 << depth
    num_features = rows.shape[1]
    tree = Tree(
        np.zeros(num_leaves, np.int64),
        np.zeros(num_leaves, np.int64),
        np.zeros(num_leaves),
    )
    feature_bins = np.arange(num_features) * NUM_BINS + rows
    weights = np.repeat(residuals, num_features), np.repeat(hessians, num_features)
    node_ids = np.ones(len(rows), np.int64)
    for level_size in (1 << level for level in range(depth)):
        bins = (
            ((node_ids - level_size) * num_features * NUM_BINS)[:, None] + feature_bins
        ).ravel()
        histograms = [
            np.bincount(bins, weight, level_size * num_features * NUM_BINS)
            for weight in weights
        ]
        resid_sum, hess_sum = np.reshape(
            histograms, (2, level_size, num_features, NUM_BINS)
        ).cumsum(axis=-1)
        gain = resid_sum**2 / (hess_sum + 1) + (
            resid_sum[..., -1:] - resid_sum
        ) ** 2 / (hess_sum[..., -1:] - hess_sum + 1)
        best_splits = gain.reshape(level_size, -1).argmax(axis=1)
        (
            tree.features[level_size : 2 * level_size],
            tree.limits[level_size : 2 * level_size],
        ) = divmod(best_splits, NUM_BINS)
        node_ids = tree.descend(rows, node_ids)
    resid_sum, hess_sum = (
        np.bincount(node_ids - num_leaves, weight, num_leaves)
        for weight in (residuals, hessians)
    )
    return tree._replace(values=resid_sum / (hess_sum + 1))
