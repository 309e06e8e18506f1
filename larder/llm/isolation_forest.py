"""Isolation forest (Liu, Ting and Zhou, 2008) for novelty detection, trained on normal rows only.

A row is anomalous if a few random splits isolate it. Scored rows are not in the training sample, so
no split ever separates one from all sampled rows, however extreme it is. To compensate, the path
length accounts for the probability that a split would have isolated the row had it been sampled.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np


def _average_path_lengths(max_rows: int) -> np.ndarray:
    """Return the mean path length of a random binary tree for 0 to ``max_rows`` rows."""
    return np.concatenate([[0, 0], np.cumsum(2 / np.arange(2, max_rows + 1))])


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as (tree, node) arrays. Node ``n`` has children ``2n`` and ``2n + 1``."""

    feature: np.ndarray
    split: np.ndarray
    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray

    @classmethod
    def grow(
        cls,
        sample: np.ndarray,
        tolerance: np.ndarray,
        n_trees: int,
        rows_per_tree: int,
        seed: int,
    ) -> Self:
        """Fit a forest on ``sample``.

        ``tolerance`` is how far each feature may fall outside its sampled range without penalty.
        """
        rng = np.random.default_rng(seed)
        subsample_size = min(rows_per_tree, len(sample))
        internal_node_limit = 1 << max(subsample_size - 1, 1).bit_length()
        shape = (n_trees, 2 * internal_node_limit)
        feature = rng.integers(sample.shape[1], size=shape)
        forest = cls(feature, *np.zeros((3, *shape)), np.zeros(shape, int))
        for tree in range(n_trees):
            stack = [
                (1, sample[rng.choice(len(sample), subsample_size, replace=False)])
            ]
            while stack:
                node, node_rows = stack.pop()
                forest.rows[tree, node] = len(node_rows)
                if len(node_rows) > 1 and node < internal_node_limit:
                    values = node_rows[:, feature[tree, node]]
                    low = values.min()
                    high = values.max()
                    margin = tolerance[feature[tree, node]]
                    forest.low[tree, node], forest.high[tree, node] = (
                        low - margin,
                        high + margin,
                    )
                    forest.split[tree, node] = (
                        rng.uniform(low, high) if low < high else np.inf
                    )
                    is_right = values > forest.split[tree, node]
                    stack += [
                        (2 * node, node_rows[~is_right]),
                        (2 * node + 1, node_rows[is_right]),
                    ]
        return forest

    def anomaly(self, features: np.ndarray) -> np.ndarray:
        """Return each row's anomaly score in [0, 1]: about 0.5 for inliers, higher for outliers."""
        n_trees, n_nodes = self.rows.shape
        subsample_size = int(self.rows[0, 1])
        tree_offsets = np.arange(n_trees) * n_nodes
        node = np.ones((len(features), n_trees), int)
        survival_prob = np.ones(node.shape)
        path_length = np.zeros(node.shape)
        for _ in range(n_nodes.bit_length() - 2):
            flat_index = tree_offsets + node
            is_internal = self.rows.take(flat_index) > 1
            values = np.take_along_axis(features, self.feature.take(flat_index), axis=1)
            low = self.low.take(flat_index)
            high = self.high.take(flat_index)
            path_length += survival_prob * is_internal
            span = np.maximum(high, values) - np.minimum(low, values)
            survival_prob *= np.divide(
                high - low, span, out=np.ones(node.shape), where=is_internal
            )
            node = np.where(
                is_internal, 2 * node + (values > self.split.take(flat_index)), node
            )
        avg_lengths = _average_path_lengths(subsample_size)
        path_length += survival_prob * avg_lengths[self.rows.take(tree_offsets + node)]
        return 2 ** (-path_length.mean(axis=1) / avg_lengths[subsample_size])
