"""Isolation forest anomaly detection (Liu, Ting and Zhou, 2008). Anomalies take fewer random splits to isolate."""

from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """An array-backed forest with one row per tree. The root is node 1; node ``i`` has children ``2i`` and ``2i + 1``.

    A sample goes to the right child if its ``feature`` value exceeds ``threshold``. Unsplit nodes have an infinite
    threshold, so every traversal reaches the last level, where ``path_length`` stores the actual path length
    normalized by the average path length.
    """

    feature: np.ndarray
    threshold: np.ndarray
    path_length: np.ndarray

    @classmethod
    def grow(
        cls, samples: np.ndarray, num_trees: int, max_samples: int, seed: int = 0
    ) -> Self:
        """Fit each tree on a random subsample, stopping when samples are isolated or at a balanced tree's depth."""
        rng = np.random.default_rng(seed)
        sample_size = min(max_samples, len(samples))
        max_depth = max(sample_size - 1, 0).bit_length()
        shape = (num_trees, 1 << max_depth)
        forest = cls(np.zeros(shape, np.intp), np.full(shape, np.inf), np.ones(shape))

        def split_node(
            tree: int, node: int, depth: int, node_samples: np.ndarray
        ) -> None:
            low = node_samples.min(axis=0)
            high = node_samples.max(axis=0)
            splittable_features = np.flatnonzero(low < high)
            if depth == max_depth or not len(splittable_features):
                leaf = (node << (max_depth - depth)) - (1 << max_depth)
                forest.path_length[tree, leaf] = (
                    depth + _average_path_length(len(node_samples))
                ) / _average_path_length(sample_size)
                return
            feature = splittable_features[rng.integers(len(splittable_features))]
            threshold = min(
                rng.uniform(low[feature], high[feature]),
                np.nextafter(high[feature], -np.inf),
            )
            forest.feature[tree, node], forest.threshold[tree, node] = (
                feature,
                threshold,
            )
            right_mask = node_samples[:, feature] > threshold
            split_node(tree, 2 * node, depth + 1, node_samples[~right_mask])
            split_node(tree, 2 * node + 1, depth + 1, node_samples[right_mask])

        for tree in range(num_trees if sample_size > 1 else 0):
            split_node(
                tree,
                1,
                0,
                samples[rng.choice(len(samples), sample_size, replace=False)],
            )
        return forest

    def anomaly(self, samples: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1, where samples with short paths score near 1.

        All scores are 0.5 if the forest was fit on fewer than two samples.
        """
        num_trees, num_leaves = self.feature.shape
        row_indices = np.arange(len(samples))
        total_path_length = np.zeros(len(samples))
        for feature, threshold, path_length in zip(
            self.feature, self.threshold, self.path_length
        ):
            node = np.ones(len(samples), np.intp)
            for _ in range(num_leaves.bit_length() - 1):
                node = 2 * node + (
                    samples[row_indices, feature[node]] > threshold[node]
                )
            total_path_length += path_length[node - num_leaves]
        return 2 ** (-total_path_length / num_trees)


def _average_path_length(num_samples: int) -> float:
    """Return the expected leaf depth of a random binary tree over ``num_samples`` samples."""
    return 2 * sum(1 / k for k in range(2, num_samples + 1))
