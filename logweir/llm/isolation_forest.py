"""Isolation forest anomaly detection: random splits isolate outliers in fewer steps than inliers."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored in heap order, one per array row. Below an early leaf, all points go left."""

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    sample_size: int

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1. Inliers score about 0.5 or less; shorter mean paths score higher."""
        trees = np.arange(len(self.cuts))
        nodes = np.ones((len(points), len(trees)), np.int64)
        for _ in range(_max_tree_depth(self.sample_size)):
            values = np.take_along_axis(points, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + (values > self.cuts[trees, nodes])
        return 2 ** -(
            self.path_lengths[trees, nodes].mean(axis=1)
            / _expected_path_length(self.sample_size)
        )


def fit_isolation_forest(
    points: np.ndarray, n_trees: int, sample_size: int, seed: int = 0
) -> IsolationForest:
    """Fit each tree on its own random sample of `sample_size` points. With under two points, all scores are 0.5."""
    if len(points) < 2:
        points = np.zeros((2, points.shape[1]))
    rng = np.random.default_rng(seed)
    sample_size = min(sample_size, len(points))
    max_depth = _max_tree_depth(sample_size)
    shape = (n_trees, 2 << max_depth)
    forest = IsolationForest(
        np.zeros(shape, np.int16), np.full(shape, np.inf), np.zeros(shape), sample_size
    )

    def build_subtree(tree: int, node: int, depth: int, samples: np.ndarray) -> None:
        low = samples.min(axis=0)
        high = samples.max(axis=0)
        if depth == max_depth or (low == high).all():
            forest.path_lengths[tree, node << (max_depth - depth)] = (
                depth + _expected_path_length(len(samples))
            )
            return
        feature = rng.choice(np.flatnonzero(low < high))
        split_value = min(
            rng.uniform(low[feature], high[feature]),
            np.nextafter(high[feature], -np.inf),
        )
        forest.features[tree, node], forest.cuts[tree, node] = feature, split_value
        right_mask = samples[:, feature] > split_value
        build_subtree(tree, 2 * node, depth + 1, samples[~right_mask])
        build_subtree(tree, 2 * node + 1, depth + 1, samples[right_mask])

    for tree in range(n_trees):
        build_subtree(tree, 1, 0, rng.choice(points, sample_size, replace=False))
    return forest


def _max_tree_depth(sample_size: int) -> int:
    return math.ceil(math.log2(sample_size))


def _expected_path_length(n_samples: int) -> float:
    """Return the mean depth at which random splits isolate one of `n_samples` points."""
    return 2 * sum(1 / n for n in range(2, n_samples + 1))
