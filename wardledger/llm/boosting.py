"""Histogram-based gradient-boosted trees for binary classification."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. `shrinkage` is the L2 penalty on leaf values."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    shrinkage: float = 2.0
    min_leaf_rows: int = 5
    min_gain: float = 1.0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per row of each array. Node i has children 2i + 1 and 2i + 2.

    A node with no split has an infinite threshold and routes all samples to its left child.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1. Traversal is vectorized over samples and trees, one level at a time."""
        trees = np.arange(len(self.leaves))
        sample_idx = np.arange(len(samples))[:, None]
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    samples[sample_idx, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return _sigmoid(
            self.prior + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit a forest by minimizing logistic loss with Newton steps. With no training samples, it predicts 0.5."""
    num_leaves = 1 << config.depth
    forest = Forest(
        features=np.zeros((config.trees, num_leaves - 1), np.intp),
        thresholds=np.full((config.trees, num_leaves - 1), np.inf),
        leaves=np.zeros((config.trees, num_leaves)),
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    if not len(samples):
        return forest
    edges = np.array([_compute_bin_edges(values, config.bins) for values in samples.T])
    binned = np.column_stack(
        [np.searchsorted(bounds, values) for bounds, values in zip(edges, samples.T)]
    )
    margins = np.full(len(samples), forest.prior)
    for tree in range(config.trees):
        probabilities = _sigmoid(margins)
        gradient = probabilities - labels
        hessian = probabilities * (1 - probabilities)
        nodes = np.zeros(len(samples), np.intp)
        for level in range(config.depth):
            feature, split_bin = _find_best_splits(
                binned, nodes, 1 << level, gradient, hessian, config
            )
            level_idx = slice((1 << level) - 1, (2 << level) - 1)
            forest.features[tree, level_idx], forest.thresholds[tree, level_idx] = (
                feature,
                edges[feature, split_bin],
            )
            nodes = 2 * nodes + (
                binned[np.arange(len(samples)), feature[nodes]] > split_bin[nodes]
            )
        steps = np.bincount(nodes, gradient, num_leaves) / (
            np.bincount(nodes, hessian, num_leaves) + config.shrinkage
        )
        forest.leaves[tree] = -config.learning_rate * steps
        margins += forest.leaves[tree, nodes]
    return forest


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return each bin's upper edge: the midpoint between two observed values, or infinity for the last bin.

    Half the edges are placed at quantiles and half in the widest gaps, which often separate a rare class.
    """
    distinct = np.unique(values)
    midpoints = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf)
    quantiles = np.quantile(values, np.linspace(0, 1, num_bins // 2), method="lower")
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[
        : num_bins - num_bins // 2 - 1
    ]
    edges = midpoints[np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)]
    return np.pad(edges, (0, num_bins - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split for each node in a level: the feature and the last bin routed to the left child."""
    shape = num_nodes, binned.shape[1], config.bins
    hist_idx = (
        (nodes[:, None] * shape[1] + np.arange(shape[1])) * shape[2] + binned
    ).ravel()
    weights = np.repeat(gradient, shape[1]), np.repeat(hessian, shape[1]), None
    left = np.array(
        [np.bincount(hist_idx, w, np.prod(shape)).reshape(shape) for w in weights]
    ).cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + config.shrinkage)

    is_valid = np.minimum(left[2], right[2]) >= config.min_leaf_rows
    gains = np.where(
        is_valid, score_node(left) + score_node(right) - score_node(parent), 0
    ).reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), config.bins)
    return feature, np.where(
        gains.max(axis=1) > config.min_gain, split_bin, config.bins - 1
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
