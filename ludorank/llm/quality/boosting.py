"""Histogram-based gradient boosting for binary classification, with trees stored in flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `min_leaf_weight` is the minimum sum of Hessians in a leaf."""

    n_trees: int = 60
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.15
    l2: float = 2.0
    min_leaf_weight: float = 0.2


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row. Node i has children 2i + 1, 2i + 2.

    Unsplit nodes have an infinite threshold, so every sample takes the same number of steps.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1, with traversal vectorized over samples and trees."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.bias + self.leaves[trees, nodes - n_splits].sum(axis=1))


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit a forest by minimizing log loss with Newton steps. With no samples, it predicts 0.5."""
    n_trees = params.n_trees if len(samples) else 0
    n_splits = 2**params.depth - 1
    forest = Forest(
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((n_trees, n_splits), np.int64),
        thresholds=np.full((n_trees, n_splits), np.inf),
        leaves=np.zeros((n_trees, n_splits + 1)),
    )
    if not n_trees:
        return forest
    edges = np.array([_bin_edges(column, params.n_bins) for column in samples.T])
    bins = np.array(
        [
            np.searchsorted(upper_edges, column)
            for upper_edges, column in zip(edges, samples.T)
        ]
    )
    margins = np.full(len(samples), forest.bias)
    sample_indices = np.arange(len(samples))
    for tree in range(n_trees):
        probabilities = _sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(samples), np.int64)
        for n_nodes in 2 ** np.arange(params.depth):
            feature, split_bin = _find_best_splits(
                bins, nodes, n_nodes, residuals, hessians, params
            )
            forest.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
            forest.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                feature, split_bin
            ]
            nodes = 2 * nodes + (
                bins[feature[nodes], sample_indices] > split_bin[nodes]
            )
        residual_sums, hessian_sums = (
            np.bincount(nodes, values, n_splits + 1) for values in (residuals, hessians)
        )
        forest.leaves[tree] = (
            params.learning_rate * residual_sums / (hessian_sums + params.l2)
        )
        margins += forest.leaves[tree, nodes]
    return forest


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper edges of quantile bins, midway between distinct values. The last is infinite."""
    values = np.append(np.unique(column), np.inf)
    quantiles = np.quantile(column, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (quantiles + values[np.searchsorted(values, quantiles, "right")]) / 2


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    n_bins = params.n_bins
    left = np.empty((2, n_nodes, len(bins), n_bins))
    for feature, column in enumerate(bins):
        histogram_indices = nodes * n_bins + column
        for sums, values in zip(left, (residuals, hessians)):
            sums[:, feature] = np.bincount(
                histogram_indices, values, n_nodes * n_bins
            ).reshape(n_nodes, n_bins)
    left = left.cumsum(axis=3)
    parent = left[..., -1:]
    right = parent - left

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.l2)

    is_valid_split = np.minimum(left[1], right[1]) >= params.min_leaf_weight
    gains = np.where(
        is_valid_split, score_node(left) + score_node(right) - score_node(parent), 0
    ).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), n_bins)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, n_bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
