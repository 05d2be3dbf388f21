"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

N_BINS = 256


@dataclass(frozen=True)
class ForestSettings:
    n_trees: int = 80
    depth: int = 4
    learning_rate: float = 0.1
    l2_penalty: float = 1.0
    min_leaf_hessian: float = 0.1


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row, in heap order: node ``i`` has children ``2i + 1`` and ``2i + 2``.

    Values above the threshold go to the right child. Nodes that do not split have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities with a level-by-level traversal vectorized over rows and trees."""
        n_trees, n_splits = self.features.shape
        row_idx = np.arange(len(values))[:, None]
        tree_idx = np.arange(n_trees)
        node = np.zeros((len(values), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    values[row_idx, self.features[tree_idx, node]]
                    > self.thresholds[tree_idx, node]
                )
            )
        return _sigmoid(self.prior + self.leaves[tree_idx, node - n_splits].sum(axis=1))


def fit_forest(
    values: np.ndarray, labels: np.ndarray, settings: ForestSettings = ForestSettings()
) -> Forest:
    """Fit trees by Newton boosting on log loss, starting from the smoothed positive rate (0.5 for empty input)."""
    n_splits = 2**settings.depth - 1
    forest = Forest(
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((settings.n_trees, n_splits), np.intp),
        thresholds=np.full((settings.n_trees, n_splits), np.inf),
        leaves=np.zeros((settings.n_trees, n_splits + 1)),
    )
    if not len(labels):
        return forest

    edges = np.array([_bin_edges(feature) for feature in values.T])
    bins = np.array(
        [
            np.searchsorted(cut_points, feature)
            for cut_points, feature in zip(edges, values.T)
        ],
        np.uint8,
    )
    row_idx = np.arange(len(labels))
    margins = np.full(len(labels), forest.prior)
    for tree in range(settings.n_trees):
        predicted = _sigmoid(margins)
        gradients, hessians = predicted - labels, predicted * (1 - predicted)
        node = np.zeros(len(labels), np.intp)
        for n_nodes in 2 ** np.arange(settings.depth):
            histograms = (
                _histograms(bins, node, n_nodes, weights)
                for weights in (gradients, hessians)
            )
            feature, last_left_bin = _best_splits(*histograms, settings)
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            forest.features[tree, level], forest.thresholds[tree, level] = (
                feature,
                edges[feature, last_left_bin],
            )
            node = 2 * node + (bins[feature[node], row_idx] > last_left_bin[node])
        leaf_grad, leaf_hess = (
            np.bincount(node, weights, n_splits + 1)
            for weights in (gradients, hessians)
        )
        forest.leaves[tree] = (
            -settings.learning_rate * leaf_grad / (leaf_hess + settings.l2_penalty)
        )
        margins += forest.leaves[tree, node]
    return forest


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute upper bin edges, midway between each quantile and the next value. Unused bins have an infinite edge."""
    distinct = np.unique(values)
    quantiles = np.unique(
        np.quantile(values, np.arange(1, N_BINS) / N_BINS, method="lower")
    )
    lower_values = (
        distinct[:-1]
        if len(distinct) <= N_BINS
        else quantiles[quantiles < distinct[-1]]
    )
    cut_points = (
        lower_values + distinct[np.searchsorted(distinct, lower_values) + 1]
    ) / 2
    return np.pad(cut_points, (0, N_BINS - len(cut_points)), constant_values=np.inf)


def _histograms(
    bins: np.ndarray, node: np.ndarray, n_nodes: int, weights: np.ndarray
) -> np.ndarray:
    """Sum the weights by node, feature and bin."""
    offsets = node * N_BINS
    sums = [
        np.bincount(offsets + feature, weights, n_nodes * N_BINS).reshape(
            n_nodes, N_BINS
        )
        for feature in bins
    ]
    return np.stack(sums, axis=1)


def _best_splits(
    gradients: np.ndarray, hessians: np.ndarray, settings: ForestSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and last left bin. If no split has positive gain, all bins go left."""
    left_g = gradients.cumsum(axis=2)
    left_h = hessians.cumsum(axis=2)
    total_g = left_g[..., -1:]
    total_h = left_h[..., -1:]
    split_stats = (
        (left_g, left_h),
        (total_g - left_g, total_h - left_h),
        (total_g, total_h),
    )
    left_score, right_score, parent_score = (
        g**2 / (h + settings.l2_penalty) for g, h in split_stats
    )
    is_valid_split = np.minimum(left_h, total_h - left_h) >= settings.min_leaf_hessian
    gains = np.where(
        is_valid_split, left_score + right_score - parent_score, 0
    ).reshape(len(gradients), -1)
    feature, last_left_bin = np.divmod(gains.argmax(axis=1), N_BINS)
    return feature, np.where(gains.max(axis=1) > 0, last_left_bin, N_BINS - 1)
