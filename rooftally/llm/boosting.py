"""Histogram-based gradient boosting with logistic loss, with trees stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. `prior` is the probability predicted without training data."""

    trees: int = 100
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 2.0
    min_gain: float = 1.0
    prior: float = 0.75


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees, one per array row; node i has children 2i + 1 and 2i + 2.

    A sample goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite
    threshold, so every sample traverses every tree to the same depth.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaf_values: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict probabilities level by level, vectorized over all samples and trees."""
        num_trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.base
            + self.leaf_values[tree_ids, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> BoostedTrees:
    """Fit boosted trees to labels in [0, 1]. Empty input yields a model that predicts the prior."""
    base_rate = (labels.sum() + config.prior) / (len(labels) + 1)
    num_trees = config.trees if len(labels) else 0
    num_leaves = 2**config.depth
    model = BoostedTrees(
        float(np.log(base_rate / (1 - base_rate))),
        np.zeros((num_trees, num_leaves - 1), np.intp),
        np.zeros((num_trees, num_leaves - 1)),
        np.zeros((num_trees, num_leaves)),
    )
    if not num_trees:
        return model

    quantiles = np.quantile(samples, np.arange(1, config.bins) / config.bins, axis=0)
    bin_edges = np.vstack([quantiles, np.full(samples.shape[1], np.inf)]).T
    binned = np.array([np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)])
    margins = np.full(len(labels), model.base)
    for tree in range(num_trees):
        predictions = _sigmoid(margins)
        gradients, hessians = predictions - labels, predictions * (1 - predictions)
        node_ids = np.zeros(len(labels), np.intp)
        for level in range(config.depth):
            hist_indices = binned + node_ids * config.bins
            shape = (2**level, config.bins)
            features, split_bins = _find_best_splits(
                _build_histograms(hist_indices, gradients, shape),
                _build_histograms(hist_indices, hessians, shape),
                config,
            )
            level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            model.features[tree, level_nodes] = features
            model.thresholds[tree, level_nodes] = bin_edges[features, split_bins]
            sample_bins = binned[features[node_ids], np.arange(len(labels))]
            node_ids = 2 * node_ids + (sample_bins > split_bins[node_ids])
        grad_sums, hess_sums = (
            np.bincount(node_ids, weights, num_leaves)
            for weights in (gradients, hessians)
        )
        model.leaf_values[tree] = (
            -config.learning_rate * grad_sums / (hess_sums + config.l2)
        )
        margins += model.leaf_values[tree, node_ids]
    return model


def _build_histograms(
    hist_indices: np.ndarray, weights: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Sum `weights` by node, feature and bin."""
    sums = [
        np.bincount(indices, weights, shape[0] * shape[1]).reshape(shape)
        for indices in hist_indices
    ]
    return np.stack(sums, axis=1)


def _find_best_splits(
    gradients: np.ndarray, hessians: np.ndarray, config: BoostingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin assigned to its left child."""

    def score_node(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + config.l2)

    left = gradients.cumsum(axis=2), hessians.cumsum(axis=2)
    parent = [left_sum[:, :, -1:] for left_sum in left]
    right = [total - left_sum for total, left_sum in zip(parent, left)]
    gains = (score_node(*left) + score_node(*right) - score_node(*parent)).reshape(
        len(gradients), -1
    )
    features, split_bins = np.divmod(gains.argmax(axis=1), config.bins)
    return features, np.where(
        gains.max(axis=1) > config.min_gain, split_bins, config.bins - 1
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))
