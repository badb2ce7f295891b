"""Histogram-based gradient-boosted decision trees for binary classification, grown level by level."""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 32
_L2_REGULARIZATION = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per row, in heap order: node ``n`` routes values above its threshold to ``2n + 2``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row of the feature matrix."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(feature_matrix), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(
                feature_matrix, self.features[trees, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.cuts[trees, nodes])
        return self.leaves[trees, nodes - n_splits].sum(axis=1)


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and bin with the highest split gain for each node of a level."""
    gains, node_offsets = [], nodes * _NUM_BINS
    for feature in binned:
        histogram_indices = node_offsets + feature
        left_g, left_h = (
            np.bincount(histogram_indices, weights, n_nodes * _NUM_BINS)
            .reshape(n_nodes, _NUM_BINS)
            .cumsum(axis=1)
            for weights in (gradients, hessians)
        )
        right_g = left_g[:, -1:] - left_g
        right_h = left_h[:, -1:] - left_h
        gains.append(
            left_g**2 / (left_h + _L2_REGULARIZATION)
            + right_g**2 / (right_h + _L2_REGULARIZATION)
        )
    return np.divmod(np.hstack(gains).argmax(axis=1), _NUM_BINS)


def fit_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 6,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees sequentially to minimize logistic loss, computing each leaf value with a Newton step."""
    bin_edges = np.array(
        [
            np.quantile(np.unique(column), np.linspace(0, 1, _NUM_BINS), method="lower")
            for column in feature_matrix.T
        ]
    )
    binned = np.array(
        [
            np.searchsorted(thresholds, column)
            for thresholds, column in zip(bin_edges, feature_matrix.T)
        ]
    )
    bin_edges[:, -1] = np.inf
    margins, trees = np.zeros(len(feature_matrix)), []
    for _ in range(n_trees):
        probs = sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        nodes, features, thresholds = np.zeros(len(feature_matrix), np.intp), [], []
        for level in range(depth):
            feature, split_bin = _find_best_splits(
                binned, nodes, 1 << level, gradients, hessians
            )
            nodes = 2 * nodes + (
                binned[feature[nodes], np.arange(len(feature_matrix))]
                > split_bin[nodes]
            )
            features.extend(feature)
            thresholds.extend(bin_edges[feature, split_bin])
        gradient_sums, hessian_sums = (
            np.bincount(nodes, values, 1 << depth) for values in (gradients, hessians)
        )
        leaves = -learning_rate * gradient_sums / (hessian_sums + _L2_REGULARIZATION)
        margins += leaves[nodes]
        trees.append((features, thresholds, leaves))
    return BoostedTrees(*map(np.array, zip(*trees)))


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (Platt, 1999)."""
    n_positives = labels.sum()
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    design = np.stack([margins, np.ones_like(margins)], axis=1)
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design @ coefficients)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, design.T @ (probs - targets))
    return float(coefficients[0]), float(coefficients[1])
