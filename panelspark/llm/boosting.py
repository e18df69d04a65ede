"""Histogram-based gradient-boosted trees for binary classification (Ke et al., 2017)."""

from dataclasses import dataclass

import numpy as np

_L2_PENALTY = 1.0
_MIN_LEAF_ROWS = 3
_FEATURE_FRACTION = 0.5


@dataclass(frozen=True)
class GradientBoostedTrees:
    """Complete binary trees of equal depth, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A row goes right if its feature exceeds the threshold, which is infinite for nodes that do not split.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    intercept: float

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is vectorized over all rows and trees, one level at a time."""
        n_trees, n_internal_nodes = self.features.shape
        rows = np.arange(len(matrix))[:, None]
        trees = np.arange(n_trees)
        nodes = np.zeros((len(matrix), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    matrix[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return sigmoid(
            self.intercept + self.leaves[trees, nodes - n_internal_nodes].sum(axis=1)
        )


def fit_boosted_trees(
    matrix: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float,
    n_bins: int,
) -> GradientBoostedTrees:
    """Fit trees to the logistic loss by Newton steps. Each tree uses a seeded random sample of half the features."""
    n_rows, n_features = matrix.shape
    features = np.zeros((n_trees, 2**depth - 1), np.intp)
    thresholds = np.full((n_trees, 2**depth - 1), np.inf)
    leaves = np.zeros((n_trees, 2**depth))
    intercept = float(np.log((labels.sum() + 0.5) / (n_rows - labels.sum() + 0.5)))
    edges = np.array([_compute_bin_edges(column, n_bins) for column in matrix.T])
    bins = np.array([np.searchsorted(*pair) for pair in zip(edges, matrix.T)])
    logits = np.full(n_rows, intercept)
    rng = np.random.default_rng(0)

    for tree in range(n_trees):
        probabilities = sigmoid(logits)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        sampled_features = rng.permutation(n_features)[
            : max(2, int(_FEATURE_FRACTION * n_features))
        ]
        sampled_bins, nodes = bins[sampled_features], np.zeros(n_rows, np.intp)
        for n_nodes in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                sampled_bins, nodes, gradients, hessians, n_nodes, n_bins
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            features[tree, level], thresholds[tree, level] = (
                sampled_features[feature],
                edges[sampled_features[feature], split_bin],
            )
            nodes = 2 * nodes + (
                sampled_bins[feature[nodes], np.arange(n_rows)] > split_bin[nodes]
            )
        gradient_sums, hessian_sums = (
            np.bincount(nodes, values, 2**depth) for values in (gradients, hessians)
        )
        leaves[tree] = -learning_rate * gradient_sums / (hessian_sums + _L2_PENALTY)
        logits += leaves[tree, nodes]
    return GradientBoostedTrees(features, thresholds, leaves, intercept)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of approximately equal-frequency bins, each midway between two observed values."""
    distinct, counts = np.unique_counts(values)
    edges = np.full(n_bins, np.inf)
    lower_indices = np.unique(
        np.searchsorted(np.cumsum(counts), len(values) * np.arange(1, n_bins) / n_bins)
    )
    lower_indices = (
        np.minimum(lower_indices, len(distinct) - 2)
        if len(distinct) > 1
        else lower_indices[:0]
    )
    edges[: len(lower_indices)] = (
        distinct[lower_indices] + distinct[lower_indices + 1]
    ) / 2
    return edges


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    n_nodes: int,
    n_bins: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level.

    All rows go left if no split has positive gain.
    """
    histogram_indices = nodes * n_bins + bins

    def compute_child_sums(values: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        histograms = np.array(
            [
                np.bincount(indices, values, n_nodes * n_bins)
                for indices in histogram_indices
            ]
        )
        left = histograms.reshape(-1, n_nodes, n_bins).swapaxes(0, 1).cumsum(axis=2)
        return left, left[..., -1:] - left

    def score_leaf(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + _L2_PENALTY)

    gradient_sums = compute_child_sums(gradients)
    hessian_sums = compute_child_sums(hessians)
    gains = sum(map(score_leaf, gradient_sums, hessian_sums)) - score_leaf(
        sum(gradient_sums), sum(hessian_sums)
    )
    gains = np.where(
        np.minimum(*compute_child_sums(None)) >= _MIN_LEAF_ROWS, gains, 0
    ).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), n_bins)
    return feature, np.where(gains.max(axis=1) > 1e-9, split_bin, n_bins - 1)
