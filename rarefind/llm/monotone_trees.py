"""Gradient-boosted trees with per-feature monotonic constraints.

All trees are complete and have the same depth, so the model is stored as three arrays in which node
``i`` has children ``2 i + 1`` and ``2 i + 2``. A node without a split sends every row to the left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for ensemble size and regularisation."""

    n_trees: int = 100
    depth: int = 4
    learning_rate: float = 0.15
    n_bins: int = 128
    leaf_penalty: float = 1.0
    min_child_weight: float = 0.25


@dataclass(frozen=True)
class MonotoneTrees:
    """A fitted ensemble: ``features`` and ``thresholds`` store the splits, ``values`` the leaves."""

    base_margin: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all rows level by level."""
        n_trees, n_internal = self.features.shape
        tree_indices = np.arange(n_trees)
        nodes = np.zeros((len(matrix), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            feature_values = np.take_along_axis(
                matrix, self.features[tree_indices, nodes], axis=1
            )
            nodes = (
                2 * nodes + 1 + (feature_values > self.thresholds[tree_indices, nodes])
            )
        return _sigmoid(
            self.base_margin + self.values[tree_indices, nodes - n_internal].sum(axis=1)
        )

    @classmethod
    def fit(
        cls,
        matrix: np.ndarray,
        labels: np.ndarray,
        constraints: np.ndarray,
        params: TreeParams,
    ) -> MonotoneTrees:
        """Fit the ensemble by gradient boosting on the log loss.

        ``constraints`` has one entry per feature: 1 (increasing), -1 (decreasing) or 0
        (unconstrained). With no training rows, the model always predicts 0.5.
        """
        bin_edges = np.stack(
            [_compute_bin_edges(column, params.n_bins) for column in matrix.T]
        )
        bins = np.stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, matrix.T, strict=True)]
        )
        base_margin = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        margins = np.full(len(labels), base_margin)
        trees = []
        for _ in range(params.n_trees):
            predicted = _sigmoid(margins)
            grad_hess = np.stack([predicted - labels, predicted * (1 - predicted)])
            features, split_bins, values, leaf_indices = _grow_tree(
                bins, grad_hess, constraints, params
            )
            margins += values[leaf_indices]
            trees.append((features, bin_edges[features, split_bins], values))
        return cls(base_margin, *map(np.stack, zip(*trees, strict=True)))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges, midway between each quantile and the next value, padded with inf."""
    sorted_values = np.sort(column)
    unique_values = np.append(np.unique(column), np.inf)
    quantiles = np.unique(sorted_values[:: len(sorted_values) // (n_bins - 1) + 1])
    edges = (
        quantiles + unique_values[np.searchsorted(unique_values, quantiles) + 1]
    ) / 2
    return np.pad(edges, (0, n_bins - len(edges)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray, grad_hess: np.ndarray, constraints: np.ndarray, params: TreeParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree and return its split features, split bins, leaf values and each row's leaf index.

    A split bin is the last bin sent to the left child. Every node has lower and upper bounds on its
    value. A split on a constrained feature must order its children according to the constraint, and
    divides the bounded range between them so that deeper splits cannot violate monotonicity.
    """
    rows = np.arange(bins.shape[1])
    nodes = np.zeros(len(rows), np.intp)
    lower_bounds = np.array([-np.inf])
    upper_bounds = np.array([np.inf])
    features, split_bins = [], []
    for level in range(params.depth):
        left_sums = _build_histograms(
            bins, grad_hess, nodes, 2**level, params.n_bins
        ).cumsum(axis=-1)
        gradients, hessians = np.stack(
            [left_sums, left_sums[..., -1:] - left_sums], axis=1
        )
        regularised_hessians = hessians + params.leaf_penalty
        weights = np.clip(
            -gradients / regularised_hessians,
            lower_bounds[:, None, None],
            upper_bounds[:, None, None],
        )
        gains = -(2 * gradients * weights + regularised_hessians * weights**2).sum(
            axis=0
        )
        is_valid = (hessians >= params.min_child_weight).all(axis=0)
        is_valid &= constraints[:, None] * (weights[1] - weights[0]) >= 0
        is_valid[:, 0, -1] = True
        best_split = (
            np.where(is_valid, gains, -np.inf).reshape(2**level, -1).argmax(axis=1)
        )
        feature, split_bin = np.divmod(best_split, params.n_bins)

        child_weights = weights[:, np.arange(2**level), feature, split_bin]
        bound_sign = (
            np.array([[-1], [1]])
            * constraints[feature]
            * (split_bin < params.n_bins - 1)
        )
        lower_bounds = np.where(
            bound_sign > 0, child_weights.mean(axis=0), lower_bounds
        ).T.ravel()
        upper_bounds = np.where(
            bound_sign < 0, child_weights.mean(axis=0), upper_bounds
        ).T.ravel()
        nodes = 2 * nodes + (bins[feature[nodes], rows] > split_bin[nodes])
        features.append(feature)
        split_bins.append(split_bin)
    values = params.learning_rate * child_weights.T.ravel()
    return np.concatenate(features), np.concatenate(split_bins), values, nodes


def _build_histograms(
    bins: np.ndarray,
    grad_hess: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    n_bins: int,
) -> np.ndarray:
    """Sum gradients and hessians by node, feature and bin."""
    flat_indices = nodes * n_bins + bins
    sums = [
        [np.bincount(indices, weights, n_nodes * n_bins) for indices in flat_indices]
        for weights in grad_hess
    ]
    return (
        np.array(sums, float)
        .reshape(2, len(bins), n_nodes, n_bins)
        .transpose(0, 2, 1, 3)
    )
