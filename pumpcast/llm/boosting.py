"""Histogram-based gradient boosting for binary classification, with trees stored as flat arrays."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters.

    Each tree uses a seeded sample of ``feature_share`` of the features, so the ensemble does not rely on just a few.
    ``min_child_weight`` is the minimum sum of Hessians in a leaf; each row contributes at most 0.25.
    """

    n_trees: int = 60
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_child_weight: float = 0.1
    min_gain: float = 0.2
    feature_share: float = 0.4
    seed: int = 42


@dataclass(frozen=True)
class GradientBoostedTrees:
    """Concatenated complete binary trees, each in breadth-first order: node ``i`` has children ``2i+1`` and ``2i+2``.

    A row goes right if its ``feature`` exceeds the ``threshold``, which is infinite at nodes that do not split.
    ``value`` holds the log-odds that the leaves add to ``base``.
    """

    base: float
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities with a level-by-level traversal, vectorised over rows and trees."""
        roots = np.arange(0, len(self.value), 2 ** (self.depth + 1) - 1)
        nodes = np.tile(roots, (len(x), 1))
        for _ in range(self.depth):
            nodes += (
                nodes
                - roots
                + 1
                + (
                    np.take_along_axis(x, self.feature[nodes], axis=1)
                    > self.threshold[nodes]
                )
            )
        return _sigmoid(self.base + self.value[nodes].sum(axis=1))


def fit_forest(
    x: np.ndarray, y: np.ndarray, settings: BoostingSettings = BoostingSettings()
) -> GradientBoostedTrees:
    """Fit the trees by minimising logistic loss with Newton steps. With no training rows, the model predicts 0.5."""
    shape = (settings.n_trees if len(y) else 0, 2 ** (settings.depth + 1) - 1)
    feature = np.zeros(shape, np.intp)
    threshold = np.full(shape, np.inf)
    value = np.zeros(shape)
    base_margin = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    edges = np.array([_compute_bin_edges(column, settings.n_bins) for column in x.T])
    bins = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, x.T)
        ]
    )
    margin = np.full(len(y), base_margin)
    row_indices = np.arange(len(y))
    rng = np.random.default_rng(settings.seed)
    n_sampled = math.ceil(settings.feature_share * len(bins))

    for tree in range(shape[0]):
        sampled_features = rng.permutation(len(bins))[:n_sampled]
        p = _sigmoid(margin)
        gradient, hessian, node = p - y, p * (1 - p), np.zeros(len(y), np.intp)
        for n_nodes in 2 ** np.arange(settings.depth):
            split_feature, split_bin, should_split = _find_best_splits(
                bins[sampled_features], node, n_nodes, gradient, hessian, settings
            )
            split_feature = sampled_features[split_feature]
            split_threshold = np.where(
                should_split, edges[split_feature, split_bin], np.inf
            )
            (
                feature[tree, n_nodes - 1 : 2 * n_nodes - 1],
                threshold[tree, n_nodes - 1 : 2 * n_nodes - 1],
            ) = (split_feature, split_threshold)
            node = 2 * node + (
                x[row_indices, split_feature[node]] > split_threshold[node]
            )
        g, h = (
            np.bincount(node, weights, 2**settings.depth)
            for weights in (gradient, hessian)
        )
        value[tree, -len(g) :] = leaf_values = (
            -settings.learning_rate * g / (h + settings.l2)
        )
        margin += leaf_values[node]
    return GradientBoostedTrees(
        base_margin, settings.depth, feature.ravel(), threshold.ravel(), value.ravel()
    )


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges at midpoints between adjacent distinct values, padded with infinity.

    If there are more distinct values than bins, half the edges are placed at quantiles. The rest are evenly spaced,
    which separates outliers from the other values.
    """
    unique_values = np.unique(values)
    edges = np.append((unique_values[:-1] + unique_values[1:]) / 2, np.inf)
    if len(edges) > n_bins:
        fractions = np.linspace(0, 1, n_bins // 2, endpoint=False)
        candidates = np.concatenate(
            [
                np.quantile(values, fractions),
                unique_values[0] + fractions * np.ptp(unique_values),
            ]
        )
        edges = np.unique(
            edges[np.searchsorted(unique_values, candidates, side="right") - 1]
        )
    return np.pad(edges, (0, n_bins - len(edges)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node in a level, return the best feature, last left-side bin, and whether gain exceeds ``min_gain``."""
    hist_indices = bins + node * settings.n_bins
    hist_size = n_nodes * settings.n_bins
    left_g, left_h = (
        np.stack(
            [
                np.bincount(indices, weights, hist_size).reshape(n_nodes, -1)
                for indices in hist_indices
            ],
            1,
        ).cumsum(2)
        for weights in (gradient, hessian)
    )
    g, h = left_g[:, :, -1:], left_h[:, :, -1:]
    l2 = settings.l2
    gain = (
        left_g**2 / (left_h + l2)
        + (g - left_g) ** 2 / (h - left_h + l2)
        - g**2 / (h + l2)
    )
    gain = np.where(
        np.minimum(left_h, h - left_h) >= settings.min_child_weight, gain, 0
    ).reshape(n_nodes, -1)
    return (
        *np.divmod(gain.argmax(axis=1), settings.n_bins),
        gain.max(axis=1) > settings.min_gain,
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
