"""Gradient-boosted trees for binary classification, small enough to train on a sample and serialise with each task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NUM_BINS = 32
L2_REGULARISATION = 1.0
ROW_SAMPLE_FRACTION = 0.3
FEATURE_SAMPLE_FRACTION = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. Node ``i`` has children ``2 i + 1`` and ``2 i + 2``.

    Attributes:
        features, thresholds: The split at each node. An example goes right if its feature exceeds the threshold.
        leaves: Each leaf's contribution to the log odds.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 90,
        depth: int = 5,
        learning_rate: float = 0.3,
        seed: int = 0,
    ) -> BoostedTrees:
        """Train by Newton boosting on the logistic loss. ``examples`` has shape ``(num_features, num_examples)``."""
        rng = np.random.default_rng(seed)
        bin_edges = np.array([_compute_bin_edges(values) for values in examples])
        binned = np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(bin_edges, examples)
            ],
            np.uint8,
        )
        log_odds, trees = np.zeros(len(labels)), []
        for _ in range(num_trees):
            probability = 1 / (1 + np.exp(-log_odds))
            residuals = labels - probability
            # Downsample well-predicted examples, and weight the sampled rows by inverse sampling probability.
            sample_prob = np.clip(
                ROW_SAMPLE_FRACTION * np.abs(residuals) / np.abs(residuals).mean(),
                1e-9,
                1,
            )
            row_subset = np.flatnonzero(rng.random(len(labels)) < sample_prob)
            feature_subset = rng.permutation(len(examples))[
                : max(int(FEATURE_SAMPLE_FRACTION * len(examples)), 1)
            ]
            neg_gradients = (residuals / sample_prob)[row_subset]
            hessians = (probability * (1 - probability) / sample_prob)[row_subset]
            features, bins, leaves = _grow_tree(
                binned[feature_subset][:, row_subset], neg_gradients, hessians, depth
            )
            trees.append(
                (
                    feature_subset[features],
                    bin_edges[feature_subset[features], bins],
                    learning_rate * leaves,
                )
            )
            log_odds += _predict_tree(examples, *trees[-1])
        return cls(*map(np.array, zip(*trees)))

    def log_odds(self, examples: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each column of ``examples``."""
        return sum(
            _predict_tree(examples, *tree)
            for tree in zip(self.features, self.thresholds, self.leaves)
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    edges = np.unique(values)
    if len(edges) >= NUM_BINS:
        edges = np.unique(
            np.quantile(values, np.arange(1, NUM_BINS) / NUM_BINS, method="lower")
        )
    return np.pad(edges, (0, NUM_BINS - len(edges)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray, neg_gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow a tree level by level, using histograms to choose the split with the highest gain at each node."""
    nodes = np.zeros(len(neg_gradients), np.int64)
    features = []
    bins = []
    for width in 2 ** np.arange(depth):
        hist_indices = nodes * NUM_BINS + binned
        cum_grad, cum_hess = (
            np.stack(
                [
                    np.bincount(idx, values, width * NUM_BINS).reshape(width, NUM_BINS)
                    for idx in hist_indices
                ],
                axis=1,
            ).cumsum(2)
            for values in (neg_gradients, hessians)
        )
        right_gains = (cum_grad[..., -1:] - cum_grad) ** 2 / (
            cum_hess[..., -1:] - cum_hess + L2_REGULARISATION
        )
        gains = cum_grad**2 / (cum_hess + L2_REGULARISATION) + right_gains
        split_feature, split_bin = np.divmod(
            gains.reshape(width, -1).argmax(axis=1), NUM_BINS
        )
        nodes = 2 * nodes + (
            binned[split_feature[nodes], np.arange(len(nodes))] > split_bin[nodes]
        )
        features.append(split_feature)
        bins.append(split_bin)
    leaves = np.bincount(nodes, neg_gradients, 2**depth) / (
        np.bincount(nodes, hessians, 2**depth) + L2_REGULARISATION
    )
    return np.concatenate(features), np.concatenate(bins), leaves


def _predict_tree(
    examples: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    num_examples = examples.shape[1]
    nodes = np.zeros(num_examples, np.int64)
    columns = np.arange(num_examples)
    row_offsets = features * num_examples
    for _ in range(len(leaves).bit_length() - 1):
        nodes = (
            2 * nodes
            + 1
            + (
                examples.take(row_offsets.take(nodes) + columns)
                > thresholds.take(nodes)
            )
        )
    return leaves.take(nodes - len(features))
