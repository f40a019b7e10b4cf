"""Gradient-boosted oblivious trees, small enough to be fitted on a sample and applied inside a scan."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Feature values are integer bin indices in [0, NUM_BINS).
NUM_BINS = 64

_LEARNING_RATE = 0.3
_REGULARIZATION = 1.0


class BoostedTrees(NamedTuple):
    """Oblivious tree ensemble. All nodes at a level split on `features[tree, level]` at threshold `cuts[tree, level]`."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @staticmethod
    def fit(
        samples: np.ndarray, labels: np.ndarray, num_trees: int = 60, depth: int = 5
    ) -> BoostedTrees:
        """Minimise the logistic loss with Newton steps. Examples are deduplicated and weighted by their count."""
        examples, weights = np.unique(
            np.column_stack([samples, labels]), axis=0, return_counts=True
        )
        samples = examples[:, :-1].astype(np.int64)
        labels = examples[:, -1]
        model = BoostedTrees(
            *np.zeros((2, num_trees, depth), np.int64), np.zeros((num_trees, 2**depth))
        )
        bin_ids = samples + NUM_BINS * np.arange(samples.shape[1])
        margin = np.zeros(len(samples))
        for tree in range(num_trees):
            predicted = _logistic(margin)
            gradient, hessian = weights * (labels - predicted), weights * predicted * (
                1 - predicted
            )
            leaf_ids = np.zeros(len(samples), np.int64)
            for level in range(depth):
                feature, threshold = _find_best_split(
                    bin_ids, leaf_ids, 2**level, gradient, hessian
                )
                model.features[tree, level], model.cuts[tree, level] = (
                    feature,
                    threshold,
                )
                leaf_ids += (samples[:, feature] > threshold) << level
            grad_sum, hess_sum = (
                np.bincount(leaf_ids, values, 2**depth)
                for values in (gradient, hessian)
            )
            model.leaves[tree] = (
                _LEARNING_RATE * grad_sum / (hess_sum + _REGULARIZATION)
            )
            margin += model.leaves[tree, leaf_ids]
        return model

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted probability of the positive class for each sample."""
        margin = np.zeros(len(samples))
        bit_weights = 1 << np.arange(self.features.shape[1])
        for features, thresholds, leaf_values in zip(*self):
            margin += leaf_values[(samples[:, features] > thresholds) @ bit_weights]
        return _logistic(margin)


def _find_best_split(
    bin_ids: np.ndarray,
    leaf_ids: np.ndarray,
    num_leaves: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[int, int]:
    num_features = bin_ids.shape[1]
    hist_index = (bin_ids + leaf_ids[:, None] * num_features * NUM_BINS).ravel()
    grad_cumsum, hess_cumsum = (
        np.bincount(
            hist_index,
            np.repeat(values, num_features),
            num_leaves * num_features * NUM_BINS,
        )
        .reshape(num_leaves, num_features, NUM_BINS)
        .cumsum(2)
        for values in (gradient, hessian)
    )
    left_gain = grad_cumsum**2 / (hess_cumsum + _REGULARIZATION)
    right_gain = (grad_cumsum[..., -1:] - grad_cumsum) ** 2 / (
        hess_cumsum[..., -1:] - hess_cumsum + _REGULARIZATION
    )
    return divmod(int((left_gain + right_gain).sum(axis=0).argmax()), NUM_BINS)


def _logistic(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
