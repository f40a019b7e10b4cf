"""Level-wise, histogram-based forest training, shared by `station_forests` and `large_forest`.

Histograms are additive across shards, so the same two steps (build histograms, then split nodes) work whether a
station's data fits in one task or is distributed across many.
"""

import math

import numpy as np

from airshed.functions.mixing import combine_hashes, mix_bits
from airshed.models.forest import Forest, ForestSettings

# CDF of the number of times a row appears in a bootstrap sample: a Poisson distribution with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(draws) for draws in range(20)])


def init_forest(features: tuple[str, ...], settings: ForestSettings) -> Forest:
    """Create root-only trees with all nodes preallocated. In each tree, node n will have children 2n + 1 and 2n + 2."""
    tree_size = 2 ** (settings.depth + 1) - 1
    nodes = np.arange(settings.trees * tree_size)
    zeros = np.zeros(len(nodes))
    return Forest(
        features,
        nodes[::tree_size],
        np.zeros_like(nodes),
        zeros,
        nodes.repeat(2),
        zeros,
        depth=0,
    )


def exact_bin_edges(matrix: np.ndarray, settings: ForestSettings) -> np.ndarray:
    """Return candidate split thresholds per feature. Edge e is the sorted value at index `e * (rows - 1) // bins`."""
    return np.sort(matrix, axis=0)[
        np.arange(1, settings.bins) * (len(matrix) - 1) // settings.bins
    ].T


def bootstrap_weights(row_ids: np.ndarray, settings: ForestSettings) -> np.ndarray:
    """Return the bootstrap sample count per row and tree, determined only by the seed, the tree and the row id."""
    tree_seeds = np.random.default_rng([settings.seed, 0]).integers(
        2**64, size=settings.trees, dtype=np.uint64
    )
    hashes = combine_hashes(mix_bits(row_ids.astype(np.uint64))[:, None], tree_seeds)
    return np.searchsorted(_POISSON_CDF, hashes / 2.0**64)


class TrainingShard:
    """Training rows with their bins and bootstrap weights. With integer labels, shard histograms sum exactly."""

    def __init__(
        self,
        row_ids: np.ndarray,
        matrix: np.ndarray,
        labels: np.ndarray,
        edges: np.ndarray,
        settings: ForestSettings,
    ):
        self._matrix = matrix
        self._labels = labels
        self._settings = settings
        self._bins = np.column_stack(
            [
                np.searchsorted(bin_edges, column)
                for bin_edges, column in zip(edges, matrix.T)
            ]
        )
        self._weights = bootstrap_weights(row_ids, settings)

    def histogram(self, forest: Forest) -> np.ndarray:
        """Sum weights and weighted labels by tree, open node, candidate feature and bin, as two flattened rows."""
        candidates = candidate_features(forest, self._settings)
        _, level_width, n_candidates = candidates.shape
        level_offsets = forest.leaves(self._matrix) - forest.roots - (level_width - 1)
        rows, trees = np.nonzero((level_offsets >= 0) & (self._weights > 0))
        level_offsets = level_offsets[rows, trees]
        candidate_offsets = (trees * level_width + level_offsets) * n_candidates
        bins = self._bins[rows[:, None], candidates[trees, level_offsets]]
        flat_idx = (
            (candidate_offsets[:, None] + np.arange(n_candidates)) * self._settings.bins
            + bins
        ).ravel()
        weights = self._weights[rows, trees]
        size = candidates.size * self._settings.bins
        stats = (weights, weights * self._labels[rows])
        return np.stack(
            [np.bincount(flat_idx, stat.repeat(n_candidates), size) for stat in stats]
        )


def histogram_size(forest: Forest, settings: ForestSettings) -> int:
    """Return the length of each row of the next histogram."""
    return candidate_features(forest, settings).size * settings.bins


def split_open_nodes(
    forest: Forest, histogram: np.ndarray, edges: np.ndarray, settings: ForestSettings
) -> Forest:
    """Apply the split that most reduces squared error at each open node. Nodes with no positive gain stay leaves."""
    candidates = candidate_features(forest, settings)
    _, level_width, n_candidates = candidates.shape
    histogram = histogram.reshape(2, -1, n_candidates, settings.bins)
    nonempty_idx = np.flatnonzero(histogram[0, :, 0].any(axis=-1))

    # The last axis enumerates a node's possible splits: one per (candidate feature, bin) pair.
    left_weight, left_sum = (
        histogram[:, nonempty_idx]
        .cumsum(axis=-1)
        .reshape(2, -1, n_candidates * settings.bins)
    )
    weight = left_weight[:, -1:]
    label_sum = left_sum[:, -1:]
    left_mean = left_sum / np.maximum(left_weight, 1)
    right_mean = (label_sum - left_sum) / np.maximum(weight - left_weight, 1)
    gain = left_weight * (weight - left_weight) * (left_mean - right_mean) ** 2

    split_cols = forest.tested.copy()
    thresholds = forest.thresholds.copy()
    children = forest.children.copy()
    values = forest.values.copy()
    node_offsets = nonempty_idx % level_width + level_width - 1
    nodes = forest.roots[nonempty_idx // level_width] + node_offsets
    values[nodes] = (label_sum / weight).ravel()

    splits = np.flatnonzero(gain.max(axis=1) > 0)
    best_idx = gain[splits].argmax(axis=1)
    parents = nodes[splits]
    left_children = (nodes + node_offsets + 1)[splits]
    split_cols[parents] = candidates.reshape(-1, n_candidates)[
        nonempty_idx[splits], best_idx // settings.bins
    ]
    thresholds[parents] = edges[split_cols[parents], best_idx % settings.bins]
    children[2 * parents], children[2 * parents + 1] = left_children, left_children + 1
    values[left_children], values[left_children + 1] = (
        left_mean[splits, best_idx],
        right_mean[splits, best_idx],
    )
    return Forest(
        forest.features,
        forest.roots,
        split_cols,
        thresholds,
        children,
        values,
        forest.depth + 1,
    )


def candidate_features(forest: Forest, settings: ForestSettings) -> np.ndarray:
    """Sample a third of the features for each tree and open node, seeded so that every shard gets the same subset."""
    draws = np.random.default_rng([settings.seed, 1, forest.depth]).random(
        (settings.trees, 2**forest.depth, len(forest.features))
    )
    return draws.argsort(axis=-1)[..., : math.ceil(len(forest.features) / 3)]
