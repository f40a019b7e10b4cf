"""Distributed random forest training for large tables, with one Spark job per tree level.

Spark deduplicates the rows with a count and partitions them into blocks of bin indices. At each level, tasks compute
histograms of their blocks, a shuffle aggregates them by tree, and `split_open_nodes` selects the splits. The size of
the aggregates depends only on the settings.

Integer labels sum exactly, which allows histogram subtraction: only the smaller child of each split is aggregated,
and its sibling's histograms are derived by subtracting it from the parent's.
"""

import functools
import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.models.forest import Forest, ForestSettings
from airshed.models.growing import candidate_features, split_open_nodes, init_forest
from airshed.sources.workspace import checkpoint_df, materialize

# Small enough for the working arrays to fit in the CPU cache.
_ROWS_PER_BLOCK = 32_768

# As in MLlib, bin edges are the quantiles of a sample. All rows are then binned and used for training.
_ROWS_FOR_EDGES = 50_000

# Bootstrap weights for rows with up to this many copies come from a lookup table of Poisson quantiles.
_TABULATED_COPIES = 16
_QUANTILES = 1 << 16

# Doubles represent integers exactly up to 2**53. This limit leaves headroom for large bootstrap weights.
_MOST_EXACT_SUM = 2**48

# The equivalent limit for per-block sums packed into each half of a 64-bit integer.
_MOST_HALF_SUM = 2**24

# Two features are aggregated in a single pass if their joint histogram has at most this many cells.
_MOST_JOINT_CELLS = 4096

# Each task emits full histograms, so coalesce up to this many partitions per task when summation order is irrelevant.
_PARTITIONS_PER_TASK = 4

# The rows selected for one tree, their bootstrap weights, and their cell indices in each histogram.
_WeightedBatch = tuple[np.ndarray | slice, np.ndarray, Iterable[np.ndarray]]


def counted_rows(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Deduplicate and materialize rows as a `copies` count, a hash `key` of the values, the label and the features."""
    values = df.select(
        *(
            F.col(name).cast("double").alias(f"value_{i}")
            for i, name in enumerate((label, *features))
        )
    )
    counts_df = values.groupBy(*values.columns).agg(F.count("*").alias("copies"))
    return materialize(
        counts_df.select(
            "copies", F.xxhash64(*values.columns).alias("key"), *values.columns
        )
    )


class BinnedTable:
    """The output of `counted_rows` with features replaced by bin indices, ordered deterministically by row values."""

    def __init__(
        self, counts_df: DataFrame, features: Sequence[str], bins: int, tasks: int
    ):
        self._features = tuple(features)
        self._tasks = tasks
        self._edges = edges = _bin_edges(counts_df, bins)
        is_exact_sql = f"bool_and(value_0 = rint(value_0)) AND sum(copies * abs(value_0)) < {_MOST_EXACT_SUM}"
        self._is_exact = counts_df.selectExpr(is_exact_sql).first()[0]

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                table = pa.Table.from_batches(batches).combine_chunks()
                batches.clear()
                order = pc.sort_indices(
                    table, [(name, "ascending") for name in table.column_names[1:]]
                )
                block_size = math.ceil(
                    table.num_rows / math.ceil(table.num_rows / _ROWS_PER_BLOCK)
                )
                for start in range(0, table.num_rows, block_size):
                    yield _BinnedBlock.pack(
                        table.take(order.slice(start, block_size)), edges
                    )

        partitioned_df = counts_df.repartition(tasks, "key")
        self._blocks = checkpoint_df(
            partitioned_df.mapInArrow(
                pack_partition, "key bigint, copies binary, labels binary, bins binary"
            )
        )
        if self._is_exact:
            cores = counts_df.sparkSession.sparkContext.defaultParallelism
            self._blocks = self._blocks.coalesce(
                cores * math.ceil(tasks / cores / _PARTITIONS_PER_TASK)
            )

    def fit(self, settings: ForestSettings) -> tuple[Forest, np.ndarray]:
        """Return a fitted forest and four rows of node statistics: weight, label sum, squared label sum, row count."""
        settings = replace(settings, seed=settings.seed % 2**64)
        bin_indices = np.indices(self._edges.shape)[1]
        forest = init_forest(self._features, settings)
        full_histograms = None
        for _ in range(settings.depth):
            if self._is_exact:
                full_histograms = self._by_subtraction(
                    forest, settings, full_histograms
                )
                histograms = np.take_along_axis(
                    full_histograms,
                    candidate_features(forest, settings)[None, ..., None],
                    axis=3,
                )
            else:
                histograms = self._add_up(_BinnedBlock.histograms, forest, settings, 2)
            forest = split_open_nodes(forest, histograms, bin_indices, settings)
        level_totals = [self._add_up(_BinnedBlock.leaf_totals, forest, settings, 4)]
        for _ in range(settings.depth):
            level_totals.insert(
                0, level_totals[0][..., ::2] + level_totals[0][..., 1::2]
            )
        thresholds = self._edges[forest.tested, forest.thresholds.astype(int)]
        return replace(forest, thresholds=thresholds), np.concatenate(
            level_totals, axis=-1
        ).reshape(4, -1)

    def _by_subtraction(
        self, forest: Forest, settings: ForestSettings, parent_hist: np.ndarray | None
    ) -> np.ndarray:
        """Compute weights and label sums by tree, open node, feature and bin, subtracting from `parent_hist`."""

        def aggregate_side(goes_right: np.ndarray | None) -> np.ndarray:
            sums = self._add_up(
                functools.partial(_BinnedBlock.side_histograms, goes_right=goes_right),
                forest,
                settings,
                2,
            )
            return sums.reshape(
                2, settings.trees, len(self._features), -1, settings.bins
            ).swapaxes(2, 3)

        if parent_hist is None:
            return aggregate_side(None)
        trees, positions = np.indices(parent_hist.shape[1:3])
        parents = forest.roots[trees] + parent_hist.shape[2] - 1 + positions
        is_split = forest.children[2 * parents] != parents
        weights = parent_hist[0, trees, positions, forest.tested[parents]]
        right_weight = weights.sum(
            axis=-1, where=np.arange(settings.bins) > forest.thresholds[parents, None]
        )
        goes_right = ~is_split | (2 * right_weight < weights.sum(axis=-1))
        smaller_hist = aggregate_side(goes_right)
        child_hist = np.empty(
            (2, settings.trees, 2**forest.depth, *parent_hist.shape[3:])
        )
        child_hist[:, trees, 2 * positions + goes_right] = smaller_hist
        child_hist[:, trees, 2 * positions + ~goes_right] = (
            parent_hist * is_split[..., None, None] - smaller_hist
        )
        return child_hist

    def _add_up(
        self,
        stats_fn: Callable,
        forest: Forest,
        settings: ForestSettings,
        num_stats: int,
    ) -> np.ndarray:
        """Sum the per-tree output of `stats_fn` over all blocks, indexed by statistic, tree and cell."""

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = defaultdict(int)
            for block in _rows(batches):
                for tree, stats in enumerate(
                    stats_fn(_BinnedBlock(block, settings), forest)
                ):
                    sums[tree] += stats
            if sums:
                packed = [total.tobytes() for total in sums.values()]
                yield pa.record_batch(
                    {
                        "tree": list(sums),
                        "key": [block["key"]] * len(sums),
                        "sums": packed,
                    }
                )

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tree, partials in itertools.groupby(
                _rows(batches), lambda row: row["tree"]
            ):
                total = sum(np.frombuffer(partial["sums"]) for partial in partials)
                yield pa.record_batch({"tree": [tree], "sums": [total.tobytes()]})

        totals_df = (
            self._blocks.mapInArrow(
                aggregate_partition, "tree bigint, key bigint, sums binary"
            )
            .repartition(math.isqrt(self._tasks), "tree")
            .sortWithinPartitions("tree", "key")
            .mapInArrow(merge_partials, "tree bigint, sums binary")
        )
        return np.stack(
            [
                np.frombuffer(row.sums).reshape(num_stats, -1)
                for row in sorted(totals_df.collect())
            ],
            axis=1,
        )


class _BinnedBlock:
    """A block of thousands of distinct rows, stored as one array of bin indices per feature."""

    def __init__(self, packed: dict, settings: ForestSettings):
        self._key = packed["key"] % 2**64
        self._settings = settings
        self._copies = np.frombuffer(packed["copies"], np.int64)
        self._labels = np.frombuffer(packed["labels"])
        self._bins = np.frombuffer(
            packed["bins"], np.min_scalar_type(settings.bins - 1)
        ).reshape(-1, len(self._labels))
        self._first_quantile = (
            np.minimum(self._copies, _TABULATED_COPIES) - 1
        ) * _QUANTILES
        self._frequent = np.flatnonzero(self._copies > _TABULATED_COPIES)
        self._is_above = np.stack(
            [
                np.packbits(self._bins > bin_idx, axis=1)
                for bin_idx in range(settings.bins)
            ],
            axis=1,
        )

    @staticmethod
    def pack(table: pa.Table, edges: np.ndarray) -> pa.RecordBatch:
        copies, keys, *values = table.columns
        labels, *columns = matrix = np.array([column.to_numpy() for column in values])
        if not np.isfinite(matrix).all():
            raise ValueError("a label or feature is null, NaN or infinite")
        bins = np.array(
            list(map(np.searchsorted, edges, columns)),
            np.min_scalar_type(edges.shape[1]),
        )
        arrays = {"copies": copies.to_numpy(), "labels": labels, "bins": bins}
        return pa.record_batch(
            {"key": [keys[0].as_py()]}
            | {name: [array.tobytes()] for name, array in arrays.items()}
        )

    def histograms(self, forest: Forest) -> Iterator[np.ndarray]:
        """Yield each tree's weights and label sums by open node, candidate feature and bin."""
        # Pack the weight and label into one complex number to sum both in a single pass.
        pairs = 1 + 1j * self._labels
        bins = self._settings.bins
        for root, candidates, weights in zip(
            forest.roots, candidate_features(forest, self._settings), self._draws()
        ):
            num_nodes, num_candidates = candidates.shape
            rows = np.flatnonzero(weights > 0)
            positions = _pick(self._places(self._turns(forest, root)), rows).astype(
                np.intp
            )
            weighted_pairs = _pick(pairs, rows)
            cell_offsets = positions * bins
            weighted_pairs *= _pick(weights, rows)
            sums = np.zeros((num_candidates, num_nodes, bins), complex)
            for total, feature_offsets in zip(sums, candidates.T * len(pairs)):
                cells = _pick(feature_offsets, positions)
                cells += rows
                cells[:] = _pick(self._bins, cells)
                cells += cell_offsets
                np.add.at(total.ravel(), cells, weighted_pairs)
            if forest.depth:
                parents = root + (np.arange(num_nodes) + num_nodes - 2) // 2
                sums[:, forest.children[2 * parents] == parents] = 0
            yield np.stack([sums.real, sums.imag]).swapaxes(1, 2)

    def side_histograms(
        self, forest: Forest, goes_right: np.ndarray | None
    ) -> Iterator[np.ndarray]:
        """Yield each tree's weights and label sums by feature, last-level split and bin.

        Only rows on the side of each split selected by `goes_right` are included. At depth 0, all rows are included.
        """
        pairs = self._whole_pairs()
        bins = self._settings.bins
        num_splits = max(2**forest.depth // 2, 1)
        is_joint = num_splits * bins**2 <= _MOST_JOINT_CELLS
        columns = self._bins
        width = bins
        if is_joint:
            columns = (
                columns[::2].astype(np.uint16) * bins
                + np.roll(columns, -1, axis=0)[::2]
            )
            width = bins**2
        batches = (
            self._of_sides(forest, goes_right, columns, width)
            if forest.depth
            else self._of_roots(columns)
        )
        for rows, weights, cells in batches:
            sums = np.zeros((len(columns), num_splits * width), pairs.dtype)
            weighted_pairs = weights.astype(pairs.dtype)
            weighted_pairs *= pairs[rows]
            for total, column_cells in zip(sums, cells):
                np.add.at(total, column_cells, weighted_pairs)
            sums = _unpack_pairs(sums)
            if is_joint:
                joint = sums.reshape(2, -1, num_splits, bins, bins)
                ones = np.ones(bins)
                sums = np.stack([joint @ ones, ones @ joint], axis=2).reshape(
                    2, -1, num_splits * bins
                )
            yield sums[:, : len(self._bins)]

    def leaf_totals(self, forest: Forest) -> Iterator[np.ndarray]:
        """Yield each tree's weight, label sum, squared label sum and row count by last-level node position."""
        copies = self._copies.astype(float)
        for root, weights in zip(forest.roots, self._draws()):
            positions = self._places(self._turns(forest, root)).astype(np.intp)
            weights = weights.astype(float)
            weighted_labels = weights * self._labels
            sums = np.zeros((4, 2**forest.depth))
            for total, stat in zip(
                sums, (weights, weighted_labels, weighted_labels * self._labels, copies)
            ):
                np.add.at(total, positions, stat)
            yield sums

    def _whole_pairs(self) -> np.ndarray:
        """Pack each row's unit weight and integer label into one number to sum in one pass. See `_unpack_pairs`."""
        if (self._copies * (1 + abs(self._labels))).sum() < _MOST_HALF_SUM:
            return 1 + (self._labels.astype(np.int64) << 32)
        return 1 + 1j * self._labels

    def _of_roots(self, columns: np.ndarray) -> Iterator[_WeightedBatch]:
        """Return a batch of all rows for each tree. At the root, cell indices are the same in every tree."""
        cells = columns.astype(np.intp)
        return ((slice(None), weights, cells) for weights in self._draws())

    def _of_sides(
        self, forest: Forest, goes_right: np.ndarray, columns: np.ndarray, width: int
    ) -> Iterator[_WeightedBatch]:
        """Yield each tree's sampled rows on the selected split sides, looking up weights only for those rows."""
        # NumPy copies rows of 16 bytes faster than shorter ones.
        row_major = np.pad(
            columns, ((0, -len(columns) % (16 // columns.itemsize)), (0, 0))
        ).T.copy()
        min_quantiles = (
            (_poisson_quantiles() > 0)
            .argmax(axis=1)
            .astype(np.uint16)[self._first_quantile // _QUANTILES]
        )
        for tree, (root, (quantiles, frequent_weights)) in enumerate(
            zip(forest.roots, self._chances())
        ):
            *level_masks, (node_masks, right_masks) = self._turns(forest, root)
            side_mask = np.bitwise_or.reduce(right_masks) ^ np.bitwise_or.reduce(
                node_masks[~goes_right[tree]]
            )
            is_selected = np.unpackbits(side_mask, count=len(quantiles)).view(bool)
            is_selected &= quantiles >= min_quantiles
            rows = np.flatnonzero(is_selected)
            frequent_mask = is_selected[self._frequent]
            weights = _lookup_poisson_draws(
                self._first_quantile[rows], _pick(quantiles, rows)
            ).astype(np.int64)
            weights[rows.searchsorted(self._frequent[frequent_mask])] = (
                frequent_weights[frequent_mask]
            )
            cell_offsets = (
                _pick(self._places(level_masks), rows).astype(np.intp) * width
            )
            yield rows, weights, map(
                functools.partial(_upcast_and_add, cell_offsets),
                row_major.take(rows, axis=0).T,
            )

    def _chances(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per tree, a random quantile for each row and Poisson weights for rows outside the lookup table."""
        rng = np.random.default_rng([self._settings.seed, 2, self._key])
        num_rows = len(self._copies)
        for _ in range(self._settings.trees):
            quantiles = rng.bit_generator.random_raw(num_rows // 4 + 1).view(np.uint16)[
                :num_rows
            ]
            yield quantiles, rng.poisson(self._copies[self._frequent])

    def _draws(self) -> Iterator[np.ndarray]:
        """Yield each tree's bootstrap weights. Independent Poisson(1) draws for n copies sum to one Poisson(n) draw."""
        for quantiles, frequent_weights in self._chances():
            weights = _lookup_poisson_draws(self._first_quantile, quantiles)
            weights = weights.astype(
                np.min_scalar_type(frequent_weights.max(initial=0)), copy=False
            )
            weights[self._frequent] = frequent_weights
            yield weights

    def _turns(
        self, forest: Forest, root: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per tree level, bitmasks of each node's rows and of those routed right. Rows in a leaf go left."""
        nodes = np.arange(root, root + 2**forest.depth - 1)
        last_left_bin = np.where(
            forest.children[2 * nodes] == nodes,
            -1,
            forest.thresholds[nodes].astype(int),
        )
        is_above = self._is_above[forest.tested[nodes], last_left_bin]
        node_masks = np.full_like(self._is_above[0, :1], 0xFF)
        for level in range(forest.depth):
            right_masks = is_above[2**level - 1 : 2 ** (level + 1) - 1]
            right_masks &= node_masks
            yield node_masks, right_masks
            if level + 1 < forest.depth:
                parent_masks = node_masks
                node_masks = right_masks.repeat(2, axis=0)
                node_masks[::2] ^= parent_masks

    def _places(
        self, level_masks: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Return each row's node position within the level reached by applying `level_masks`."""
        positions = np.zeros(
            len(self._labels), np.min_scalar_type(2**self._settings.depth - 1)
        )
        for _, right_masks in level_masks:
            positions += positions
            positions += np.unpackbits(
                np.bitwise_or.reduce(right_masks), count=len(positions)
            )
        return positions


def _bin_edges(counts_df: DataFrame, bins: int) -> np.ndarray:
    """Compute `bins - 1` edges per feature, placed between its values to give approximately equal-frequency bins."""
    sample_rate = _ROWS_FOR_EDGES / counts_df.agg(F.sum("copies")).first()[0]
    sample = (
        counts_df.filter(
            F.pmod("key", F.lit(2**52)) / 2**52 < F.col("copies") * sample_rate
        )
        .toArrow()
        .sort_by("key")
    )
    weights = np.maximum(sample["copies"].to_numpy(), 1 / sample_rate)
    edge_indices = np.arange(bins - 1)
    edges = []
    for column in sample.columns[3:]:
        values, inverse = np.unique(column.to_numpy(), return_inverse=True)
        cum_weights = np.bincount(inverse, weights).cumsum()
        quantiles = np.searchsorted(
            cum_weights, (edge_indices + 1) * cum_weights[-1] / bins
        )
        # Shift quantiles that fall on the same frequent value to adjacent values to avoid duplicate edges.
        positions = (
            np.maximum.accumulate(quantiles - edge_indices).clip(
                0, max(len(values) - bins, 0)
            )
            + edge_indices
        )
        edges.append(
            values.take(positions, mode="clip") / 2
            + values.take(positions + 1, mode="clip") / 2
        )
    return np.array(edges)


@functools.cache
def _poisson_quantiles() -> np.ndarray:
    probabilities = (np.arange(_QUANTILES) + 0.5) / _QUANTILES
    cdfs = (
        np.cumsum(
            [
                math.exp(-mean) * mean**k / math.factorial(k)
                for k in range(5 * _TABULATED_COPIES)
            ]
        )
        for mean in range(1, _TABULATED_COPIES + 1)
    )
    return np.array([np.searchsorted(cdf, probabilities) for cdf in cdfs], np.uint8)


def _lookup_poisson_draws(
    table_offsets: np.ndarray, quantiles: np.ndarray
) -> np.ndarray:
    return _pick(_poisson_quantiles(), _upcast_and_add(table_offsets, quantiles))


def _upcast_and_add(wide: np.ndarray, narrow: np.ndarray) -> np.ndarray:
    """Return `wide + narrow`. Casting first is faster in NumPy than adding mixed dtypes."""
    sums = narrow.astype(wide.dtype)
    sums += wide
    return sums


def _unpack_pairs(pairs: np.ndarray) -> np.ndarray:
    """Unpack pairs into doubles: real and imaginary parts of complex numbers, or low and high 32 bits of integers."""
    parts = (
        (pairs.real, pairs.imag)
        if np.iscomplexobj(pairs)
        else (pairs & 0xFFFFFFFF, pairs >> 32)
    )
    return np.array(parts, float)


def _pick(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Gather `values` at flat `positions` without a bounds check. The positions must be valid."""
    return values.take(positions, mode="wrap")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
