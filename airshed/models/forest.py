"""A regression forest as flat arrays, which tasks apply to whole batches of rows."""

from __future__ import annotations

import functools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# Rows walked through the trees together: few enough for the work arrays to stay in the processor's cache.
_TRAVERSAL_BATCH_SIZE = 128

# Larger batches are sifted as sets of bits, which takes room for every leaf that could exist.
_LEAF_FILTER_BATCH_SIZE = 1024
_LEAF_FILTER_MAX_DEPTH = 8
_LEAF_FILTER_MAX_LEAVES = 1 << 16


class CorruptModelError(ValueError):
    """A model exists but cannot be used. Unlike a missing model, this stops a job."""


@dataclass(frozen=True)
class ForestSettings:
    """The size of a forest to train."""

    trees: int
    depth: int
    seed: int = 42
    bins: int = 32


MAIN_FOREST = ForestSettings(trees=100, depth=7)
SMALL_FOREST = ForestSettings(trees=20, depth=5)


@dataclass(frozen=True, eq=False)
class Forest:
    """The nodes of all trees, numbered through.

    Node n tests `features[tested[n]]`. A value at or below `thresholds[n]` leads to `children[2 * n]`, any
    other to `children[2 * n + 1]`. A leaf is its own child, so every row can take `depth` steps.
    """

    features: tuple[str, ...]
    roots: np.ndarray
    tested: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray
    depth: int

    @classmethod
    def from_nodes(
        cls, nodes: Mapping[str, np.ndarray], features: Sequence[str]
    ) -> Forest:
        """Build a forest from the columns of a node table, checking that its trees are whole."""
        trees = nodes["tree_no"].tolist()
        numbers = nodes["node_no"].tolist()
        index = {key: position for position, key in enumerate(zip(trees, numbers))}
        feature_index = {name: position for position, name in enumerate(features)}
        children, tested = [], []
        try:
            roots = np.array([index[tree, 0] for tree in sorted(set(trees))])
            links = zip(
                trees,
                nodes["feature"],
                nodes["left_no"].tolist(),
                nodes["right_no"].tolist(),
            )
            for position, (tree, feature, left, right) in enumerate(links):
                is_leaf = left == right == -1
                children += (
                    [position, position]
                    if is_leaf
                    else [index[tree, left], index[tree, right]]
                )
                tested.append(-1 if is_leaf else feature_index[feature])
        except KeyError as error:
            raise CorruptModelError(
                f"a tree needs the missing node or feature {error}"
            ) from None
        if (
            not np.isfinite(nodes["threshold"]).all()
            or not np.isfinite(nodes["node_value"]).all()
        ):
            raise CorruptModelError("a node holds a number that is not finite")
        children = np.array(children)
        tested = np.array(tested)
        depth = _validate_and_get_depth(
            roots, children.reshape(-1, 2), is_inner=tested >= 0
        )
        return cls(
            tuple(features),
            roots,
            tested.clip(0),
            nodes["threshold"],
            children,
            nodes["node_value"],
            depth,
        )

    @property
    def base_value(self) -> float:
        """The prediction before any feature is looked at."""
        return float(self.values[self.roots].mean())

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        """The node at which each row of features ends in each tree."""
        nodes = np.tile(self.roots, (len(matrix), 1))
        for _ in range(self.depth):
            nodes = self._step(matrix, nodes)
        return nodes

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """The mean over the trees of the leaf values, for each row of features.

        Most polls repeat a reading, so equal rows are walked only once.
        """
        as_bytes = (
            np.ascontiguousarray(matrix)
            .view(f"V{matrix.itemsize * len(self.features)}")
            .ravel()
        )
        _, firsts, positions = np.unique(
            as_bytes, return_index=True, return_inverse=True
        )
        is_shallow = (
            self.depth <= _LEAF_FILTER_MAX_DEPTH
            and len(self.roots) << self.depth <= _LEAF_FILTER_MAX_LEAVES
        )
        if is_shallow and len(firsts) >= _LEAF_FILTER_BATCH_SIZE:
            leaves = map(
                self._sifted_leaves,
                _iter_batches(matrix[firsts], _LEAF_FILTER_BATCH_SIZE),
            )
        else:
            leaves = map(self.leaves, _iter_batches(matrix[firsts]))
        sums = [_pick(self.values, part).sum(axis=1) for part in leaves]
        return (np.concatenate(sums) / len(self.roots))[positions]

    def contributions(self, matrix: np.ndarray) -> np.ndarray:
        """For each row and feature, how far the tests of that feature move the prediction."""
        credits = []
        for part in _iter_batches(matrix):
            total = np.zeros(part.size)
            nodes = np.tile(self.roots, (len(part), 1))
            for _ in range(self.depth):
                reached = self._step(part, nodes)
                moves = _pick(self.values, reached) - _pick(self.values, nodes)
                total += np.bincount(
                    self._tested_cells(part, nodes).ravel(), moves.ravel(), part.size
                )
                nodes = reached
            credits.append(total.reshape(part.shape))
        return np.concatenate(credits) / len(self.roots)

    @functools.cached_property
    def _sieve(self) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Each feature's distinct thresholds, the numbers of those that each level tests, and each tree's leaves.

        A level lists the left children of all nodes above it, and then the right ones.
        """
        cuts = []
        test = np.zeros(len(self.tested), np.intp)
        for feature in range(len(self.features)):
            distinct, entry = np.unique(
                self.thresholds[self.tested == feature], return_inverse=True
            )
            test[self.tested == feature] = entry + sum(map(len, cuts))
            cuts.append(distinct)
        nodes, tests = self.roots[None], []
        for _ in range(self.depth):
            tests.append(test[nodes])
            nodes = self.children[np.concatenate([2 * nodes, 2 * nodes + 1])]
        return cuts, tests, nodes.T.copy()

    def _sifted_leaves(self, matrix: np.ndarray) -> np.ndarray:
        """What `leaves` gives. Each distinct test is made once for all trees, and a node has one bit for each row."""
        cuts, tests, leaves = self._sieve
        outcomes = np.concatenate(
            [column > each[:, None] for column, each in zip(matrix.T.copy(), cuts)]
        )
        is_above = np.packbits(outcomes, axis=1)
        members = np.empty(
            (2**self.depth, len(self.roots), is_above.shape[1]), np.uint8
        )
        members[0], place = 0xFF, np.zeros((len(self.roots), len(matrix)), np.uint8)
        for tested in tests:
            left = members[: len(tested)]
            right = members[len(tested) : 2 * len(tested)]
            np.bitwise_and(left, is_above.take(tested, axis=0), out=right)
            left ^= right
            place += np.unpackbits(
                np.bitwise_or.reduce(right), axis=1, count=len(matrix)
            ) * len(tested)
        positions = place.T.astype(np.intp, order="C")
        positions += np.arange(0, leaves.size, 2**self.depth)
        return _pick(leaves, positions)

    def _tested_cells(self, matrix: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cells = _pick(self.tested, nodes)
        cells += np.arange(0, matrix.size, len(self.features))[:, None]
        return cells

    def _step(self, matrix: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        branches = nodes + nodes
        branches += _pick(matrix, self._tested_cells(matrix, nodes)) > _pick(
            self.thresholds, nodes
        )
        return _pick(self.children, branches)


def _pick(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """`values` at flat positions that are known to be valid. Clipping them is faster than checking them."""
    return values.take(positions, mode="clip")


def _iter_batches(
    matrix: np.ndarray, rows: int = _TRAVERSAL_BATCH_SIZE
) -> Iterator[np.ndarray]:
    return (matrix[start : start + rows] for start in range(0, len(matrix) or 1, rows))


def _validate_and_get_depth(
    roots: np.ndarray, children: np.ndarray, is_inner: np.ndarray
) -> int:
    """The depth of the deepest tree, provided that each node is reached on exactly one path."""
    entries = np.bincount(
        np.concatenate([roots, children[is_inner].ravel()]), minlength=len(is_inner)
    )
    if (entries != 1).any():
        raise CorruptModelError("a node has no parent or several")
    level, reached, depth = roots, len(roots), 0
    while is_inner[level].any():
        level = children[level[is_inner[level]]].ravel()
        reached, depth = reached + len(level), depth + 1
    if reached != len(is_inner):
        raise CorruptModelError("some nodes form a cycle")
    return depth
