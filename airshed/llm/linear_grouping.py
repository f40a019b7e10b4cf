"""Bin packing from a histogram of lengths, using linear grouping (Fernandez de la Vega and Lueker, 1981).

All steps operate on counts of identical items and identical bins, so the problem size depends on the bin capacity
rather than on the number of items.
"""

import bisect
from collections import Counter
from operator import itemgetter
from typing import NamedTuple

import numpy as np

_EPSILON = 1e-9
# The simplex method stops within this relative gap of the optimum. Any remaining items are packed by best fit.
_OPTIMALITY_GAP = 1e-6
_PIVOTS_PER_SIZE = 30


class Bins(NamedTuple):
    """A group of `count` identical bins, with `contents` given as (item length, items per bin) pairs."""

    count: int
    contents: tuple[tuple[int, int], ...]


def plan_bins(
    histogram: dict[int, int], capacity: int, large_fraction: float, groups: int
) -> list[Bins]:
    """Build a packing plan for all items in `histogram`, which maps length to item count.

    Items longer than `large_fraction` of the capacity are sorted into `groups` of equal cardinality and rounded up to
    their group's maximum length. The few resulting sizes are packed by a linear program over bin configurations. The
    actual items then replace the rounded ones, and the remaining items are packed by best-fit decreasing.
    """
    large_items = {
        length: count
        for length, count in histogram.items()
        if large_fraction * capacity < length < capacity
    }
    sizes, demand = (
        np.array(list(round_up_sizes(large_items, groups).items()), np.int64)
        .reshape(-1, 2)
        .T
    )
    configurations_by_fill = sorted(
        solve_configuration_lp(sizes, demand, capacity),
        key=lambda pair: -pair[0] @ sizes,
    )
    bins = []
    unassigned = [[length, count] for length, count in sorted(large_items.items())]
    for configuration, count in configurations_by_fill:
        bins += _fill_slots(
            np.repeat(sizes, configuration).tolist(), count, unassigned, capacity
        )
    other_items = {
        length: count
        for length, count in histogram.items()
        if length not in large_items
    }
    return _pack_best_fit(bins, Counter(other_items | dict(unassigned)), capacity)


def round_up_sizes(histogram: dict[int, int], groups: int) -> dict[int, int]:
    """Round lengths up to their group's maximum and return the item count per size, in descending size order."""
    total = sum(histogram.values())
    group_size = -(-total // groups)
    rounded = {}
    n_seen = 0
    n_grouped = 0
    for length, count in sorted(histogram.items(), reverse=True):
        n_seen += count
        if n_seen > n_grouped:
            group_end = min(-(-n_seen // group_size) * group_size, total)
            rounded[length], n_grouped = group_end - n_grouped, group_end
    return rounded


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Solve the LP relaxation and return (configuration, bin count) pairs, with counts rounded down.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961).
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    bin_counts = inverse @ demand
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _OPTIMALITY_GAP:
            break
        direction = inverse @ entering
        leaving = np.argmin(
            np.where(
                direction > _EPSILON,
                bin_counts / np.maximum(direction, _EPSILON),
                np.inf,
            )
        )
        pivot_row = inverse[leaving] / direction[leaving]
        step = bin_counts[leaving] / direction[leaving]
        inverse, bin_counts = inverse - np.outer(direction, pivot_row), np.maximum(
            bin_counts - direction * step, 0
        )
        basis[leaving], inverse[leaving], bin_counts[leaving] = (
            entering,
            pivot_row,
            step,
        )
    return [
        (configuration, int(count + _EPSILON))
        for configuration, count in zip(basis, bin_counts)
    ]


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the item counts that maximize one bin's total price (unbounded knapsack). `sizes` must be descending."""
    best_smaller_price = np.append(np.maximum.accumulate(prices[::-1])[::-1][1:], 0)
    undominated = np.flatnonzero(prices > np.maximum(best_smaller_price, 0) + _EPSILON)
    best_value = np.zeros(capacity + 1)
    last_item = np.zeros(capacity + 1, int)
    min_size = sizes[undominated[-1]]
    for start in range(min_size, capacity + 1, min_size):
        free_space = np.arange(start, min(start + min_size, capacity + 1))
        residual = free_space[:, None] - sizes[undominated]
        candidates = np.where(
            residual >= 0, best_value[residual] + prices[undominated], -np.inf
        )
        best_value[free_space], last_item[free_space] = (
            candidates.max(axis=1),
            undominated[candidates.argmax(axis=1)],
        )
    configuration = np.zeros(len(sizes), int)
    free_space = capacity
    while free_space >= min_size:
        configuration[last_item[free_space]] += 1
        free_space -= sizes[last_item[free_space]]
    return configuration


def _fill_slots(
    slot_sizes: list[int], count: int, unassigned: list[list[int]], capacity: int
) -> list[Bins]:
    """Fill the slots of `count` bins, consuming items from `unassigned`, an ascending list of [length, count] pairs.

    Each slot takes the longest item that fits, and the last slot also gets any space the others left unused. Taking
    a longer item than planned is safe, since the planned item fits wherever the longer one would have gone.
    """
    bins = [Bins(count, ())]
    for slot_number, size in enumerate(slot_sizes, 1):
        updated_bins = []
        for needed, contents in bins:
            free_space = (
                size
                if slot_number < len(slot_sizes)
                else capacity - sum(length for length, _ in contents)
            )
            while needed and (
                index := bisect.bisect(unassigned, free_space, key=itemgetter(0))
            ):
                length, available = unassigned[index - 1]
                assigned = min(needed, available)
                unassigned[index - 1 : index] = (
                    [[length, available - assigned]] if available > assigned else []
                )
                updated_bins.append(Bins(assigned, (*contents, (length, 1))))
                needed -= assigned
            updated_bins.append(Bins(needed, contents))
        bins = [group for group in updated_bins if group.count]
    return [group for group in bins if group.contents]


def _pack_best_fit(bins: list[Bins], histogram: Counter, capacity: int) -> list[Bins]:
    """Pack by best-fit decreasing. Equal items are added in bulk, since a bin stays the best fit until no more fit."""
    bins_by_free_space = [[] for _ in range(capacity + 1)]
    for group in bins:
        bins_by_free_space[
            capacity - sum(length * copies for length, copies in group.contents)
        ].append(group)
    bins_by_free_space[capacity].append(Bins(histogram.total(), ()))
    for length, remaining in sorted(histogram.items(), reverse=True):
        free_space = length
        while remaining:
            free_space = next(
                space
                for space in range(free_space, capacity + 1)
                if bins_by_free_space[space]
            )
            best_fit = bins_by_free_space[free_space].pop()
            copies = min(free_space // length, remaining)
            bins_used = min(best_fit.count, remaining // copies)
            bins_by_free_space[free_space - copies * length].append(
                Bins(bins_used, (*best_fit.contents, (length, copies)))
            )
            if bins_used < best_fit.count:
                bins_by_free_space[free_space].append(
                    Bins(best_fit.count - bins_used, best_fit.contents)
                )
            remaining -= bins_used * copies
    return [group for bucket in bins_by_free_space[:capacity] for group in bucket]
