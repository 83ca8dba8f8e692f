"""Bin packing from a histogram of lengths, by linear grouping (de la Vega and Lueker, 1981).

All operations work on counts: identical bins are stored as one entry with a multiplicity. Time and
memory therefore depend on the bin capacity rather than the number of items.
"""

from __future__ import annotations

import itertools
from bisect import bisect_left, insort
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

TOLERANCE = 1e-6
# Stop once the LP solution is provably within this many bins of the optimum.
OPTIMALITY_GAP_BINS = 0.5
PIVOTS_PER_REINVERSION = 64


class BinGroup(NamedTuple):
    """``count`` identical bins with free space ``room`` and ordered (length, quantity) contents."""

    count: int
    room: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(self, count: int, length: int, quantity: int = 1) -> BinGroup:
        return BinGroup(
            count, self.room - length * quantity, (*self.contents, (length, quantity))
        )


def pack_histogram(
    histogram: dict[int, int], capacity: int, large_fraction: float, num_groups: int
) -> list[BinGroup]:
    """Pack ``histogram[length]`` items of each length into bins.

    Items larger than ``large_fraction`` of the capacity are split into ``num_groups`` equal-count
    groups and rounded up to their group's maximum length. A linear program chooses how many bins
    use each configuration of these rounded sizes, and the actual items are then assigned to the
    slots. Leftover large items, followed by all small items, are packed by best-fit decreasing.
    """
    lengths = sorted(
        (n for n in histogram if large_fraction * capacity < n < capacity), reverse=True
    )
    classes = _build_size_classes(
        [(length, histogram[length]) for length in lengths], num_groups
    )
    sizes = np.array([members[0][0] for members in classes], np.int64)
    demand = np.array(
        [sum(count for _, count in members) for members in classes], float
    )

    bins = []
    for configuration, count in _solve_configuration_lp(sizes, demand, capacity):
        config_bins = [BinGroup(count, capacity)]
        for class_idx in np.repeat(np.arange(len(sizes)), configuration):
            config_bins = [
                filled
                for group in config_bins
                for filled in _assign_class_pieces(group, classes[class_idx])
            ]
        bins += [group for group in config_bins if group.contents]

    remaining = dict(histogram)
    for group in bins:
        for length, quantity in group.contents:
            remaining[length] -= group.count * quantity
    return best_fit_decreasing(bins, remaining, capacity)


def best_fit_decreasing(
    bins: list[BinGroup], histogram: dict[int, int], capacity: int
) -> list[BinGroup]:
    """Place each item, longest first, in the fullest bin it fits, opening a new bin if needed."""
    by_free_space: dict[int, list[BinGroup]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_to_index(group: BinGroup) -> None:
        if group.count and group.contents:
            by_free_space[group.room].append(group)
            insort(free_spaces, group.room)

    for group in bins:
        add_to_index(group)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            idx = bisect_left(free_spaces, length)
            empty_bins = BinGroup(remaining, capacity)
            best = (
                by_free_space[free_spaces.pop(idx)].pop()
                if idx < len(free_spaces)
                else empty_bins
            )
            # A bin remains the best fit for this length until no more such items fit.
            items_per_bin = min(best.room // length, remaining)
            count = min(best.count, remaining // items_per_bin)
            add_to_index(best.adding(count, length, items_per_bin))
            add_to_index(best._replace(count=best.count - count))
            remaining -= count * items_per_bin
    return [
        group
        for free_space in sorted(by_free_space)
        for group in by_free_space[free_space]
    ]


def _build_size_classes(
    length_counts: list[tuple[int, int]], num_groups: int
) -> list[deque]:
    """Split descending (length, count) pairs into equal groups, merging equal rounded sizes."""
    group_size = max(1, -(-sum(count for _, count in length_counts) // num_groups))
    classes: dict[int, deque] = defaultdict(deque)
    free_slots = rounded_size = 0
    for length, count in length_counts:
        while count:
            if not free_slots:
                free_slots, rounded_size = group_size, length
            assigned = min(count, free_slots)
            classes[rounded_size].append((length, assigned))
            count, free_slots = count - assigned, free_slots - assigned
    return list(classes.values())


def _assign_class_pieces(bins: BinGroup, size_class: deque) -> list[BinGroup]:
    """Assign one item from the size class to each bin, until the class is exhausted."""
    filled, remaining_bins = [], bins.count
    while remaining_bins and size_class:
        length, count = size_class.popleft()
        if count > remaining_bins:
            size_class.appendleft((length, count - remaining_bins))
        filled.append(bins.adding(min(count, remaining_bins), length))
        remaining_bins -= filled[-1].count
    return filled + [bins._replace(count=remaining_bins)] * bool(remaining_bins)


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Minimize bins for ``demand`` by simplex with column generation, rounding counts down.

    If no configuration exceeds ``value`` at the current dual prices, the current bin count divided
    by ``value`` is a lower bound on any packing (Farley, 1990). Termination relies on this bound
    rather than an iteration limit.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    # Perturb the demands to avoid degeneracy, so that every pivot improves the objective.
    demand = demand + np.random.default_rng(0).uniform(1e-4, 1e-3, len(sizes))
    for iteration in itertools.count():
        if iteration % PIVOTS_PER_REINVERSION == 0:
            inverse = _invert_matrix(basis.T)
        solution = (inverse * demand).sum(axis=1)
        value, configuration = _solve_unbounded_knapsack(
            sizes, inverse.sum(axis=0), capacity
        )
        if (
            value <= 1 + TOLERANCE
            or solution.sum() * (1 - 1 / value) < OPTIMALITY_GAP_BINS
        ):
            break
        direction = (inverse * configuration).sum(axis=1)
        eligible_rows = np.flatnonzero(direction > TOLERANCE)
        leaving_row = eligible_rows[
            np.argmin(solution[eligible_rows] / direction[eligible_rows])
        ]
        _pivot(inverse, direction, leaving_row)
        basis[leaving_row] = configuration
    counts = np.floor(solution + 0.05).astype(np.int64).tolist()
    return [
        (config, count)
        for config, count in zip(basis, counts, strict=True)
        if count > 0
    ]


def _pivot(matrix: np.ndarray, column: np.ndarray, row: int) -> None:
    """Apply in place the row operations that reduce ``column`` to a unit vector at ``row``."""
    pivot_row = matrix[row] / column[row]
    nonzero_rows = np.flatnonzero(column)
    matrix[nonzero_rows] -= np.outer(column[nonzero_rows], pivot_row)
    matrix[row] = pivot_row


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a matrix by Gauss-Jordan elimination.

    ``np.linalg.inv`` calls a multithreaded BLAS, which can deadlock in a process that has forked,
    such as one that has started Spark.
    """
    size = len(matrix)
    augmented = np.hstack([matrix, np.eye(size)])
    for row in range(size):
        pivot_idx = row + np.argmax(np.abs(augmented[row:, row]))
        augmented[[row, pivot_idx]] = augmented[[pivot_idx, row]]
        _pivot(augmented, augmented[:, row].copy(), row)
    return augmented[:, size:]


def _solve_unbounded_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, np.ndarray]:
    """Return the optimal unbounded knapsack value and item counts for descending ``sizes``."""
    value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in reversed(range(len(sizes))):
        size, price = sizes[item], prices[item]
        if price > value[size]:
            for start in range(size, capacity + 1, size):
                stop = min(start + size, capacity + 1)
                candidate_value = value[start - size : stop - size] + price
                last_item[start:stop][candidate_value > value[start:stop]] = item
                np.maximum(value[start:stop], candidate_value, out=value[start:stop])
    configuration = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while last_item[free_space] >= 0:
        configuration[last_item[free_space]] += 1
        free_space -= sizes[last_item[free_space]]
    return float(configuration @ prices), configuration
