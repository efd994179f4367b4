"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a histogram of lengths.

Identical bins are represented as one layout with a count, so time and memory depend on the capacity and
the number of groups rather than on the number of items.
"""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Column generation stops once the solution is within _TOLERANCE of the optimum, or after _MAX_ROUNDS iterations.
_TOLERANCE = 1e-4
_MAX_ROUNDS = 200


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Items longer than ``large_share * capacity`` are rounded up to at most ``groups`` sizes."""

    capacity: int = 4096
    large_share: float = 0.3
    groups: int = 256


class Layout(NamedTuple):
    """A set of ``bins`` identical bins, each holding ``items`` as (length, repeats) with ``room`` capacity left."""

    room: int
    items: tuple[tuple[int, int], ...]
    bins: int

    def adding(self, length: int, repeats: int, n_bins: int) -> "Layout":
        return Layout(
            self.room - length * repeats, (*self.items, (length, repeats)), n_bins
        )


def plan_layouts(histogram: dict[int, int], config: PackingConfig) -> list[Layout]:
    """Return bin layouts that hold exactly ``histogram[length]`` items of each length."""
    capacity = config.capacity
    empty_layout = Layout(config.capacity, (), 0)
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    length_counts = sorted(histogram.items(), reverse=True)
    large_items = {
        length: count
        for length, count in length_counts
        if config.large_share * capacity < length < capacity
    }
    groups = round_up_to_groups(large_items, config.groups)

    layouts = []
    demand = {size: sum(count for _, count in group) for size, group in groups.items()}
    for sizes, n_bins in solve_configuration_lp(demand, capacity):
        filled_layouts = [empty_layout._replace(bins=n_bins)]
        for size in sizes:
            filled_layouts = [
                part
                for layout in filled_layouts
                for part in _assign_group_items(layout, groups[size])
            ]
        layouts += [layout for layout in filled_layouts if layout.items]

    unassigned = [entry for group in groups.values() for entry in group] + [
        entry for entry in length_counts if entry[0] not in large_items
    ]
    return _pack_best_fit(
        sorted(layouts), sorted(unassigned, reverse=True), empty_layout
    )


def round_up_to_groups(
    large_items: dict[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Split the items, given longest first, into groups of equal cardinality keyed by their maximum length."""
    cardinality = -(-sum(large_items.values()) // groups)
    groups_by_size, size, free_slots = {}, 0, 0
    for length, count in large_items.items():
        while count:
            if not free_slots:
                size, free_slots = length, cardinality
            n_assigned = min(count, free_slots)
            groups_by_size.setdefault(size, deque()).append((length, n_assigned))
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return groups_by_size


def solve_configuration_lp(
    demand: dict[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Solve the configuration LP and return (item sizes, bin count) pairs, with bin counts rounded down.

    Uses the revised simplex method with knapsack-based column generation (Gilmore and Gomory, 1961).
    """
    if not demand:
        return []
    sizes = np.array(list(demand))
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / basis.diagonal())
    solution = basis_inverse @ np.array(list(demand.values()))
    for _ in range(_MAX_ROUNDS):
        dual_prices = basis_inverse.sum(axis=0)
        candidates = _solve_knapsacks(sizes, dual_prices, capacity)
        if (candidates @ dual_prices).max() <= 1 + _TOLERANCE:
            break
        for configuration in candidates[
            np.argsort(-(candidates @ dual_prices), kind="stable")
        ]:
            if (value := configuration @ dual_prices) <= 1 + _TOLERANCE:
                continue
            size_indices = np.flatnonzero(configuration)
            direction = basis_inverse[:, size_indices] @ configuration[size_indices]
            eligible_rows = np.flatnonzero(direction > 1e-7)
            leaving = eligible_rows[
                np.argmin(solution[eligible_rows] / direction[eligible_rows])
            ]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            step = solution[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            basis_inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            solution -= direction * step
            dual_prices -= (value - 1) * pivot_row
            basis_inverse[leaving], solution[leaving], basis[leaving] = (
                pivot_row,
                step,
                configuration,
            )
    bin_counts = (solution + 1e-6).astype(int).tolist()
    return [
        (np.repeat(sizes, row).tolist(), count)
        for row, count in zip(basis, bin_counts, strict=True)
        if count > 0
    ]


def _solve_knapsacks(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-value configuration that contains it, as a count per size."""
    step = sizes.min()
    best_value = np.zeros(capacity + 1)
    last_item = np.zeros(capacity + 1, int)
    for start in range(step, capacity - step + 1, step):
        capacities = np.arange(start, min(start + step, capacity - step + 1))
        residuals = capacities[:, None] - sizes
        candidate_values = np.where(
            residuals >= 0, best_value[residuals] + dual_prices, 0
        )
        best_value[capacities], last_item[capacities] = candidate_values.max(
            axis=1, initial=0
        ), candidate_values.argmax(axis=1)
    configurations = np.eye(len(sizes), dtype=int)
    remaining_capacity = capacity - sizes
    while len(unfinished := np.flatnonzero(best_value[remaining_capacity] > 0)):
        selected = last_item[remaining_capacity[unfinished]]
        configurations[unfinished, selected] += 1
        remaining_capacity[unfinished] -= sizes[selected]
    return configurations


def _assign_group_items(
    layout: Layout, group: deque[tuple[int, int]]
) -> Iterator[Layout]:
    """Assign one item from the group, at its original length, to each bin of the layout until the group is empty."""
    remaining_bins = layout.bins
    while remaining_bins and group:
        length, count = group.popleft()
        if count > remaining_bins:
            group.appendleft((length, count - remaining_bins))
        yield layout.adding(length, 1, min(count, remaining_bins))
        remaining_bins -= min(count, remaining_bins)
    if remaining_bins:
        yield layout._replace(bins=remaining_bins)


def _pack_best_fit(
    layouts: list[Layout], length_counts: list[tuple[int, int]], empty_layout: Layout
) -> list[Layout]:
    """Pack each item into the fullest bin it fits in. ``layouts`` must be sorted by ``room`` and is kept sorted."""
    for length, count in length_counts:
        while count:
            index = bisect_left(layouts, (length,))
            layout = layouts.pop(index) if index < len(layouts) else empty_layout
            repeats = min(layout.room // length, count)
            n_bins = min(count // repeats, layout.bins or count)
            insort(layouts, layout.adding(length, repeats, n_bins))
            if n_bins < layout.bins:
                insort(layouts, layout._replace(bins=layout.bins - n_bins))
            count -= repeats * n_bins
    return layouts
