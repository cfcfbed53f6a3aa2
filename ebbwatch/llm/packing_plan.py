"""Compute a bin-packing plan from a histogram of chunk lengths, using linear grouping.

This follows Fernandez de la Vega and Lueker (1981). Sequences with the same layout are run-length
encoded, so time, memory and plan size depend only on the sequence capacity, not on the number of
chunks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
_PIVOTS_PER_SIZE = 30

# The [length, remaining chunk count] pairs of one group, in descending order of length.
LengthGroup = deque[list[int]]


class Placement(NamedTuple):
    """The sequence assignment for chunks of one length with ranks in ``[first_rank, end_rank)``.

    The chunks fill consecutive sequences starting at ``first_sequence``, with ``copies`` chunks
    per sequence starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    copies: int
    first_sequence: int
    first_offset: int


@dataclass
class _SequenceRun:
    """A run of ``count`` sequences with the same ``content``, stored as (length, copies) pairs."""

    count: int
    free: int
    content: tuple[tuple[int, int], ...] = ()

    def split_off(self, count: int, length: int, copies: int = 1) -> _SequenceRun:
        """Move ``count`` sequences into a new run, adding ``copies`` chunks of ``length`` to each."""
        self.count -= count
        return _SequenceRun(
            count, self.free - length * copies, (*self.content, (length, copies))
        )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, large_threshold: int, num_groups: int
) -> list[Placement]:
    """Pack ``histogram[length]`` chunks of each length into sequences of ``capacity`` tokens.

    Lengths above ``large_threshold`` are split into ``num_groups`` groups with equal chunk counts
    and rounded up to the group maximum. A linear program packs the rounded sizes, which are then
    replaced with actual lengths. All remaining chunks are packed with best-fit decreasing. Chunks
    that fill an entire sequence are not grouped.
    """
    large_counts = {
        length: n
        for length, n in histogram.items()
        if large_threshold < length < capacity
    }
    groups = _build_linear_groups(large_counts, num_groups)
    runs = []
    for configuration, count in _solve_configuration_lp(groups, capacity):
        runs += _fill_configuration(
            configuration, _SequenceRun(count, capacity), groups
        )

    remaining_counts = Counter(
        {length: n for length, n in histogram.items() if length not in large_counts}
    )
    for group in groups:
        remaining_counts.update(dict(group))
    return list(
        _generate_placements(_best_fit_decreasing(runs, remaining_counts, capacity))
    )


def _build_linear_groups(
    histogram: Mapping[int, int], num_groups: int
) -> list[LengthGroup]:
    """Split the chunks, longest first, into equal-sized groups. The last group may be smaller."""
    group_size = -(-sum(histogram.values()) // num_groups)
    groups, free_slots = [], 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if not free_slots:
                groups.append(deque())
                free_slots = group_size
            num_assigned = min(remaining, free_slots)
            groups[-1].append([length, num_assigned])
            remaining = remaining - num_assigned
            free_slots = free_slots - num_assigned
    return groups


def _solve_configuration_lp(
    groups: list[LengthGroup], capacity: int
) -> list[tuple[list[int], int]]:
    """Solve the configuration LP for the rounded sizes, returning (group indices, sequence count) pairs.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961). Every iteration is
    feasible. Counts are rounded down, which leaves a few chunks per group unassigned.
    """
    if not groups:
        return []
    sizes = np.array([group[0][0] for group in groups])
    demands = np.array([sum(n for _, n in group) for group in groups], float)
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands: equal values would tie at every pivot and could cause cycling.
    perturbed_demands = (
        demands / demands.max() + np.random.default_rng(0).random(len(sizes)) * 1e-6
    )

    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        direction = basis_inverse @ entering
        eligible_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible_rows[
            np.argmin(
                (basis_inverse @ perturbed_demands)[eligible_rows]
                / direction[eligible_rows]
            )
        ]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        basis_inverse[leaving], basis[leaving] = pivot_row, entering

    counts = np.floor(basis_inverse @ demands + 1e-6).astype(np.int64).tolist()
    configurations = [
        np.repeat(np.arange(len(sizes)), copies).tolist() for copies in basis
    ]
    return [
        (configuration, n)
        for configuration, n in zip(configurations, counts, strict=True)
        if n > 0
    ]


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the optimal number of chunks of each size."""
    # Sizes that do not fit produce negative indices, which wrap into the -inf upper half.
    best_value = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    last_item = np.full(capacity + 1, -1)
    # Prune dominated sizes: keep only those priced higher than every smaller size.
    max_smaller_price = np.append(np.maximum.accumulate(prices[::-1])[::-1][1:], 0)
    candidates = np.flatnonzero(prices > np.maximum(max_smaller_price, 0))
    step = sizes[candidates].min()
    for start in range(step, capacity + 1, step):
        space = np.arange(start, min(start + step, capacity + 1))
        values = best_value[space[:, None] - sizes[candidates]] + prices[candidates]
        best_value[space], last_item[space] = (
            values.max(axis=1),
            candidates[values.argmax(axis=1)],
        )

    copies = np.zeros(len(sizes), np.int64)
    space = capacity
    while last_item[space] >= 0:
        copies[last_item[space]] += 1
        space -= sizes[last_item[space]]
    return copies


def _fill_configuration(
    configuration: list[int], empty_run: _SequenceRun, groups: list[LengthGroup]
) -> list[_SequenceRun]:
    """Fill each slot of a configuration with actual chunks, removing them from ``groups`` in place."""
    runs = [empty_run]
    for group in (groups[index] for index in configuration):
        filled_runs = []
        for run in runs:
            while run.count and group:
                length, remaining = group[0]
                filled_runs.append(run.split_off(min(run.count, remaining), length))
                group[0][1] -= filled_runs[-1].count
                if not group[0][1]:
                    group.popleft()
        runs = filled_runs + [run for run in runs if run.count]
    return [run for run in runs if run.content]


def _best_fit_decreasing(
    runs: list[_SequenceRun], histogram: Mapping[int, int], capacity: int
) -> list[_SequenceRun]:
    """Assign each chunk, longest first, to the fullest sequence it fits in, or to a new one."""
    by_free_space = attrgetter("free")
    runs = sorted(runs, key=by_free_space)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(runs, length, key=by_free_space)
            run = (
                runs.pop(index)
                if index < len(runs)
                else _SequenceRun(remaining, capacity)
            )
            # The best-fit sequence stays the best fit for this length until it runs out of space.
            copies = min(run.free // length, remaining)
            filled_run = run.split_off(
                min(run.count, remaining // copies), length, copies
            )
            remaining -= filled_run.count * copies
            insort(runs, filled_run, key=by_free_space)
            if run.count and run.content:
                insort(runs, run, key=by_free_space)
    return runs


def _generate_placements(runs: list[_SequenceRun]) -> Iterator[Placement]:
    next_rank, sequence_id = Counter(), 0
    for run in runs:
        offset = 0
        for length, copies in run.content:
            end_rank = next_rank[length] + run.count * copies
            yield Placement(
                length, next_rank[length], end_rank, copies, sequence_id, offset
            )
            next_rank[length] = end_rank
            offset += length * copies
        sequence_id += run.count
