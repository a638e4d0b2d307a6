"""Bin packing on a histogram of lengths by linear grouping (Fernandez de la Vega and Lueker, 1981).

Sequences with the same packing pattern are processed together, so time and memory depend on the capacity but not on the
number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Column generation stops once it is provably within this gap of the optimum, or at the pricing step limit.
_OPTIMALITY_GAP = 2e-4
_MAX_PRICING_STEPS = 500
_TOLERANCE = 1e-9


class PackingPattern(NamedTuple):
    """A layout shared by `n_sequences` sequences, with `contents` given as (length, piece count) pairs."""

    n_sequences: int
    contents: tuple[tuple[int, int], ...]


def plan_packing(
    counts: Mapping[int, int], capacity: int, n_groups: int, small_fraction: float
) -> list[PackingPattern]:
    """Return packing patterns that use exactly `counts[length]` pieces of each length.

    Pieces longer than `small_fraction` of the capacity are sorted into `n_groups` groups of equal cardinality and
    rounded up to their group's maximum length. Configurations are optimised over these few rounded sizes, then mapped
    back to the actual lengths. Small and leftover pieces are packed with best-fit decreasing.
    """
    large_counts = {
        length: n
        for length, n in counts.items()
        if small_fraction * capacity < length < capacity
    }
    groups = _linear_groups(large_counts, n_groups)
    patterns = [
        pattern
        for n_sequences, sizes in _integer_configurations(groups, capacity)
        for pattern in _patterns_from_slots(
            [_pop_pieces(groups[size], n_sequences) for size in sizes]
        )
    ]
    remaining_counts = Counter(
        {length: n for length, n in counts.items() if length not in large_counts}
    )
    for length, n in (run for group in groups.values() for run in group):
        remaining_counts[length] += n
    return _pack_best_fit(patterns, remaining_counts, capacity)


def _pop_pieces(runs: deque[tuple[int, int]], n: int) -> deque[tuple[int, int]]:
    """Remove and return the first `n` pieces from a queue of (length, count) runs."""
    popped = deque()
    while n and runs:
        length, available = runs.popleft()
        if available > n:
            runs.appendleft((length, available - n))
        popped.append((length, min(n, available)))
        n -= min(n, available)
    return popped


def _linear_groups(
    counts: Mapping[int, int], n_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size to the (actual length, count) runs it represents."""
    sorted_runs = deque(sorted(counts.items(), reverse=True))
    cardinality = -(-sum(counts.values()) // n_groups)
    groups = {}
    while sorted_runs:
        groups.setdefault(sorted_runs[0][0], deque()).extend(
            _pop_pieces(sorted_runs, cardinality)
        )
    return groups


def _integer_configurations(
    groups: Mapping[int, deque], capacity: int
) -> Iterator[tuple[int, list[int]]]:
    """Round the LP solution to (sequence count, sizes) pairs: integer parts first, then the largest remainders."""
    if not groups:
        return
    sizes = np.array(list(groups))
    demand = np.array([sum(n for _, n in group) for group in groups.values()])
    configurations, amounts = _solve_lp_relaxation(sizes, demand, capacity)
    targets = [(idx, int(amount + 1e-6)) for idx, amount in enumerate(amounts)]
    targets += [
        (idx, 1)
        for idx in np.argsort(-(amounts % 1), kind="stable")
        if 1e-6 < amounts[idx] % 1 < 1 - 1e-6
    ]
    for idx, target_count in targets:
        used = configurations[idx] > 0
        if n_sequences := min(
            target_count, int((demand[used] // configurations[idx][used]).min())
        ):
            demand = demand - n_sequences * configurations[idx]
            yield n_sequences, np.repeat(sizes, configurations[idx]).tolist()


def _solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation by Gilmore-Gomory column generation (simplex with knapsack pricing)."""
    configurations = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    amounts = demand / (capacity // sizes)
    for _ in range(_MAX_PRICING_STEPS):
        candidates = _solve_pricing_knapsack(sizes, basis_inverse.sum(axis=0), capacity)
        if (candidates @ basis_inverse.sum(axis=0)).max() <= 1 + _OPTIMALITY_GAP:
            break
        for _ in sizes:
            values = candidates @ basis_inverse.sum(axis=0)
            if values.max() <= 1 + _OPTIMALITY_GAP:
                break
            entering = candidates[values.argmax()]
            direction = basis_inverse @ entering
            ratios = np.where(
                direction > 1e-7,
                (amounts + _TOLERANCE) / np.maximum(direction, 1e-7),
                np.inf,
            )
            leaving = ratios.argmin()
            pivot_row = basis_inverse[leaving] / direction[leaving]
            amount = amounts[leaving] / direction[leaving]
            basis_inverse -= np.outer(direction, pivot_row)
            amounts = np.maximum(amounts - amount * direction, 0)
            basis_inverse[leaving], amounts[leaving], configurations[leaving] = (
                pivot_row,
                amount,
                entering,
            )
    return configurations, amounts


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-value configuration that contains it."""
    best_value = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, np.int64)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        residuals = capacities[:, None] - sizes
        values = np.where(residuals >= 0, best_value[residuals] + prices, 0)
        best_value[capacities], choice[capacities] = np.maximum(
            values.max(axis=1), 0
        ), values.argmax(axis=1)
    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(active_rows := np.flatnonzero(best_value[free_space] > 0)):
        configurations[active_rows, choice[free_space[active_rows]]] += 1
        free_space[active_rows] -= sizes[choice[free_space[active_rows]]]
    return configurations


def _patterns_from_slots(
    slots: list[deque[tuple[int, int]]],
) -> Iterator[PackingPattern]:
    """Yield patterns that take one piece from each slot per sequence. All `slots` must have the same piece count."""
    while slots[0]:
        n_sequences = min(slot[0][1] for slot in slots)
        yield PackingPattern(
            n_sequences,
            tuple((_pop_pieces(slot, n_sequences)[0][0], 1) for slot in slots),
        )


def _pack_best_fit(
    patterns: list[PackingPattern], counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack with best-fit decreasing: add each piece to the fullest sequence it fits in, or start a new one."""
    bins = sorted(
        (capacity - sum(length * n for length, n in pattern.contents), pattern)
        for pattern in patterns
    )
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            idx = bisect_left(bins, (length,))
            space, pattern = (
                bins.pop(idx)
                if idx < len(bins)
                else (capacity, PackingPattern(remaining, ()))
            )
            per_seq = min(space // length, remaining)
            n_sequences = min(pattern.n_sequences, remaining // per_seq)
            insort(
                bins,
                (
                    space - per_seq * length,
                    PackingPattern(n_sequences, (*pattern.contents, (length, per_seq))),
                ),
            )
            if pattern.contents and n_sequences < pattern.n_sequences:
                insort(
                    bins,
                    (
                        space,
                        PackingPattern(
                            pattern.n_sequences - n_sequences, pattern.contents
                        ),
                    ),
                )
            remaining -= n_sequences * per_seq
    return [pattern for _, pattern in bins]
