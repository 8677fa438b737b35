"""Subset-sum solver that chooses how many documents of each length to sample to fill a budget."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Amounts of the budget to reserve for the knapsack solver, tried in order until the fit is exact.
_RESERVES = (1 << 12, 1 << 15, 1 << 18)


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each length to select so their total length is ``budget``.

    ``lengths`` must be distinct, positive and sorted in ascending order.

    Most of the budget is allocated proportionally to preserve the length distribution. A bounded
    knapsack fills the remainder, so its DP table stays small regardless of the budget. If no exact
    fit is found, the closest is returned; it is optimal for budgets up to the largest reserve.
    """
    solutions = []
    for reserve in _RESERVES:
        selected = _allocate_proportionally(
            lengths, counts, max(budget - reserve, 0), rng
        )
        selected += bounded_knapsack(
            lengths, counts - selected, budget - int(lengths @ selected), rng
        )
        solutions.append(selected)
        if lengths @ selected == budget or reserve >= budget:
            break
    return min(solutions, key=lambda solution: abs(lengths @ solution - budget))


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, target: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the quantities, capped at ``counts``, whose total length is closest to ``target``.

    Ties go to the lower total. Each count is split into bundles of 1, 2, 4, ... documents, and the
    DP table records the bundle that first reached each sum. Lengths are visited in random order,
    weighted by count, to approximate random sampling.
    """
    max_sum = 2 * target
    reachable = np.zeros(max_sum + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(max_sum + 1, np.int32)
    bundles: list[tuple[int, int]] = []
    order = np.argsort(rng.exponential(size=len(counts)) / np.maximum(counts, 1))
    for index, quantity in _binary_split_counts(
        order, np.minimum(counts, max_sum // lengths)
    ):
        if reachable[target]:
            break
        weight = quantity * int(lengths[index])
        new_sums = weight + np.flatnonzero(reachable[:-weight] & ~reachable[weight:])
        reachable[new_sums], backpointers[new_sums] = True, len(bundles)
        bundles.append((index, quantity))

    sums = np.flatnonzero(reachable)
    remaining = int(sums[np.argmin(np.abs(sums - target))])
    selected = np.zeros_like(counts)
    while remaining:
        index, quantity = bundles[backpointers[remaining]]
        selected[index] += quantity
        remaining -= quantity * int(lengths[index])
    return selected


def _binary_split_counts(
    order: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[int, int]]:
    for index in order.tolist():
        remaining, bundle_size = int(counts[index]), 1
        while remaining > 0:
            yield index, min(bundle_size, remaining)
            remaining = remaining - bundle_size
            bundle_size = bundle_size * 2


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Select roughly the same fraction of documents of each length without exceeding the budget.

    Stochastic rounding gives rare lengths a chance of being selected. Lengths are processed in
    descending order so that shorter ones compensate for the rounding error.
    """
    selected = np.zeros_like(counts)
    remaining_length = int(lengths @ counts)
    for index in reversed(range(len(lengths))):
        length = int(lengths[index])
        count = int(counts[index])
        quantity = min(
            int(count * budget / remaining_length + rng.random()),
            count,
            budget // length,
        )
        selected[index] = quantity
        budget = budget - quantity * length
        remaining_length = remaining_length - count * length
    return selected
