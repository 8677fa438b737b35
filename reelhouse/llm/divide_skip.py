"""T-occurrence search in a block of sets, using DivideSkip (Li, Lu and Lu, ICDE 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import numpy as np

from reelhouse.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
)

# The cost of a probe relative to a heap operation. It is low because probes are vectorised.
_PROBE_COST = 0.002


class InvertedIndex:
    """Maps each element that occurs in multiple sets to a sorted posting list of set ids.

    Elements with identical posting lists, such as the shingles of one passage, are deduplicated
    into a single list weighted by the number of elements.
    """

    def __init__(self, elements: np.ndarray, offsets: np.ndarray) -> None:
        self._sets = len(offsets) - 1
        order = np.argsort(elements, kind="stable")
        set_ids = offsets_to_parent_indices(offsets)[order]
        runs = run_offsets(elements[order])
        lengths = np.diff(runs)
        set_hashes = np.random.default_rng(0).integers(
            2**64, size=self._sets, dtype=np.uint64
        )
        shared = np.flatnonzero(lengths > 1)
        signatures = np.add.reduceat(set_hashes[set_ids], runs[:-1])[shared]
        _, first_indices, counts = np.unique(
            signatures, return_index=True, return_counts=True
        )
        weights = np.zeros(len(lengths), np.int64)
        weights[shared[first_indices]] = counts

        keep_mask = weights > 0
        self._weights = weights[keep_mask]
        self._lengths = lengths[keep_mask]
        self._holders = set_ids[np.repeat(keep_mask, lengths)]
        self._offsets = lengths_to_offsets(self._lengths)
        list_ids = offsets_to_parent_indices(self._offsets)
        self._postings = list_ids * self._sets + self._holders
        self._lists_by_set = list_ids[
            np.lexsort((-self._lengths[list_ids], self._holders))
        ]
        self._set_offsets = lengths_to_offsets(
            np.bincount(self._holders, minlength=self._sets)
        )

    def search(
        self, query: int, candidates: np.ndarray, min_overlaps: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` whose overlap with set ``query`` meets their ``min_overlaps``.

        ``candidates`` must be sorted ascending. The longest posting lists are excluded from the
        merge as long as they cannot reach the smallest required overlap on their own. The short
        lists are merged, and only sets that occur often enough in them are probed in the long ones.
        """
        list_ids = self._lists_by_set[
            self._set_offsets[query] : self._set_offsets[query + 1]
        ]
        weights = self._weights[list_ids]
        threshold = int(min_overlaps.min())
        if weights.sum() < threshold:
            return candidates[:0]
        max_long_weight = threshold / (
            _PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1
        )
        n_long = int(np.searchsorted(np.cumsum(weights), max_long_weight, side="right"))
        short_lists = [self._list(list_id) for list_id in list_ids[n_long:].tolist()]
        min_weight = threshold - int(weights[:n_long].sum())
        merged = list(
            merge_skip(
                short_lists, weights[n_long:].tolist(), min_weight, candidates.tolist()
            )
        )
        if not merged:
            return candidates[:0]
        set_ids, counts = np.array(merged).T
        counts = counts + weights[:n_long] @ self._probe(list_ids[:n_long], set_ids)
        return set_ids[counts >= min_overlaps[np.searchsorted(candidates, set_ids)]]

    def _list(self, list_id: int) -> list[int]:
        return self._holders[
            self._offsets[list_id] : self._offsets[list_id + 1]
        ].tolist()

    def _probe(self, list_ids: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Check whether each posting list contains each candidate, using binary search."""
        keys = list_ids[:, None] * self._sets + candidates
        return (
            self._postings.take(np.searchsorted(self._postings, keys), mode="clip")
            == keys
        )


def merge_skip(
    posting_lists: Sequence[Sequence[int]],
    weights: Sequence[int],
    min_weight: int,
    candidates: Sequence[int],
) -> Iterator[tuple[int, int]]:
    """Merge sorted lists, yielding ``(candidate, total weight)`` where it reaches ``min_weight``.

    When the smallest value on the heap falls short, more lists are popped while their combined
    weight stays below ``min_weight``. No value below the new top of the heap can qualify, so all
    popped lists skip ahead to it.
    """
    heap: list[tuple[int, int]] = []
    popped = list(range(len(posting_lists)))
    target = 0
    while (position := bisect_left(candidates, target)) < len(candidates):
        target = candidates[position]
        while heap and heap[0][0] < target:
            popped.append(heappop(heap)[1])
        for list_id in popped:
            postings = posting_lists[list_id]
            if postings[-1] >= target:
                heappush(heap, (postings[bisect_left(postings, target)], list_id))
        popped, weight = [], 0
        while heap and heap[0][0] == target:
            popped.append(list_id := heappop(heap)[1])
            weight += weights[list_id]
        if weight >= min_weight:
            yield target, weight
            target += 1
            continue
        while heap and weight + weights[heap[0][1]] < min_weight:
            popped.append(list_id := heappop(heap)[1])
            weight += weights[list_id]
        if not heap:
            return
        target = heap[0][0]
