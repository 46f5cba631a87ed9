"""T-occurrence search in an inverted index of sets. This code runs on executors.

Based on Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches"
(2008).
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

# The cost of probing a long posting list relative to merging short ones, as measured in the paper.
PROBE_COST = 0.0085
# A posting list is dense if it contains at least this many sets and more than half of all sets.
MIN_DENSE_SETS = 16


class InvertedIndex:
    """Maps each element to a sorted posting list of the indices of the sets that contain it."""

    def __init__(self, sets: list[np.ndarray]):
        self._n_sets = len(sets)
        self._elements, list_idx = np.unique(np.concatenate(sets), return_inverse=True)
        set_idx = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
        # All posting lists share one sorted array, with the values of list i offset by i * n_sets.
        self._postings = np.sort(list_idx * len(sets) + set_idx)
        self._set_no = self._postings % len(sets)
        self._is_dense = np.bincount(list_idx) >= max(
            len(sets) // 2 + 1, MIN_DENSE_SETS
        )
        probes = (
            np.flatnonzero(self._is_dense)[:, None] * len(sets) + np.arange(len(sets))
        ).ravel()
        self._gap_lists, self._gap_sets = np.divmod(
            probes[~self._has(probes)], len(sets)
        )

    def overlapping(
        self, query: np.ndarray, min_overlap: int, set_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the sets in `set_range` that share at least `min_overlap` elements with `query`.

        Returns their indices and overlap counts. With near duplicates, most posting lists are dense
        and merging them would skip nothing. Dense lists are instead probed once for all queries,
        and only their missing entries are counted here.
        """
        positions = np.minimum(
            np.searchsorted(self._elements, query), len(self._elements) - 1
        )
        list_idx = positions[self._elements[positions] == query]
        is_dense = self._is_dense[list_idx]
        if not is_dense.any():
            return self._divide_skip(list_idx, min_overlap, set_range)

        in_query = np.zeros(len(self._elements), bool)
        in_query[list_idx] = True
        n_gaps = np.bincount(
            self._gap_sets[in_query[self._gap_lists]], minlength=self._n_sets
        )
        overlaps = np.count_nonzero(is_dense) - n_gaps[set_range.start : set_range.stop]
        min_sparse_overlap = max(min_overlap - overlaps.max(initial=0), 1)
        sparse_matches, sparse_overlaps = self._divide_skip(
            list_idx[~is_dense], min_sparse_overlap, set_range
        )
        overlaps[sparse_matches - set_range.start] += sparse_overlaps
        matches = np.flatnonzero(overlaps >= min_overlap)
        return matches + set_range.start, overlaps[matches]

    def _divide_skip(
        self, list_idx: np.ndarray, min_overlap: int, set_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sets in at least `min_overlap` of the given posting lists, with their counts.

        Fewer than `min_overlap` of the longest lists are excluded from the merge, so every match
        must get its remaining count from the short lists. Only those candidates are then looked up
        in the long lists.
        """
        offsets = list_idx * self._n_sets
        starts, ends = np.searchsorted(
            self._postings, [offsets + set_range.start, offsets + set_range.stop]
        )
        longest_first = np.argsort(starts - ends)[: np.count_nonzero(ends - starts)]
        if len(longest_first) < min_overlap:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)

        n_long = int(min_overlap / (PROBE_COST * math.log2((ends - starts).max()) + 1))
        long_idx, short_idx = np.split(longest_first, [min(n_long, min_overlap - 1)])
        short_lists = [
            self._set_no[start:end].tolist()
            for start, end in zip(starts[short_idx].tolist(), ends[short_idx].tolist())
        ]
        merged = list(merge_skip(short_lists, min_overlap - len(long_idx)))
        candidates, overlaps = np.array(merged, np.int64).reshape(-1, 2).T

        overlaps = overlaps + self._has(
            np.sort(offsets[long_idx])[:, None] + candidates
        ).sum(axis=0)
        return candidates[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]

    def _has(self, probes: np.ndarray) -> np.ndarray:
        return (
            self._postings.take(np.searchsorted(self._postings, probes), mode="clip")
            == probes
        )


def merge_skip(lists: list[list[int]], min_count: int) -> Iterator[tuple[int, int]]:
    """Yield `(value, count)` for each value in at least `min_count` of the ascending lists."""
    n_lists = len(lists)
    # Each heap entry packs a list's current value and the list index into one integer.
    heap = [
        values[0] * n_lists + list_idx
        for list_idx, values in enumerate(lists)
        if values
    ]
    heapify(heap)
    while len(heap) >= min_count:
        target, popped = heap[0] // n_lists + 1, []
        while heap and heap[0] < target * n_lists:
            popped.append(heappop(heap) % n_lists)
        if len(popped) >= min_count:
            yield target - 1, len(popped)
        else:
            # Values below the min_count-th smallest list head cannot occur often enough.
            popped += [
                heappop(heap) % n_lists for _ in range(min_count - 1 - len(popped))
            ]
            target = heap[0] // n_lists
        for list_idx in popped:
            values = lists[list_idx]
            if values[-1] >= target:
                heappush(heap, values[bisect_left(values, target)] * n_lists + list_idx)
