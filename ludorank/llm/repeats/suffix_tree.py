"""Find maximal word-level repeats using a prefix-partitioned suffix tree. Runs on executors.

Based on Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long
Strings" (2011). Prefixes are extended until the suffixes sharing each one fit a memory budget. Each
group's subtrees are then built independently, from its sorted leaves and the longest common prefix
(LCP) lengths of adjacent leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ludorank.functions.arrays import run_lengths, chunk_by_size
from ludorank.llm.common.spans import Spans
from ludorank.llm.common.text import (
    Texts,
    lengths_to_bounds,
    parent_indices,
    sort_with_indices,
    window_starts,
)
from ludorank.llm.repeats.units import WordUnits

# Memory budget per group, as the total number of words on its root-to-leaf paths.
GROUP_PATH_WORDS = 1 << 19


def find_repeated_words(texts: Texts, min_words: int) -> Spans:
    """Return the spans covered by repeats of at least `min_words` words. Expects short texts."""
    words = WordUnits(texts)
    symbols = words.encode()[0].astype(np.int64) + 1
    text_no = parent_indices(words.bounds)
    suffix_lengths = words.bounds[text_no + 1] - np.arange(len(symbols))
    # Use a unique sentinel as the left context at the start of each text.
    is_text_start = np.diff(text_no, prepend=-1) > 0
    left_context = np.where(is_text_start, -text_no, np.roll(symbols, 1))
    max_length = int(suffix_lengths.max(initial=1))
    paths = sliding_window_view(
        np.pad(symbols, (0, max_length)).astype(">u4"), max_length
    )

    repeat_lengths = np.zeros(len(symbols), np.int64)
    suffixes = window_starts(words.bounds, min_words)
    for group in partition_by_prefix(
        symbols, suffixes, max(GROUP_PATH_WORDS // max_length, 2), min_words
    ):
        subtrees = Subtrees(group, paths[group], suffix_lengths[group])
        repeat_lengths[subtrees.leaves] = subtrees.maximal_repeat_lengths(
            left_context, min_words
        )
    starts = np.flatnonzero(repeat_lengths)
    return Spans.union(starts, starts + repeat_lengths[starts], words.bounds)


def partition_by_prefix(
    symbols: np.ndarray, suffixes: np.ndarray, capacity: int, max_prefix: int
) -> Iterator[np.ndarray]:
    """Partition suffixes by prefix into groups of at most `capacity`.

    A prefix with too many suffixes is split on its next symbol. Splitting stops at `max_prefix`
    symbols, so suffixes sharing a prefix that long stay together even if they exceed `capacity`.
    """
    symbol_bits = int(symbols.max(initial=0)).bit_length()
    stack = [(0, suffixes)]
    while stack:
        prefix_length, starts = stack.pop()
        next_symbols, order = sort_with_indices(
            symbols[starts + prefix_length], symbol_bits
        )
        starts = starts[order]
        sizes = run_lengths(next_symbols)[1]
        bounds = lengths_to_bounds(sizes)
        for prefixes in chunk_by_size(sizes, capacity):
            group = starts[bounds[prefixes.start] : bounds[prefixes.stop]]
            if len(group) > capacity and prefix_length + 1 < max_prefix:
                stack.append((prefix_length + 1, group))
            else:
                yield group


class Subtrees:
    """The part of a suffix tree that holds one group of suffixes.

    Leaves are in lexicographic order. Branch node `i` is the lowest common ancestor of leaves
    `i - 1` and `i`, so `depths` is the LCP array. The first and last nodes represent the root.
    """

    def __init__(self, suffixes: np.ndarray, paths: np.ndarray, lengths: np.ndarray):
        paths[np.arange(paths.shape[1]) >= lengths[:, None]] = 0
        order = np.argsort(paths.view(f"S{paths.shape[1] * paths.itemsize}").ravel())
        paths = paths.view(np.uint32)[order]
        mismatches = np.ones((len(order) - 1, paths.shape[1] + 1), bool)
        np.not_equal(paths[1:], paths[:-1], out=mismatches[:, :-1])
        self.leaves = suffixes[order]
        self.depths = np.pad(
            np.minimum(mismatches.argmax(axis=1), lengths[order[1:]]), 1
        )

    def maximal_repeat_lengths(
        self, left_context: np.ndarray, min_depth: int
    ) -> np.ndarray:
        """Return each leaf's parent depth if it is a maximal repeat of `min_depth` or more, else 0.

        An internal node is a repeat that cannot be extended to the right. It is maximal if the
        symbols preceding its leaves differ; otherwise it is part of the repeat one word earlier.
        """
        leaf_no = np.arange(len(self.leaves))
        parents = leaf_no + (self.depths[1:] > self.depths[:-1])
        first_leaf = _previous_shallower(self.depths, min_depth)
        end_leaf = (
            len(self.leaves) - _previous_shallower(self.depths[::-1], min_depth)[::-1]
        )
        change_counts = lengths_to_bounds(
            np.diff(left_context[self.leaves], append=0) != 0
        )
        left_diverse = change_counts[end_leaf - 1] > change_counts[first_leaf]
        return np.where((self.depths >= min_depth) & left_diverse, self.depths, 0)[
            parents
        ]


def _previous_shallower(depths: np.ndarray, min_depth: int) -> np.ndarray:
    """Return the index of the previous smaller depth for each node at least `min_depth` deep."""
    nearest = np.maximum(np.arange(len(depths)) - 1, 0)
    nodes = np.flatnonzero(depths >= min_depth)
    while len(nodes := nodes[depths[nearest[nodes]] >= depths[nodes]]):
        nearest[nodes] = nearest[nearest[nodes]]
    return nearest
