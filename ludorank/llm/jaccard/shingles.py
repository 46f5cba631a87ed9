"""Word shingle sets and prefix-filter signatures for candidate generation. This code runs on executors."""

from __future__ import annotations

from fractions import Fraction
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ludorank.llm.common.text import (
    NOT_SPACE,
    Texts,
    Words,
    lengths_to_bounds,
    hash_ngrams,
    concat_ranges,
    mix64,
    window_starts,
)

# Frequencies are tracked per slot, a bucket given by the low bits of a shingle's hash.
SLOT_BITS = 24
_LEVEL_BITS = 4


class ShingleSets(NamedTuple):
    """Concatenated sets of 64-bit shingle hashes, each sorted in ascending order."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shingle_words: int) -> ShingleSets:
        """Build each text's set of lowercased word n-grams; a text shorter than n forms one shingle."""
        words = Words(texts.lowered(), NOT_SPACE)
        padding = np.where(
            words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0
        )
        symbols = np.insert(
            words.fingerprints(), np.repeat(words.bounds[1:], padding), 0
        )
        lengths = words.counts + padding
        hashes = mix64(
            hash_ngrams(symbols, shingle_words)[
                window_starts(lengths_to_bounds(lengths), shingle_words)
            ]
        )
        bounds = lengths_to_bounds(np.maximum(lengths - shingle_words + 1, 0))
        _sort_segments(hashes, bounds)
        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(hashes[run_starts[:-1]], np.searchsorted(run_starts, bounds))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def split(self) -> list[np.ndarray]:
        return [self.hashes[start:end] for start, end in pairwise(self.bounds.tolist())]

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest that identifies each set."""
        return [blake2b(shingles, digest_size=16).digest() for shingles in self.split()]


def hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (1 << SLOT_BITS) - 1


def build_frequency_levels(slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a lookup table from slot to log-scaled count, with 0 for slots not in `slots`."""
    levels = np.zeros(1 << SLOT_BITS, np.uint8)
    levels[slots] = np.minimum(1 + np.log2(counts) // 2, (1 << _LEVEL_BITS) - 1)
    return levels


def compute_signatures(
    sets: ShingleSets, levels: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return signature keys and their set indices, such that any two similar sets share a key.

    Each set is sorted in the same global order, rarest shingles first, and a key is the hash of two
    adjacent shingles. A shingle present in only one of two sets can separate at most one pair of
    their common shingles. At similarity t, at least one common pair therefore stays adjacent within
    the first 2 (1 - t) fraction of each set. Unlike single shingles, such pairs are rarely shared by
    chance. Only sets too small for this guarantee also get one key per shingle.
    """
    ranks = sets.hashes >> np.uint64(_LEVEL_BITS)
    ranks |= levels[hashes_to_slots(sets.hashes)].astype(np.uint64) << np.uint64(
        64 - _LEVEL_BITS
    )
    _sort_segments(ranks, sets.bounds)
    sizes, (numerator, denominator) = sets.sizes, threshold.as_integer_ratio()
    n_pairs = np.minimum(
        2 * (denominator - numerator) * sizes // denominator + 1,
        np.maximum(sizes - 1, 0),
    )
    n_singles = np.where(sizes * (2 * numerator - denominator) <= denominator, sizes, 0)
    pair_idx, single_idx = (
        concat_ranges(sets.bounds[:-1], counts) for counts in (n_pairs, n_singles)
    )
    keys = mix64(
        np.concatenate(
            [mix64(ranks[pair_idx]) + ranks[pair_idx + 1], ranks[single_idx]]
        )
    )
    set_idx = np.repeat(
        np.tile(np.arange(len(sizes)), 2), np.concatenate([n_pairs, n_singles])
    )
    return keys.view(np.int64), set_idx


def _sort_segments(values: np.ndarray, bounds: np.ndarray) -> None:
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
