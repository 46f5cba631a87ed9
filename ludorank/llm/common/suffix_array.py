"""Suffix sorting by bucket-pointer refinement. This code runs on executors.

Based on Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007),
with all unsorted buckets refined together so that each step is one numpy sort.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ludorank.llm.common.text import sort_with_indices


class SuffixArray(NamedTuple):
    """Suffixes sorted by prefix in `order`; those with equal prefixes share a `buckets` value."""

    order: np.ndarray
    buckets: np.ndarray


def sort_suffixes(symbols: np.ndarray, depth: int) -> SuffixArray:
    """Sort the suffixes of non-negative `symbols` by their first `depth` symbols.

    Suffixes are first bucketed by their leading q-gram, each with a pointer to its bucket. A bucket
    whose members share `prefix_len` symbols is then sorted by the pointers at offset `prefix_len`.
    Those were refined in the previous step, so `prefix_len` at least doubles with each step.
    """
    n = len(symbols)
    pointer_bits = max(n.bit_length(), 1)
    keys, key_bits, prefix_len = _encode_q_grams(symbols, 64 - pointer_bits, depth)
    order = np.arange(n)
    # Empty suffixes past the end have pointer 0, so they sort before every bucket.
    pointers = np.zeros(n + depth, np.int64)
    slots, suffixes = order.copy(), order.copy()
    while len(slots):
        keys, sort_indices = sort_with_indices(keys, key_bits)
        order[slots] = suffixes = suffixes[sort_indices]
        is_bucket_start = np.ones(len(slots) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_bucket_start[1:-1])
        pointers[suffixes] = np.maximum.accumulate((slots + 1) * is_bucket_start[:-1])
        if prefix_len == depth:
            break
        is_tied = ~(is_bucket_start[:-1] & is_bucket_start[1:])
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = pointers[suffixes]
        key_bits = pointer_bits
        stride = prefix_len
        for _ in range(max(64 // pointer_bits - 2, 1)):
            if prefix_len < depth:
                prefix_len = min(prefix_len + stride, depth)
                keys <<= pointer_bits
                keys |= pointers[prefix_len - stride :][suffixes]
                key_bits += pointer_bits
    return SuffixArray(order, pointers[:n])


def _encode_q_grams(
    symbols: np.ndarray, max_bits: int, depth: int
) -> tuple[np.ndarray, int, int]:
    """Pack the longest q-grams that fit `max_bits` into integers; return (grams, bit width, q)."""
    symbol_bits = int(symbols.max(initial=1)).bit_length()
    q = min(max(max_bits // symbol_bits, 1), depth)
    padded = np.concatenate([symbols, np.zeros(q, np.int64)])
    grams = np.zeros(len(symbols), np.int64)
    for offset in range(q):
        grams <<= symbol_bits
        grams |= padded[offset : offset + len(symbols)]
    return grams, q * symbol_bits, q
