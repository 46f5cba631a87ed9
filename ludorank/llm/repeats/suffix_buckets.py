"""Find repeated byte strings using suffix array buckets. Runs on executors."""

from __future__ import annotations

import numpy as np

from ludorank.llm.common.spans import Spans
from ludorank.llm.common.suffix_array import sort_suffixes
from ludorank.llm.common.text import Texts, window_starts


def find_repeated_bytes(texts: Texts, min_bytes: int) -> Spans:
    """Return the byte spans covered by repeats of at least `min_bytes` bytes.

    Once the buckets are refined to depth `min_bytes`, a suffix starts such a repeat if and only if
    its bucket holds another suffix with at least that many bytes left in its own text.
    """
    starts = window_starts(texts.bounds, min_bytes)
    buckets = sort_suffixes(texts.octets, min_bytes).buckets[starts]
    starts = starts[np.bincount(buckets)[buckets] > 1]
    return Spans.union(starts, starts + min_bytes, texts.bounds)
