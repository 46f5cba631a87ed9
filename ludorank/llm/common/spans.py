"""Half-open spans of positions in concatenated texts. This code runs on executors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ludorank.functions.arrays import to_list_array
from ludorank.llm.common.text import parent_indices_at

SPAN_LIST = "array<struct<start: bigint, end: bigint>>"


class Spans(NamedTuple):
    """Sorted spans that are non-overlapping and non-adjacent within each text."""

    text_no: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def union(cls, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> Spans:
        """Merge spans given in any order; each must be non-empty and lie within one text."""
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        text_no = parent_indices_at(bounds, starts)
        is_gap = np.ones(len(starts) + 1, bool)
        is_gap[1:-1] = (starts[1:] > max_ends[:-1]) | (text_no[1:] != text_no[:-1])
        return cls(
            text_no[is_gap[:-1]], starts[is_gap[:-1]], max_ends[is_gap[1:]], bounds
        )

    def covered_counts(self) -> np.ndarray:
        """Count the positions covered by spans in each text."""
        covered = np.bincount(
            self.text_no, self.ends - self.starts, len(self.bounds) - 1
        )
        return covered.astype(np.int64)

    def uncovered(self) -> np.ndarray:
        """Return a boolean mask of the positions outside all spans."""
        edges = np.column_stack([self.starts, self.ends]).ravel()
        segment_lengths = np.diff(edges, prepend=0, append=self.bounds[-1])
        return np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)

    def within_texts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets relative to each span's own text."""
        text_offsets = self.bounds[self.text_no]
        return self.starts - text_offsets, self.ends - text_offsets

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow array with one `SPAN_LIST` per text."""
        spans = pa.StructArray.from_arrays(self.within_texts(), ["start", "end"])
        return to_list_array(
            np.bincount(self.text_no, minlength=len(self.bounds) - 1), spans
        )
