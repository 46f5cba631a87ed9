"""Split texts into pieces so that identical windows are co-located. Runs on executors.

A window's anchor is the minimum hash of the n-grams inside it, as in Schleimer, Wilkerson and
Aiken, "Winnowing" (2003). Identical windows therefore share an anchor, and adjacent windows usually
do. A piece is the text of a run of windows with the same anchor. A shard holds all pieces for a set
of anchors, so it contains every copy of each of its windows and can be indexed independently.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from ludorank.functions.arrays import chunk_by_size
from ludorank.llm.common.batches import SLICE_BYTES, Columns
from ludorank.llm.common.spans import Spans
from ludorank.llm.common.text import Texts, hash_ngrams, parent_indices_at, mix64
from ludorank.llm.repeats.units import Units

# Anchor groups larger than this are split by re-anchoring their pieces with longer n-grams.
MAX_GROUP_BYTES = 1 << 20
MAX_CACHED_PIECES = 100_000

_get_anchor = attrgetter("anchor")


class AnchorRuns(NamedTuple):
    """Runs of windows with the same anchor; each covers units `start` to `end` of its text."""

    anchor: np.ndarray
    text_no: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Piece(NamedTuple):
    """Units `start` to `end` of a document. A `text` of None marks a known duplicate."""

    anchor: int
    doc_key: int
    start: int
    end: int
    text: bytes | None


class DuplicatePieceFilter:
    """Drops the text from a piece's third and later copies; two are enough to detect the repeat."""

    def __init__(self):
        self._seen: Counter[bytes | None] = Counter()

    def __call__(self, pieces: Iterable[Piece]) -> Iterator[Piece]:
        if len(self._seen) > MAX_CACHED_PIECES:
            self._seen.clear()
        for piece in pieces:
            self._seen[piece.text] += 1
            if self._seen[piece.text] <= 2:
                yield piece
            else:
                # A known duplicate need not be co-located with its copies, so partition by doc_key.
                yield Piece(piece.doc_key, piece.doc_key, piece.start, piece.end, None)


@dataclass(frozen=True)
class RepeatSearch:
    """Settings and logic for anchoring windows and finding the repeats within each shard."""

    units_of: Callable[[Texts], Units]
    find_repeats: Callable[[Texts, int], Spans]
    window: int
    gram: int
    shard_bytes: int

    def runs(self, units: Units, ngram_size: int) -> AnchorRuns:
        """Assign each window to one run. A repeated window's anchor has at least two runs."""
        hashes = hash_ngrams(units.fingerprints(), ngram_size)
        n_ngrams = self.window - ngram_size + 1
        min_hashes = _sliding_minimum(hashes, n_ngrams)
        start_limits = np.maximum(units.bounds[1:] - self.window + 1, units.bounds[:-1])
        same_anchor = min_hashes[1:] == min_hashes[:-1]
        breaks = np.unique(
            np.concatenate(
                [np.flatnonzero(~same_anchor) + 1, units.bounds, start_limits]
            )
        )
        # Periodic text keeps its anchor when one occurrence of the n-gram slides out of the window.
        rollovers = (
            np.flatnonzero(
                same_anchor & (hashes[: len(same_anchor)] == min_hashes[:-1])
            )
            + 1
        )
        segment_ids = np.searchsorted(breaks, rollovers, "left") + rollovers // n_ngrams
        breaks = np.union1d(breaks, rollovers[np.diff(segment_ids, prepend=-1) > 0])

        text_no = parent_indices_at(units.bounds, breaks[:-1])
        valid = np.flatnonzero(breaks[:-1] < start_limits[text_no])
        first = breaks[valid]
        last = breaks[valid + 1] - 1
        offsets = units.bounds[text_no[valid]]
        anchors = mix64(min_hashes[first]).view(np.int64)
        return AnchorRuns(
            anchors, text_no[valid], first - offsets, last + self.window - offsets
        )

    def anchor_again(
        self, pieces: list[Piece], ngram_size: int, slice_bytes: int
    ) -> Iterator[list[Piece]]:
        """Re-anchor with longer n-grams, yielding smaller pieces that cover the same windows."""
        for chunk in chunk_by_size(
            np.array([len(piece.text) for piece in pieces]), slice_bytes
        ):
            _, doc_keys, starts, _, texts = zip(*pieces[chunk])
            units = self.units_of(Texts.from_list(texts))
            yield extract_pieces(
                units,
                self.runs(units, ngram_size),
                np.array(doc_keys),
                np.array(starts),
            )

    def repeated_spans(self, sorted_pieces: Iterable[list[Piece]]) -> Iterator[Columns]:
        """Yield the `doc_key`, `start` and `end` columns of the repeated spans.

        The input must be sorted by anchor and contain every piece for each of its anchors.
        """
        duplicate_filter = DuplicatePieceFilter()
        pending = []
        for pieces in sorted_pieces:
            known_spans, candidates = _split_known_repeats(duplicate_filter(pieces))
            pending += candidates
            n_complete = bisect_left(pending, pieces[-1].anchor, key=_get_anchor)
            yield np.hstack(
                [known_spans, *self._search(pending[:n_complete], self.gram)]
            )
            del pending[:n_complete]
        yield from self._search(pending, self.gram)

    def _search(self, pieces: list[Piece], ngram_size: int) -> Iterator[np.ndarray]:
        groups = [list(group) for _, group in groupby(pieces, _get_anchor)]
        ready_groups, sizes = [], []
        for group in (group for group in groups if len(group) > 1):
            size = sum(len(piece.text) for piece in group)
            if size > MAX_GROUP_BYTES and ngram_size < self.window:
                yield from self._search_large_group(
                    group, (ngram_size + self.window + 1) // 2
                )
            else:
                ready_groups.append(group)
                sizes.append(size)
        for shard in chunk_by_size(np.array(sizes), self.shard_bytes):
            _, doc_keys, starts, _, texts = zip(
                *(piece for group in ready_groups[shard] for piece in group)
            )
            spans = self.find_repeats(Texts.from_list(texts), self.window)
            doc_spans = np.array(spans.within_texts()) + np.array(starts)[spans.text_no]
            yield np.vstack([np.array(doc_keys)[spans.text_no], doc_spans])

    def _search_large_group(
        self, group: list[Piece], ngram_size: int
    ) -> Iterator[np.ndarray]:
        duplicate_filter = DuplicatePieceFilter()
        subpieces = []
        for pieces in self.anchor_again(group, ngram_size, SLICE_BYTES):
            known_spans, candidates = _split_known_repeats(duplicate_filter(pieces))
            subpieces += candidates
            yield known_spans
        yield from self._search(sorted(subpieces, key=_get_anchor), ngram_size)


def extract_pieces(
    units: Units, runs: AnchorRuns, doc_keys: np.ndarray, doc_offsets: np.ndarray
) -> list[Piece]:
    """Build one piece per run, given each text's document key and offset in that document."""
    base = units.bounds[runs.text_no]
    offsets = doc_offsets[runs.text_no]
    byte_starts, byte_ends = units.byte_ranges(base + runs.start, base + runs.end)
    texts = [
        units.texts.data[start:end]
        for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
    ]
    columns = (
        runs.anchor,
        doc_keys[runs.text_no],
        offsets + runs.start,
        offsets + runs.end,
    )
    return list(map(Piece, *(column.tolist() for column in columns), texts))


def _split_known_repeats(pieces: Iterable[Piece]) -> tuple[np.ndarray, list[Piece]]:
    """Return the spans of known duplicates and the pieces that still need to be searched."""
    duplicates, candidates = [], []
    for piece in pieces:
        (duplicates if piece.text is None else candidates).append(piece)
    spans = np.array(
        [(piece.doc_key, piece.start, piece.end) for piece in duplicates], np.int64
    )
    return np.ascontiguousarray(spans.reshape(-1, 3).T), candidates


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values
