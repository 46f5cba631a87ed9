"""Byte-level and word-level units for measuring and slicing texts. Runs on executors."""

from __future__ import annotations

import numpy as np

from ludorank.llm.common.spans import Spans
from ludorank.llm.common.text import NOT_SPACE, Texts, Words, lengths_to_bounds


class ByteUnits:
    """Texts as sequences of UTF-8 bytes."""

    def __init__(self, texts: Texts):
        self.texts, self.bounds = texts, texts.bounds

    def fingerprints(self) -> np.ndarray:
        return self.texts.octets

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, ends

    def without(self, spans: Spans) -> Texts:
        sizes = np.diff(self.bounds) - spans.covered_counts()
        return Texts(
            self.texts.octets[spans.uncovered()].tobytes(), lengths_to_bounds(sizes)
        )


class WordUnits(Words):
    """Texts as sequences of words delimited by ASCII whitespace."""

    def __init__(self, texts: Texts):
        super().__init__(texts, NOT_SPACE)

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.starts[starts], self.ends[ends - 1]

    def without(self, spans: Spans) -> Texts:
        """Return the texts with the words in `spans` and their trailing whitespace removed."""
        next_word_starts = np.append(self.starts, len(self.texts.data))[spans.ends]
        ends = np.minimum(next_word_starts, self.texts.bounds[spans.text_no + 1])
        byte_spans = Spans(
            spans.text_no, self.starts[spans.starts], ends, self.texts.bounds
        )
        return ByteUnits(self.texts).without(byte_spans)


Units = ByteUnits | WordUnits
