"""Language-agnostic statistics for separating prose from low-quality text. Runs on executors."""

from __future__ import annotations

import string

import numpy as np

from ludorank.functions.arrays import run_lengths
from ludorank.llm.common.text import (
    NOT_SPACE,
    Texts,
    Words,
    hash_ngrams,
    parent_indices,
    window_starts,
)

# ASCII character classes. A character is assigned to the first class that contains it.
CHARACTER_KINDS = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "space": string.whitespace,
    "pause": ".,;:",
    "exclamation": "!?",
    "markup": "<>{}[]|\\/=_",
    "symbol": string.punctuation,
    "control": "".join(map(chr, range(0x80))),
}
SHORT_WORD_BYTES = 3
SHORT_LINE_BYTES = 40
PHRASE_WORDS = (2, 5)

_KIND_OF_BYTE = bytes(
    next(
        (
            class_idx
            for class_idx, chars in enumerate(CHARACTER_KINDS.values())
            if chr(byte) in chars
        ),
        len(CHARACTER_KINDS),
    )
    for byte in range(256)
)
_NOT_LINE_BREAK = bytes(byte not in b"\r\n" for byte in range(256))
_SENTENCE_ENDS = np.frombuffer(b".?!\"'", np.uint8)


def text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Compute named statistics over each full text. All values are finite, and 0 for empty text."""
    return (
        _character_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)
    )


def feature_matrix(texts: Texts) -> np.ndarray:
    """Return `text_statistics` as a matrix with one row per text."""
    return np.column_stack(list(text_statistics(texts).values())).astype(np.float32)


def _character_statistics(texts: Texts) -> dict[str, np.ndarray]:
    class_names = [*CHARACTER_KINDS, "non_ascii"]
    sizes = np.diff(texts.bounds)
    histogram_indices = np.repeat(np.arange(texts.size) * len(class_names), sizes)
    histogram_indices += np.frombuffer(texts.data.translate(_KIND_OF_BYTE), np.uint8)
    counts = np.bincount(
        histogram_indices, minlength=texts.size * len(class_names)
    ).reshape(-1, len(class_names))
    ratios = counts.T / np.maximum(sizes, 1)
    return {"n_bytes": sizes} | {
        f"{name}_share": ratio for name, ratio in zip(class_names, ratios)
    }


def _word_statistics(texts: Texts) -> dict[str, np.ndarray]:
    words = Words(texts, NOT_SPACE)
    text_indices = parent_indices(words.bounds)
    sizes = words.ends - words.starts
    hashes = words.fingerprints()
    word_agg = _TextAggregator(text_indices, texts.size)
    statistics = {
        "n_words": words.counts,
        "mean_word_bytes": word_agg.mean(sizes),
        "longest_word_bytes": word_agg.largest(sizes),
        "short_word_share": word_agg.mean(sizes <= SHORT_WORD_BYTES),
    } | word_agg.repetition(hashes, "word")
    for length in PHRASE_WORDS:
        starts = window_starts(words.bounds, length)
        ngram_agg = _TextAggregator(text_indices[starts], texts.size)
        statistics |= ngram_agg.repetition(
            hash_ngrams(hashes, length)[starts], f"{length}_gram"
        )
    return statistics


def _line_statistics(texts: Texts) -> dict[str, np.ndarray]:
    lines = Words(texts, _NOT_LINE_BREAK)
    line_agg = _TextAggregator(parent_indices(lines.bounds), texts.size)
    sizes = lines.ends - lines.starts
    return {
        "n_lines": lines.counts,
        "mean_line_bytes": line_agg.mean(sizes),
        "short_line_share": line_agg.mean(sizes <= SHORT_LINE_BYTES),
        "finished_line_share": line_agg.mean(
            np.isin(texts.octets[lines.ends - 1], _SENTENCE_ENDS)
        ),
    } | line_agg.repetition(lines.fingerprints(), "line")


class _TextAggregator:
    """Aggregates elements such as words by text. Their text indices must be in ascending order."""

    def __init__(self, text_indices: np.ndarray, n_texts: int):
        self._text_no = text_indices
        self._n_texts = n_texts
        self._counts = np.diff(np.searchsorted(text_indices, np.arange(n_texts + 1)))

    def mean(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._text_no, values, self._n_texts) / np.maximum(
            self._counts, 1
        )

    def largest(self, values: np.ndarray) -> np.ndarray:
        max_values = np.zeros(self._n_texts, values.dtype)
        np.maximum.at(max_values, self._text_no, values)
        return max_values

    def repetition(self, hashes: np.ndarray, name: str) -> dict[str, np.ndarray]:
        """Return each text's duplicate ratio and the relative frequency of its top element."""
        keys = self._text_no << 40 | (hashes >> np.uint64(24)).view(np.int64)
        run_starts, frequencies = run_lengths(np.sort(keys))
        distinct_agg = _TextAggregator(self._text_no[run_starts], self._n_texts)
        total = np.maximum(self._counts, 1)
        return {
            f"repeated_{name}_share": (self._counts - distinct_agg._counts) / total,
            f"top_{name}_share": distinct_agg.largest(frequencies) / total,
        }
