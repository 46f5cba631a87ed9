"""Batch text encoding with the tokenizers library, tokenizing each distinct word only once."""

from __future__ import annotations

import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ludorank.llm.common.batches import to_python_list
from ludorank.llm.common.text import Texts, lengths_to_bounds, concat_ranges

# At this slice size most words are duplicates, which reduces cache lookups.
SLICE_BYTES = 2 << 20
# A worker clears its fragment cache once it exceeds this size.
CACHE_BYTES = 64 << 20
FRAGMENTS_PER_CALL = 256


def _byte_mask(characters: str) -> bytes:
    return bytes(chr(byte) in characters for byte in range(256))


_SPACE = _byte_mask(" ")
_LINE_BREAK = _byte_mask("\r\n")
_LETTER = _byte_mask(string.ascii_letters)
_MARK = _byte_mask(".,;:!?#$%&*")
_VISIBLE = _byte_mask(string.ascii_letters + string.digits + string.punctuation)
# Two-byte UTF-8 characters with these lead bytes are Latin or Cyrillic letters. Exclude the
# continuation bytes of U+00D7 and U+00F7, and of U+0130, whose lowercase ends in a combining mark.
_OPENS_LETTER = bytes(
    0xC3 <= byte <= 0xC9 or 0xD0 <= byte <= 0xD1 for byte in range(256)
)
_MAY_CLOSE_LETTER = bytes(byte not in b"\x97\xb7\xb0" for byte in range(256))
# All non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
_STARTS_VISIBLE = bytes(
    byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class BatchEncoder:
    """A tokenizer wrapper that caches token ids per text fragment.

    With `by_words`, texts are split before a word's leading space, before a line break that
    follows a visible character, and between a letter and a punctuation mark. The token ids are
    unchanged as long as the tokenizer also splits at these positions, as the usual byte-level and
    word patterns do. Without `by_words`, each text is a single fragment.

    Broadcast the encoder so that each Python worker reuses its cache across tasks.
    """

    def __init__(self, tokenizer: Tokenizer, by_words: bool):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._by_words = by_words
        self._forget()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and the concatenated token ids."""
        is_boundary = (
            _find_fragment_boundaries(texts)
            if self._by_words
            else np.zeros(len(texts.data) + 1, bool)
        )
        is_boundary[texts.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        fragments = Texts(texts.data, offsets).to_arrow().dictionary_encode()
        cache_indices = self._entries_of(fragments.dictionary)
        starts = self._bounds[cache_indices]
        codes = fragments.indices.to_numpy()
        lengths = (self._bounds[cache_indices + 1] - starts)[codes]
        text_bounds = lengths_to_bounds(lengths)[np.searchsorted(offsets, texts.bounds)]
        return np.diff(text_bounds), self._ids[concat_ranges(starts[codes], lengths)]

    def _entries_of(self, fragments: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct `fragments`, encoding any cache misses first."""
        if (
            self._fragments.nbytes + self._bounds.nbytes + self._ids.nbytes
            > CACHE_BYTES
        ):
            self._forget()
        cache_indices = np.full(len(fragments), -1)
        input_indices = pc.index_in(self._fragments, fragments)
        cache_indices[input_indices.drop_null()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._fragments) + np.arange(len(misses))
        if len(misses):
            self._learn(fragments.take(misses))
        return cache_indices

    def _learn(self, fragments: pa.Array) -> None:
        ids, lengths = [self._ids], []
        for offset in range(0, len(fragments), FRAGMENTS_PER_CALL):
            batch = to_python_list(fragments[offset : offset + FRAGMENTS_PER_CALL])
            words = [fragment.decode(errors="replace") for fragment in batch]
            encoded = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
            )
        ends = self._bounds[-1] + np.cumsum(np.concatenate(lengths))
        self._fragments, self._bounds, self._ids = (
            pa.concat_arrays([self._fragments, fragments]),
            np.concatenate([self._bounds, ends]),
            np.concatenate(ids),
        )

    def _forget(self) -> None:
        self._fragments = pa.array([], pa.large_binary())
        self._bounds = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.int32)


def _find_fragment_boundaries(texts: Texts) -> np.ndarray:
    """Return a boolean mask of fragment starts over all byte offsets, including the end offset."""
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[:-2] = texts.flags(_SPACE)[:-1] & texts.flags(_STARTS_VISIBLE)[1:]
    is_boundary[1:-1] |= texts.flags(_VISIBLE)[:-1] & texts.flags(_LINE_BREAK)[1:]
    is_punct = texts.flags(_MARK)
    is_boundary[1:-1] |= texts.flags(_LETTER)[:-1] & is_punct[1:]
    is_boundary[2:-1] |= (
        texts.flags(_OPENS_LETTER)[:-2]
        & texts.flags(_MAY_CLOSE_LETTER)[1:-1]
        & is_punct[2:]
    )
    return is_boundary
