"""Flat NumPy representations of text bytes, words and hashes. This code runs on executors."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Translation tables that map each byte to 1 if it can be part of a word, and to 0 otherwise.
NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))

# Odd-valued constants from the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class Texts(NamedTuple):
    """Concatenated UTF-8 texts, where text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array) -> Texts:
        """Build from an Arrow string or binary column, treating nulls as empty texts."""
        values = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    @classmethod
    def from_list(cls, texts: list[bytes]) -> Texts:
        return cls(
            b"".join(texts),
            lengths_to_bounds(np.fromiter(map(len, texts), np.int64, len(texts))),
        )

    @property
    def size(self) -> int:
        """The number of texts."""
        return len(self.bounds) - 1

    @property
    def octets(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def lowered(self) -> Texts:
        """Return a copy with only the ASCII letters lowercased."""
        return Texts(self.data.lower(), self.bounds)

    def flags(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that the translation table maps to 1."""
        return np.frombuffer(self.data.translate(table), bool)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), self.size, buffers)


class Words:
    """Tokenized texts with consecutively indexed words; text `i` starts at word `bounds[i]`."""

    def __init__(self, texts: Texts, word_byte_table: bytes):
        self.texts = texts
        self._inside = texts.flags(word_byte_table)
        continues_word = np.zeros(len(self._inside) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[texts.bounds] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their zero-based codes and the vocabulary."""
        word_bytes = self.texts.octets[self._inside].tobytes()
        encoded = (
            Texts(word_bytes, lengths_to_bounds(self.ends - self.starts))
            .to_arrow()
            .dictionary_encode()
        )
        return encoded.indices.to_numpy(), encoded.dictionary

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        padded = self.texts.data + bytes(8)
        chunks = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_words = np.flatnonzero(sizes > 8)
        n_tail_chunks = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_chunks)
        offset = 8 * concat_ranges(np.ones_like(long_words), n_tail_chunks)
        tail_chunks = chunks[self.starts[word_idx] + offset]
        tail_chunks &= _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - offset, 8)]
        np.add.at(
            hashes,
            word_idx,
            mix64(mix64(tail_chunks) + offset.view(np.uint64) * _GOLDEN_RATIO_64),
        )
        return mix64(hashes + sizes.view(np.uint64) * _GOLDEN_RATIO_64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values that mixes all bits evenly."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each full sliding window of `length` symbols."""
    hashes = symbols.astype(np.uint64, copy=False)
    hashed_length = 1
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        shifted = hashes[step:]
        hashes = hashes[:-step] * _GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(29)
        hashes += shifted
        hashes *= _MIX_MULTIPLIERS[0]
        hashed_length += step
    return hashes


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in a flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def parent_indices_at(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Compute `parent_indices(bounds)[positions]` by binary search; best for a few positions."""
    return np.searchsorted(bounds, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    bounds = lengths_to_bounds(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(bounds[-1])
    return indices


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Return the start of each window of `length` elements that fits within a single list."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - length + 1, 0))


def sort_with_indices(keys: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return non-negative 64-bit keys in ascending order, along with their stable argsort."""
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 64:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Sorting keys with their index packed into the low bits is several times faster than argsort.
    packed = keys.view(np.uint64) << np.uint64(index_bits)
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & np.uint64((1 << index_bits) - 1)).view(np.int64)
    packed >>= np.uint64(index_bits)
    return packed.view(keys.dtype), order
