"""Build the inverted index for one shard of documents. Runs on executors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ludorank.functions.arrays import run_lengths
from ludorank.llm.common.text import (
    ALPHANUMERIC,
    Texts,
    Words,
    parent_indices,
    sort_with_indices,
)

# A shard is stored as one row, with each of these arrays as a binary column.
FIELD_TYPES = {
    "doc_keys": "<i8",
    "lengths": "<i4",
    "terms": "<i8",
    "list_sizes": "<u2",
    "docs": "<u2",
    "counts": "<i4",
}
MAX_SHARD_DOCS = 4096


class Shard(NamedTuple):
    """Document keys and lengths, sorted terms, and a posting list (`docs`, `counts`) per term."""

    doc_keys: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    list_sizes: np.ndarray
    docs: np.ndarray
    counts: np.ndarray


class TermCounts(NamedTuple):
    """Sorted term hashes and sparse per-text term frequencies for a batch of texts."""

    terms: np.ndarray
    text_no: np.ndarray
    term_no: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> TermCounts:
        words = Words(texts.lowered(), ALPHANUMERIC)
        terms, term_no = np.unique(
            words.fingerprints().view(np.int64), return_inverse=True
        )
        pairs = np.sort(parent_indices(words.bounds) << 32 | term_no)
        run_starts, counts = run_lengths(pairs)
        return cls(
            terms, pairs[run_starts] >> 32, pairs[run_starts] & 0xFFFFFFFF, counts
        )


def build_shard(doc_keys: np.ndarray, texts: Texts) -> Shard:
    """Index a batch of texts, reordering them so that similar documents share blocks.

    Texts with the same most frequent term tend to share a language and content type. Clustering
    them keeps block maxima low for unrelated queries.
    """
    terms, text_no, term_no, counts = TermCounts.of(texts)
    lengths = np.bincount(text_no, counts, texts.size)
    top_terms = np.zeros(texts.size, np.int64)
    np.maximum.at(top_terms, text_no, counts << 32 | term_no)
    order = np.lexsort([lengths, top_terms & 0xFFFFFFFF])
    docs = np.argsort(order)[text_no]
    _, by_term = sort_with_indices(term_no << 16 | docs, len(terms).bit_length() + 16)
    list_sizes = np.bincount(term_no, minlength=len(terms))
    return Shard(
        doc_keys[order],
        lengths[order],
        terms,
        list_sizes,
        docs[by_term],
        counts[by_term],
    )


def read_shard_field(batch: pa.RecordBatch, row: int, name: str) -> np.ndarray:
    """Deserialize one array field of a stored shard."""
    return np.frombuffer(batch[name][row].as_py(), FIELD_TYPES[name])
