"""Block-max WAND, vectorized over a batch of queries. Runs on executors.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011), with
blocks aligned by document across posting lists, as in Dimopoulos, Nepomnyachiy and Suel (2013).

Documents are visited in order, one block at a time. A document is a pivot for a query if the block
maxima of the query's long posting lists, plus its own postings in the short lists, reach the
query's current k-th best score. A block without a pivot is skipped, so its long-list postings,
which dominate query cost, are never read. Blocks with a pivot are scored in full, and every result
raises the pruning threshold for subsequent blocks and shards.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ludorank.functions.arrays import top_k_per_group, chunk_by_size
from ludorank.llm.common.text import lengths_to_bounds, parent_indices, concat_ranges
from ludorank.llm.search.postings import Shard

BLOCK_DOCS = 128
LONG_LISTS = 256
QUERIES_PER_SWEEP = 512
POSTINGS_PER_STEP = 1 << 16

# Scores are rounded to this many decimals, so that summation order cannot affect tie-breaking.
SCORE_DECIMALS = 6


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: term frequency saturation (`k1`) and document length normalization (`b`)."""

    k1: float = 1.2
    b: float = 0.75

    def impacts(self, counts: np.ndarray, relative_lengths: np.ndarray) -> np.ndarray:
        length_norm = self.k1 * (1 - self.b + self.b * relative_lengths)
        return counts * (self.k1 + 1) / (counts + length_norm)

    @staticmethod
    def idf(doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        return np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))


class Queries(NamedTuple):
    """Sorted terms, their weights, and the concatenated term indices of all queries."""

    terms: np.ndarray
    weights: np.ndarray
    term_no: np.ndarray
    bounds: np.ndarray


class Results(NamedTuple):
    """Top-k documents in rank order, one row per query; empty slots have a negative score."""

    scores: np.ndarray
    doc_keys: np.ndarray

    @classmethod
    def empty(cls, n_queries: int, k: int) -> Results:
        return cls(np.full((n_queries, k), -1.0), np.zeros((n_queries, k), np.int64))


class BlockMaxIndex:
    """A shard with precomputed impact scores and its longest posting lists split into blocks."""

    def __init__(self, shard: Shard, scoring: Bm25Params, avg_doc_length: float):
        self.terms = shard.terms
        self.docs = shard.docs.astype(np.int64)
        self.list_sizes = shard.list_sizes.astype(np.int64)
        self.list_starts = lengths_to_bounds(self.list_sizes)[:-1]
        self.impacts = scoring.impacts(
            shard.counts, (shard.lengths / avg_doc_length)[self.docs]
        )
        padded_keys = np.pad(shard.doc_keys, (0, -len(shard.doc_keys) % BLOCK_DOCS))
        self.doc_keys = padded_keys.reshape(-1, BLOCK_DOCS)

        long_lists = np.argsort(-self.list_sizes)[:LONG_LISTS]
        self.long_no = np.full(len(self.terms), -1)
        self.long_no[long_lists] = np.arange(len(long_lists))
        postings = concat_ranges(
            self.list_starts[long_lists], self.list_sizes[long_lists]
        )
        columns = np.repeat(np.arange(len(long_lists)), self.list_sizes[long_lists])
        impacts = np.zeros((len(padded_keys), len(long_lists)))
        impacts[self.docs[postings], columns] = self.impacts[postings]
        self.blocks = impacts.reshape(*self.doc_keys.shape, len(long_lists))
        self.block_maxima = self.blocks.max(axis=1)

    def short_list_scores(
        self,
        n_queries: int,
        query_no: np.ndarray,
        list_no: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Sum weighted posting lists into partial scores indexed by query, block and document."""
        scores = np.zeros(n_queries * self.doc_keys.size)
        sizes = self.list_sizes[list_no]
        for chunk in chunk_by_size(sizes, POSTINGS_PER_STEP):
            postings = concat_ranges(self.list_starts[list_no[chunk]], sizes[chunk])
            flat_indices = self.docs[postings]
            contributions = self.impacts[postings]
            flat_indices += np.repeat(
                query_no[chunk] * self.doc_keys.size, sizes[chunk]
            )
            # Multiply in place: `add.at` is ten times slower on the dtype of an unpickled array.
            contributions *= np.repeat(weights[chunk], sizes[chunk])
            np.add.at(scores, flat_indices, contributions)
        return scores.reshape(n_queries, *self.doc_keys.shape)


class TopK:
    """Tracks the running top-k documents per query, seeded with results from other shards."""

    def __init__(self, queries: Queries, start: Results):
        self._queries = queries
        self._k = start.scores.shape[1]
        self.scores = start.scores.copy()
        self.doc_keys = start.doc_keys.copy()
        self.is_new = np.zeros(self.scores.shape, bool)
        self.blocks_seen = self.blocks_scored = 0

    def search(self, index: BlockMaxIndex) -> None:
        """Search one shard and merge its matches into the running top k."""
        queries = self._queries
        if not len(index.terms):
            return
        positions = np.minimum(
            np.searchsorted(index.terms, queries.terms), len(index.terms) - 1
        )
        term_to_list = np.where(index.terms[positions] == queries.terms, positions, -1)
        for query_offset in range(0, len(self.scores), QUERIES_PER_SWEEP):
            bounds = queries.bounds[query_offset : query_offset + QUERIES_PER_SWEEP + 1]
            term_no = queries.term_no[bounds[0] : bounds[-1]]
            query_no = parent_indices(bounds)
            list_no = term_to_list[term_no]
            weights = queries.weights[term_no]
            long_no = np.where(list_no >= 0, index.long_no[list_no], -1)
            is_long = long_no >= 0
            is_short = (long_no < 0) & (list_no >= 0)
            long_weights = np.zeros((len(bounds) - 1, index.block_maxima.shape[1]))
            long_weights[query_no[is_long], long_no[is_long]] = weights[is_long]
            short_scores = index.short_list_scores(
                len(long_weights),
                query_no[is_short],
                list_no[is_short],
                weights[is_short],
            )
            self._sweep(index, query_offset, long_weights, short_scores)

    def _sweep(
        self,
        index: BlockMaxIndex,
        query_offset: int,
        long_weights: np.ndarray,
        short_scores: np.ndarray,
    ) -> None:
        upper_bounds = long_weights @ index.block_maxima.T + short_scores.max(axis=2)
        kth_best = self.scores[query_offset : query_offset + len(long_weights), -1]
        for block, upper_bound in enumerate(upper_bounds.T):
            # Scores just below the k-th best may round up to it and win the tie-break.
            thresholds = np.maximum(kth_best - 10.0**-SCORE_DECIMALS, 0)
            active = np.flatnonzero(upper_bound > thresholds)
            scores = (
                long_weights[active] @ index.blocks[block].T
                + short_scores[active, block]
            )
            rows, docs = np.nonzero(scores > thresholds[active, None])
            if len(rows):
                self._offer(
                    query_offset + active[rows],
                    index.doc_keys[block, docs],
                    scores[rows, docs],
                )
            self.blocks_seen += len(upper_bound)
            self.blocks_scored += len(active)

    def _offer(
        self, query_no: np.ndarray, doc_keys: np.ndarray, scores: np.ndarray
    ) -> None:
        affected = np.unique(query_no)
        is_new = np.concatenate(
            [np.ones(len(query_no), bool), self.is_new[affected].ravel()]
        )
        query_no = np.concatenate([query_no, np.repeat(affected, self._k)])
        doc_keys = np.concatenate([doc_keys, self.doc_keys[affected].ravel()])
        scores = np.concatenate(
            [scores.round(SCORE_DECIMALS), self.scores[affected].ravel()]
        )
        top_indices = top_k_per_group(query_no, scores, doc_keys, self._k).reshape(
            -1, self._k
        )
        self.scores[affected], self.doc_keys[affected] = (
            scores[top_indices],
            doc_keys[top_indices],
        )
        self.is_new[affected] = is_new[top_indices]
