"""Exact top-k BM25 retrieval for a set of queries.

Each corpus partition is indexed locally into size-bounded shards, so neither texts nor postings are
shuffled. Queries are broadcast in size-bounded blocks. Every shard scores with global corpus
statistics, so merging the per-task results gives the exact global top k. A sample of pilot shards
is searched first. Their merged results set the score threshold for the remaining shards, which can
then prune more blocks and return only the results that beat it.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. They are
compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, size, xxhash64

from ludorank.functions.arrays import flatten_lists, to_list_array
from ludorank.llm.common.batches import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    text_slices,
)
from ludorank.llm.common.blocks import collect_in_blocks
from ludorank.llm.common.corpus import KeyedCorpus
from ludorank.llm.common.text import Texts, lengths_to_bounds
from ludorank.llm.search.postings import (
    FIELD_TYPES,
    MAX_SHARD_DOCS,
    Shard,
    TermCounts,
    build_shard,
    read_shard_field,
)
from ludorank.llm.search.wand import BlockMaxIndex, Bm25Params, Queries, Results, TopK
from ludorank.operators.ordering import top_k_per_group
from ludorank.operators.parallel import broadcast_with_code
from ludorank.operators.sizing import cores
from ludorank.sources.folders import materialize, allocate_scratch_folder

SHARD_BYTES = 8 << 20
SHARDS_PER_PILOT = 8
QUERY_BLOCK_BYTES = 24 << 20

_SHARD_SCHEMA = ", ".join(
    ["n_docs int, n_words bigint", *(f"{field} binary" for field in FIELD_TYPES)]
)
_SHARD_WRITE_OPTIONS = {
    "parquet.block.size": 1 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


class Bm25Index:
    """An inverted index over all rows of `docs`, written to scratch space for repeated searches.

    Null and empty texts count towards the corpus statistics but never match. Duplicate rows are
    indexed as separate documents. IDs may be null or duplicated; other columns are ignored.
    """

    def __init__(self, docs: DataFrame):
        self._spark = docs.sparkSession
        self._corpus = KeyedCorpus(docs.select("doc_id", "text"))
        path = allocate_scratch_folder(self._spark).path
        shards = map_batches(self._corpus.rows, _index_shards, _SHARD_SCHEMA)
        shards = shards.withColumn(
            "is_pilot", xxhash64("doc_keys") % SHARDS_PER_PILOT == 0
        )
        shards.write.options(**_SHARD_WRITE_OPTIONS).parquet(path)
        self._shards = self._spark.read.schema(shards.schema).parquet(path)
        totals = self._shards.agg(F.sum("n_docs"), F.sum("n_words")).fillna(0)
        self.n_docs, self.n_words = totals.first()
        shard_terms = self._shards.select("terms", "list_sizes")
        by_term = map_batches(
            shard_terms, _read_posting_list_sizes, "term bigint, n_docs bigint"
        ).groupBy("term")
        self._doc_counts = materialize(by_term.agg(F.sum("n_docs").alias("n_docs")))

    def search(
        self, queries: DataFrame, k: int = 10, scoring: Bm25Params = Bm25Params()
    ) -> DataFrame:
        """Return `query_id`, `rank`, `doc_id` and `score` for the top `k` matches per query `text`.

        Query terms are deduplicated, and a match must contain at least one of them. Ties are broken
        by ascending ID, nulls last. A query with no terms returns no rows, and duplicate queries
        each get their own results.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        keyed_queries = KeyedCorpus(
            queries.select(col("query_id").alias("doc_id"), "text")
        )
        terms = map_texts(
            keyed_queries.rows,
            _distinct_terms,
            "terms array<bigint>",
            carry=["doc_key"],
        )
        terms = materialize(
            terms.select(col("doc.doc_key").alias("query_key"), "terms")
        )
        query_bytes = 8 * size("terms").cast("bigint") + 16 * k
        blocks = collect_in_blocks(
            terms, query_bytes, QUERY_BLOCK_BYTES, order=["query_key"]
        )
        hits = reduce(
            DataFrame.union, (self._search(block.rows, k, scoring) for block in blocks)
        )
        hits = self._corpus.with_id_of(hits, "doc_key", "doc_id", spread_by="query_key")
        hits = keyed_queries.with_id_of(hits, "query_key", "query_id", spread_by="rank")
        return hits.select("query_id", "rank", "doc_id", "score")

    def _search(self, block: pa.Table, k: int, scoring: Bm25Params) -> DataFrame:
        block = block.sort_by("query_key")
        query_keys, (n_terms, all_terms) = block["query_key"].to_numpy(), flatten_lists(
            block["terms"]
        )
        terms, term_no = np.unique(all_terms.to_numpy(), return_inverse=True)
        weights = scoring.idf(self._document_counts(terms), self.n_docs)
        queries = Queries(
            terms, weights, term_no.astype(np.int32), lengths_to_bounds(n_terms)
        )
        avg_doc_length = max(self.n_words, 1) / max(self.n_docs, 1)

        def retrieve_top_k(
            shards: DataFrame, thresholds: Results, *prior_hits: DataFrame
        ) -> DataFrame:
            queries_bc = broadcast_with_code(
                self._spark, (query_keys, queries, thresholds)
            )
            hits = map_batches(
                shards,
                lambda batches: _search_shards(
                    batches, *queries_bc.value, scoring, avg_doc_length
                ),
                "query_key bigint, doc_key bigint, score double",
            )
            hits = reduce(DataFrame.union, (df.drop("rank") for df in prior_hits), hits)
            top_hits = materialize(
                top_k_per_group(hits, ["query_key"], [desc("score"), "doc_key"], k)
            )
            queries_bc.destroy()
            return top_hits

        thresholds = Results.empty(len(block), k)
        is_pilot = col("is_pilot")
        pilot_hits = retrieve_top_k(
            self._shards.filter(is_pilot).coalesce(cores(self._spark)), thresholds
        )
        pilot_table = pilot_hits.toArrow()
        indices = (
            np.searchsorted(query_keys, pilot_table["query_key"]),
            pilot_table["rank"].to_numpy() - 1,
        )
        thresholds.scores[indices], thresholds.doc_keys[indices] = (
            pilot_table["score"],
            pilot_table["doc_key"],
        )
        return retrieve_top_k(self._shards.filter(~is_pilot), thresholds, pilot_hits)

    def _document_counts(self, terms: np.ndarray) -> np.ndarray:
        """Return the corpus-wide document frequency of each term. `terms` must be ascending."""
        query_terms = broadcast(self._spark.createDataFrame(pa.table({"term": terms})))
        matched = self._doc_counts.join(query_terms, "term").toArrow()
        doc_freqs = np.zeros(len(terms))
        doc_freqs[np.searchsorted(terms, matched["term"])] = matched["n_docs"]
        return doc_freqs


def _search_shards(
    batches: Batches,
    query_keys: np.ndarray,
    queries: Queries,
    thresholds: Results,
    scoring: Bm25Params,
    avg_doc_length: float,
) -> Iterator[Columns]:
    top_k = TopK(queries, thresholds)
    for batch in batches:
        for row in range(len(batch)):
            shard = Shard(
                *(read_shard_field(batch, row, name) for name in Shard._fields)
            )
            top_k.search(BlockMaxIndex(shard, scoring, avg_doc_length))
    new_indices = np.nonzero(top_k.is_new)
    yield query_keys[new_indices[0]], top_k.doc_keys[new_indices], top_k.scores[
        new_indices
    ]


def _read_posting_list_sizes(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for row in range(len(batch)):
            yield read_shard_field(batch, row, "terms"), read_shard_field(
                batch, row, "list_sizes"
            )


def _index_shards(batches: Batches) -> Iterator[Columns]:
    for batch, texts in text_slices(batches, SHARD_BYTES, MAX_SHARD_DOCS):
        shard = build_shard(batch["doc_key"].to_numpy(), texts)
        fields = [
            getattr(shard, name).astype(dtype).tobytes()
            for name, dtype in FIELD_TYPES.items()
        ]
        yield [[value] for value in (texts.size, int(shard.lengths.sum()), *fields)]


def _distinct_terms(texts: Texts) -> Columns:
    counts = TermCounts.of(texts)
    return [
        to_list_array(
            np.bincount(counts.text_no, minlength=texts.size),
            counts.terms[counts.term_no],
        )
    ]
