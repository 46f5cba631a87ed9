"""Tests for BM25 search with block-max pruning."""

import numpy as np

from ludorank.llm import queries
from ludorank.llm.common.text import Texts
from ludorank.llm.search import bm25, wand
from ludorank.llm.search.postings import TermCounts, build_shard
from ludorank.sources.tables import create_small_dataframe
from ludorank.statements import load_duckdb_statement
from tests.compare import assert_same_rows, assert_same_table, run_sql
from tests.llm import brute_force as plain
from tests.llm.corpora import make_corpus, generate_text

QUERY_SCHEMA = "query_id bigint, text string"
SEARCH_QUERIES = [
    (1, generate_text("base", 150)),
    (2, "ONE"),
    (3, "unheard"),
    (4, None),
    (5, ""),
    (6, "ka, ka lo"),
]


def test_search_across_shards_and_blocks_matches_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(bm25, "MAX_SHARD_DOCS", 16)
    monkeypatch.setattr(bm25, "SHARDS_PER_PILOT", 2)
    monkeypatch.setattr(bm25, "QUERY_BLOCK_BYTES", 1_200)
    monkeypatch.setattr(wand, "BLOCK_DOCS", 4)
    monkeypatch.setattr(wand, "LONG_LISTS", 20)
    monkeypatch.setattr(wand, "QUERIES_PER_SWEEP", 2)
    result_df = bm25.Bm25Index(make_corpus(spark, rows)).search(
        create_small_dataframe(spark, SEARCH_QUERIES, QUERY_SCHEMA), 3
    )
    assert_same_rows(result_df, plain.bm25_top_k(rows, SEARCH_QUERIES, 3))


def test_search_handles_null_ids_duplicate_ids_and_no_queries(spark):
    rows = [(3, "a b"), (2, "a b"), (1, "b c")]
    query_rows = [(None, "a"), (8, "c"), (8, "c")]
    index = bm25.Bm25Index(make_corpus(spark, rows))
    results = (
        index.search(create_small_dataframe(spark, query_rows, QUERY_SCHEMA), 1)
        .drop("score")
        .collect()
    )
    assert sorted(map(tuple, results), key=repr) == [(8, 1, 1), (8, 1, 1), (None, 1, 2)]
    assert index.search(create_small_dataframe(spark, [], QUERY_SCHEMA)).count() == 0


def test_selective_query_prunes_most_blocks_and_returns_exact_top_k():
    rows = [
        (i, generate_text(i, 30 + i % 20) + " rarity" * (i % 499 == 0))
        for i in range(8_000)
    ]
    terms = TermCounts.of(Texts.from_list([b"rarity ka lo"])).terms
    texts = [text.encode() for _, text in rows]
    term_counts = TermCounts.of(Texts.from_list(texts))
    doc_freqs = np.bincount(term_counts.term_no)[
        np.searchsorted(term_counts.terms, terms)
    ]
    weights = wand.Bm25Params.idf(doc_freqs, len(rows))
    query_batch = wand.Queries(terms, weights, np.arange(3), np.array([0, 3]))
    top_k = wand.TopK(query_batch, wand.Results.empty(1, 2))
    for start in range(0, len(rows), 2_000):
        shard = build_shard(
            np.arange(2_000) + start, Texts.from_list(texts[start : start + 2_000])
        )
        top_k.search(
            wand.BlockMaxIndex(
                shard, wand.Bm25Params(), term_counts.counts.sum() / len(rows)
            )
        )
    expected = plain.bm25_top_k(rows, [(0, "rarity ka lo")], 2)
    assert top_k.doc_keys[0].tolist() == [row["doc_id"] for row in expected]
    assert top_k.blocks_scored < top_k.blocks_seen / 2


def test_report_matches_duckdb(spark, sample_dir):
    expected = run_sql(load_duckdb_statement("best_bm25_matches"), sample_dir)
    assert_same_table(queries.most_relevant_documents(spark, sample_dir), expected)
