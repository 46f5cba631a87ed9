"""Tests for detecting benchmark contamination in documents."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from ludorank.llm import decontamination, queries
from ludorank.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows, read_stored_rows
from tests.llm import brute_force as plain
from tests.llm.corpora import make_corpus, generate_text, make_dirty_rows

BENCHMARK_ITEMS = [
    (10, generate_text("passage", 60).replace(" ", ", ", 7)),
    (9, "Before " + " ".join(generate_text("base", 150).split()[20:75]) + " after"),
    (9, "la " * 12),
    (2, " ".join(generate_text("base", 150).split()[70:79]) + " only nine words match"),
    (3, "TWO words"),
    (4, "one two"),
    (5, " ".join(generate_text("base", 150).split()[72:90])),
    (None, "one"),
    (6, None),
    (7, " ... "),
]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def assert_contamination_matches(result_df, rows, items):
    expected = [
        {"doc_id": doc_id} | plain.measure_contamination(text, items, 10)
        for doc_id, text in rows
    ]
    with_length_df = result_df.withColumn("longest", col("longest_match.n_words"))
    assert_same_rows(with_length_df.drop("longest_match"), expected)


def test_contamination_matches_brute_force(spark, rows):
    result_df = decontamination.find_contamination(
        make_corpus(spark, rows), make_benchmark(spark)
    )
    assert_contamination_matches(result_df, rows, BENCHMARK_ITEMS)


def test_multi_block_benchmark_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", 600)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 9_000)
    result_df = decontamination.find_contamination(
        make_corpus(spark, make_dirty_rows()), make_benchmark(spark)
    )
    assert_contamination_matches(result_df, make_dirty_rows(), BENCHMARK_ITEMS)


def test_longest_match_has_document_and_benchmark_offsets(spark):
    docs_df = make_corpus(spark, [(1, "b c x x c d e f")])
    benchmark_df = make_benchmark(spark, [(7, "a b c d e")])
    result = decontamination.find_contamination(docs_df, benchmark_df, window=2).first()
    assert tuple(result.longest_match) == (3, 4, "7", 2)
    assert list(map(tuple, result.spans)) == [(0, 2), (4, 7)]


@pytest.mark.parametrize("items", [BENCHMARK_ITEMS, []], ids=["items", "no items"])
def test_filter_keeps_clean_rows_and_preserves_columns(spark, items):
    docs_df = make_corpus(spark, make_dirty_rows())
    base_row = docs_df.first().asDict()
    expected = [
        base_row | {"doc_id": doc_id, "text": text}
        for doc_id, text in make_dirty_rows()
        if not plain.measure_contamination(text, items, 10)["n_hit"]
    ]
    filtered_df = decontamination.drop_contaminated(
        docs_df, make_benchmark(spark, items)
    )
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df, expected)


def test_report_matches_brute_force_on_sample(spark, sample_dir):
    items = [tuple(row.values()) for row in read_stored_rows(sample_dir, "benchmark")]
    expected = []
    for row in read_stored_rows(sample_dir, "documents"):
        metrics = plain.measure_contamination(row["text"], items, 10)
        digest = sha256(",".join(metrics["item_ids"]).encode()).hexdigest()
        summary = {
            "n_items": len(metrics["item_ids"]),
            "contaminated": metrics["n_hit"] > 0,
        }
        summary |= {"items_sha256": digest, "longest_match_words": metrics["longest"]}
        expected.append(row | metrics | summary)
    assert any(row["contaminated"] for row in expected)
    report_df = queries.benchmark_overlap(spark, sample_dir)
    assert_same_rows(report_df.drop("longest_match_start"), expected)
