"""Tests for removing near-duplicate lines."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, concat, lit, md5

from ludorank.llm import queries
from ludorank.llm.lines import dedup
from ludorank.llm.lines.edit_distance import (
    MAX_EDITS,
    parity_sketch,
    within_edit_distance,
)
from ludorank.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows, get_physical_plan, read_stored_rows
from tests.llm import brute_force as plain
from tests.llm.corpora import make_corpus, make_dirty_rows


def add_typos(text, rng, n_edits):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def test_bit_parallel_edit_distance_matches_brute_force(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab😀", k=rng.randint(0, 50))) for _ in range(1_000)]
    pairs = [(text, add_typos(text, rng, rng.randint(0, 7))) for text in texts]
    a = col("a")
    b = col("b")
    limits = range(MAX_EDITS + 1)
    hamming_distance = bit_count(parity_sketch(a).bitwiseXOR(parity_sketch(b)))
    match_cols = [within_edit_distance(a, b, max_edits) for max_edits in limits]
    pairs_df = create_small_dataframe(spark, pairs, "a string, b string")
    for first, second, n_flipped, *matches in pairs_df.select(
        a, b, hamming_distance, *match_cols
    ).collect():
        assert matches == [
            plain.is_within_edit_distance(first, second, max_edits)
            for max_edits in limits
        ]
        assert not any(matches) or n_flipped <= 2 * matches.index(True)


def test_dedup_lines_matches_brute_force(spark, rows):
    assert_same_rows(
        dedup.dedup_lines(make_corpus(spark, rows)),
        plain.deduplicate_lines(rows, 2, 24),
    )


@pytest.mark.parametrize("split_above", [8, dedup.SPLIT_ABOVE_LINES])
@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_tiling_near_duplicate_clusters_preserves_matches(
    spark, monkeypatch, max_edits, split_above
):
    monkeypatch.setattr(dedup, "SPLIT_ABOVE_LINES", split_above)
    monkeypatch.setattr(dedup, "BLOCK_LINES", 6)
    monkeypatch.setattr(dedup, "SKETCH_ABOVE_LINES", 4)
    rng = random.Random(max_edits)
    base_lines = ["".join(rng.choices("abcdé ", k=length)) for length in range(18, 52)]
    lines = [
        add_typos(rng.choice(base_lines), rng, rng.randint(1, 4)) for _ in range(600)
    ]
    rows = [(i, "\n".join(lines[i::40])) for i in range(40)]
    expected = plain.deduplicate_lines(rows, max_edits, 20)
    assert sum(row["n_near_copies"] for row in expected) > 30
    assert_same_rows(
        dedup.dedup_lines(make_corpus(spark, rows), max_edits, 20), expected
    )


def test_split_hot_keys_reduces_candidate_pairs_for_templated_lines(spark):
    line = concat(lit("This page was rendered for the session "), md5(F.bin("id")))
    skewed_df = spark.range(5_000).select(lit(0).alias("key"), line.alias("line"))
    key_counts_df = dedup.split_hot_keys(skewed_df, 2).groupBy("key").count()
    n_pairs = key_counts_df.agg(F.sum(col("count") * (col("count") - 1))).first()[0]
    assert n_pairs < 5_000**2 / 1_000


def test_long_lines_are_compared_without_truncation(spark):
    line = "".join(random.Random(2).choices("abcdé ", k=100_000))
    rows = [(1, line), (2, "x" + line + "x"), (3, "yy" + line + "y")]
    result_df = dedup.dedup_lines(make_corpus(spark, rows)).select(
        "doc_id", "n_near_copies"
    )
    assert dict(result_df.collect()) == {1: 0, 2: 1, 3: 0}


def test_filter_preserves_columns_and_drops_only_emptied_documents(spark):
    docs_df = make_corpus(spark, make_dirty_rows())
    deduped_df = dedup.drop_duplicate_lines(docs_df)
    base_row = docs_df.first().asDict()
    expected = [
        base_row | {"doc_id": row["doc_id"], "text": row["text"]}
        for row in plain.deduplicate_lines(make_dirty_rows(), 2, 24)
        if row["n_new"] or not row["n_lines"]
    ]
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df, expected)


def test_report_matches_brute_force_without_python_udfs(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]
    report_df = queries.deduplicated_lines(spark, sample_dir)
    assert not any(
        node in get_physical_plan(report_df) for node in ("Python", "Arrow", "Pandas")
    )
    assert_same_rows(report_df, plain.deduplicate_lines(rows, 2, 24))
