"""Tests for the pipeline from raw documents to token ids. The junk text is synthetic."""

import pytest

import corpus_pipeline
from ludorank.sources.folders import materialize
from tests.compare import collect_rows, read_stored_rows
from tests.llm import brute_force as plain
from tests.llm.corpora import make_corpus, make_dirty_rows


@pytest.mark.parametrize("make_rows", [make_dirty_rows, list], ids=["untidy", "empty"])
def test_stages_handle_dirty_or_empty_input_and_preserve_schema(
    spark, sample_dir, make_rows
):
    docs_df = make_corpus(spark, make_rows())
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filters:
        filtered_df = materialize(stage(spark, docs_df, sample_dir))
        assert filtered_df.dtypes == docs_df.dtypes and filtered_df.count() <= len(
            make_rows()
        )
    decoded = [
        row["text"] for row in collect_rows(tokenize(spark, docs_df, sample_dir))
    ]
    assert sorted(decoded) == sorted(text or "" for _, text in make_rows())


def test_pipeline_removes_injected_bad_documents(spark, sample_dir, tmp_path):
    items = [tuple(row.values()) for row in read_stored_rows(sample_dir, "benchmark")]
    high_quality_ids = {
        row["doc_id"]
        for row in read_stored_rows(sample_dir, "labels")
        if row["quality"]
    }
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]
    clean_rows = [
        (row["doc_id"], row["text"])
        for row in plain.deduplicate_lines(rows, 2, 24)
        if row["doc_id"] in high_quality_ids
        and row["n_new"] == row["n_lines"] > 3
        and not plain.measure_contamination(row["text"], items, 10)["n_hit"]
    ]
    first, second = sorted((text for _, text in clean_rows), key=len)[-6:-4]
    reversed_text = "\n".join(
        " ".join(line.split()[::-1]) + "." for line in second.split("\n")
    )
    injected_texts = {
        "junk": "".join(f"{word.upper()}!!$$$ " for word in second.split()),
        "same lines": "\n".join(
            f"{line}." for line in first.split("\n") if len(line) >= 24
        ),
        "same words": first.replace("\n", " ")
        .replace(". ", ".\n", 2)
        .replace(" ", "  ", 3),
        "benchmark": f"{reversed_text}\n{reversed_text[:60]} {items[0][1]}",
    }
    injected_rows = list(enumerate(injected_texts.values(), 10_000))
    make_corpus(spark, rows + injected_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for table in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / table).symlink_to(f"{sample_dir}/{table}")

    result = {
        row["doc_id"]: row
        for row in collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
    }
    assert [
        name for doc_id, name in enumerate(injected_texts, 10_000) if doc_id in result
    ] == []
    assert len(clean_rows) > 10
    assert all(result[doc_id]["text"] == text for doc_id, text in clean_rows)
    assert all(len(row["token_ids"]) == row["n_tokens"] for row in result.values())
