"""Queries that run each corpus operator on a data folder's `documents` and return a compact report.

Texts and token lists are reported as digests so that runs can be compared cheaply.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from ludorank.functions.arrays import flatten_lists
from ludorank.llm.common.batches import Batches, Columns, map_batches
from ludorank.llm.common.corpus import read_benchmark, read_documents, read_labels
from ludorank.llm.decontamination import find_contamination
from ludorank.llm.jaccard.join import jaccard_join
from ludorank.llm.licenses.scan import scan_licenses
from ludorank.llm.licenses.templates import BASE_PHRASES, NOTICES
from ludorank.llm.lines.dedup import dedup_lines
from ludorank.llm.quality import classifier
from ludorank.llm.repeats.removal import remove_repeated_bytes, remove_repeated_words
from ludorank.llm.search.bm25 import Bm25Index
from ludorank.llm.tokens.byte_bpe import encode_documents
from ludorank.llm.tokens.encoder import vocabulary_path
from ludorank.llm.tokens.store import TokenStore
from ludorank.sources.folders import materialize, resolve_output_folder

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
QUERY_ID_STEP = 50


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (3-word shingles, Jaccard >= 0.9)."""
    return jaccard_join(
        read_documents(spark, data_dir), shingle_words=3, min_similarity=0.9
    )


def repeated_word_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word passages that occur more than once and summarize each cleaned document."""
    cleaned_df = remove_repeated_words(read_documents(spark, data_dir), min_words=35)
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_words", "n_removed", digest)


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once and summarize each cleaned document."""
    return remove_repeated_bytes(read_documents(spark, data_dir), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within two edits of an earlier line and return every document."""
    return dedup_lines(read_documents(spark, data_dir))


def most_relevant_documents(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the top `k` documents by BM25, using the full text of every 50th ID as a query."""
    docs = read_documents(spark, data_dir)
    queries_df = docs.filter(col("doc_id") % QUERY_ID_STEP == 0)
    return Bm25Index(docs).search(
        queries_df.select(col("doc_id").alias("query_id"), "text"), k
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and its first and last base phrase match offsets."""
    scanned_df = scan_licenses(read_documents(spark, data_dir), BASE_PHRASES + NOTICES)
    base_matches = F.filter("matches", lambda match: match.template < len(BASE_PHRASES))
    return scanned_df.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _format_labels("base.label").alias("base_labels"),
        _format_labels("matches.label").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    max_training_rows: int = classifier.MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return each document's quality score, predicted label and whether it was held out."""
    features_df = materialize(
        classifier.extract_features(read_documents(spark, data_dir))
    )
    model = classifier.fit_quality_model(
        features_df, read_labels(spark, data_dir), max_training_rows
    )
    return classifier.score_features(features_df, model).select(
        "doc_id",
        classifier.is_held_out().alias("held_out"),
        "score",
        (col("score") >= classifier.MIN_SCORE).cast("int").alias("predicted"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's byte-level BPE token IDs and their decoded text."""
    ranks_path = vocabulary_path(BYTE_RANKS_FILE, tokenizer_dir)
    encoded_df = encode_documents(
        read_documents(spark, data_dir), ranks_path, ["packed_ids", "decoded"]
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back and summarize each document."""
    store = TokenStore(resolve_output_folder(spark, out_dir) / "token_store").write(
        read_documents(spark, data_dir),
        vocabulary_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        END_OF_DOCUMENT,
        by_words=True,
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_batches(store.read(), _with_checksums, schema)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are in benchmark 10-grams, and which items match."""
    contamination_df = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        col("longest_match.n_words").alias("longest_match_words"),
        col("longest_match.start").alias("longest_match_start"),
    )


def _format_labels(labels_col: str) -> Column:
    return array_join(sort_array(array_distinct(labels_col)), ",")


def _with_checksums(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        counts, ids = flatten_lists(batch["token_ids"])
        ids_per_doc = np.split(
            ids.to_numpy().astype("<i4", copy=False), np.cumsum(counts)
        )[:-1]
        yield batch["doc_id"], batch["start"], counts, [
            zlib.crc32(ids) for ids in ids_per_doc
        ]
