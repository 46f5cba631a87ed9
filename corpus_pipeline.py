"""Pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Every stage takes a session, the previous stage's output and the data directory. All but the last
preserve their input columns. Null texts are treated as empty, ids may be null or duplicated, and
empty input produces empty output; see each operator for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from ludorank.llm.common.corpus import read_benchmark, read_documents, read_labels
from ludorank.llm.decontamination import drop_contaminated
from ludorank.llm.jaccard.join import drop_near_duplicates
from ludorank.llm.lines.dedup import drop_duplicate_lines
from ludorank.llm.quality import classifier
from ludorank.llm.queries import BYTE_RANKS_FILE
from ludorank.llm.tokens.byte_bpe import encode_documents
from ludorank.llm.tokens.encoder import vocabulary_path
from ludorank.operators.skew import prefilter_dimension
from ludorank.sources.folders import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in `sf_dir`."""
    labels = read_labels(spark, sf_dir)
    labelled_docs = prefilter_dimension(
        read_documents(spark, sf_dir), labels.select("doc_id")
    )
    model = classifier.fit_quality_model(
        classifier.extract_features(labelled_docs), labels
    )
    return classifier.filter_by_quality_score(docs, model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines within edit distance 2 of an earlier line, and documents with no other lines."""
    deduplicated = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, min_similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with the benchmark in `sf_dir`."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning `doc_id`, `n_tokens`, `token_ids` and the decoded `text`."""
    encoded = encode_documents(
        docs, vocabulary_path(BYTE_RANKS_FILE), ["token_ids", "decoded"]
    )
    return encoded.withColumn("text", col("decoded").cast("string")).drop("decoded")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
