"""Train a quality model on labeled documents and apply it to a corpus.

Scores depend only on the text, and null text is treated as empty. Each row is scored
independently, regardless of its ID or other columns. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, crc32, xxhash64

from ludorank.functions.arrays import to_matrix, to_vectors
from ludorank.llm.common.batches import Batches, Columns, map_batches, map_texts
from ludorank.llm.quality.boosting import BoostingParams, Forest, fit_forest
from ludorank.llm.quality.statistics import feature_matrix

MAX_TRAINING_ROWS = 100_000
MIN_SCORE = 0.3
FOLDS = 5


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% test split. Null IDs are never held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(0)


def extract_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and a `features` vector of statistics computed over the full text."""
    features_df = map_texts(
        docs, lambda texts: [to_vectors(feature_matrix(texts))], "features array<float>"
    )
    return features_df.select("doc.doc_id", "features")


def fit_quality_model(
    features_df: DataFrame,
    labels_df: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a model to predict `labels_df.quality`, excluding held-out documents.

    At most `max_training_rows` rows, sampled by ID hash, are collected to the driver. Labels other
    than 0 and 1 are ignored, and multiple labels for a document are averaged. With no labeled
    documents, every score is 0.5.
    """
    targets_df = (
        labels_df.select("doc_id", col("quality").cast("double"))
        .filter(col("quality").isin(0, 1) & ~is_held_out())
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    training_data = (
        features_df.join(targets_df, "doc_id")
        .orderBy(xxhash64("doc_id"), "features")
        .limit(max_training_rows)
        .toArrow()
    )
    return fit_forest(
        to_matrix(training_data["features"]), training_data["target"].to_numpy(), params
    )


def score_features(features_df: DataFrame, model: Forest) -> DataFrame:
    """Return `doc_id` and `score`, the predicted probability that the document is high quality."""

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield batch["doc_id"], model.predict(to_matrix(batch["features"]))

    return map_batches(features_df, score_batches, "doc_id bigint, score double")


def filter_by_quality_score(
    docs: DataFrame, model: Forest, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text scores at least `min_score`, preserving all columns."""
    scored_df = map_texts(
        docs,
        lambda texts: [model.predict(feature_matrix(texts))],
        "score double",
        carry=["*"],
    )
    return scored_df.filter(col("score") >= min_score).select("doc.*")
