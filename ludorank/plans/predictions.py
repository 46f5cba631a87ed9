"""Jobs that score user-item pairs with the saved model and evaluate its predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ludorank.operators import evaluation, scoring
from ludorank.plans.inputs import (
    read_requested_user_ids,
    read_resolved_requests,
    read_rating_triples,
)
from ludorank.sources.folders import materialize, resolve_output_folder
from ludorank.sources.models import read_model
from ludorank.sources.store import Table
from ludorank.sources.tables import read_table


def lookup_user_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve the requested user names to ids, writing unmatched names to `unknown_user_names`."""
    user_names_df = (
        read_table(spark, data_dir, "score_requests")
        .select("user_name")
        .dropna()
        .distinct()
    )
    resolved_df = materialize(
        user_names_df.join(
            read_requested_user_ids(spark, data_dir), "user_name", "left"
        )
    )
    has_user_id = col("user_id").isNotNull()
    unmatched_df = resolved_df.filter(~has_user_id).select("user_name")
    Table(resolve_output_folder(spark, out_dir) / "unknown_user_names").replace(
        unmatched_df
    )
    return resolved_df.filter(has_user_id)


def predict_requested_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the saved model, or report why it cannot be scored."""
    requests_df = read_resolved_requests(spark, data_dir).drop("user_name")
    return scoring.score_requests(read_model(spark, data_dir), requests_df)


def predict_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with the saved model, falling back to the item, user or global mean."""
    requests_df = read_resolved_requests(spark, data_dir)
    ratings_df = read_rating_triples(spark, data_dir)
    return scoring.score_with_fallback(
        read_model(spark, data_dir), requests_df, ratings_df
    )


def join_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored rating the saved model can score, with its prediction and error."""
    return _score_stored_ratings(spark, data_dir, drop_cold=True).withColumn(
        "error", evaluation.error()
    )


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the saved model's squared error on the stored ratings."""
    return evaluation.error_summary(
        _score_stored_ratings(spark, data_dir, drop_cold=False)
    )


def approx_error_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of the saved model's absolute error, to within 0.01% in rank."""
    return evaluation.error_quantiles(
        _score_stored_ratings(spark, data_dir, drop_cold=True), percentiles
    )


def model_error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the saved model's error and coverage by user activity and item popularity."""
    activity_bands = evaluation.activity_bands(read_rating_triples(spark, data_dir))
    return evaluation.error_by_activity(
        _score_stored_ratings(spark, data_dir, drop_cold=False, **activity_bands)
    )


def _score_stored_ratings(
    spark: SparkSession, data_dir: str, drop_cold: bool, **details: DataFrame
) -> DataFrame:
    model = read_model(spark, data_dir)
    ratings_df = read_rating_triples(spark, data_dir)
    return scoring.predict_ratings(
        model, ratings_df, ["rating_id"], drop_cold=drop_cold, details=details
    )
