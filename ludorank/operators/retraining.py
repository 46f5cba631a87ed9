"""Incremental model updates from new events, and evaluation against the serving model."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import avg, coalesce, col, count, lit, pmod, xxhash64

from ludorank.operators.als import fold_in
from ludorank.operators.events import latest_per_pair
from ludorank.operators.model import ITEM, OPPOSITE_SIDE, USER, FactorModel
from ludorank.operators.ratings import USER_ITEM_KEY
from ludorank.operators.scoring import predict_ratings
from ludorank.operators.skew import skew_join
from ludorank.sources.folders import materialize, allocate_scratch_folder

RATINGS_PER_BUCKET = 2_000_000


class BucketedRatings:
    """Ratings hash-bucketed by one id column, so that a few ids can be read without a full scan."""

    def __init__(self, ratings: DataFrame, key: str):
        spark = ratings.sparkSession
        n_buckets = ratings.count() // RATINGS_PER_BUCKET + 1
        self._key = key
        self._bucket = pmod(xxhash64(key), lit(n_buckets)).cast("int").alias("bucket")
        bucketed_df = ratings.select("*", self._bucket)
        path = allocate_scratch_folder(spark).path
        # Rebalancing splits the bucket of a hot id across several tasks.
        bucketed_df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
            path
        )
        self._rows = spark.read.schema(bucketed_df.schema).parquet(path)

    def of(self, ids: DataFrame) -> DataFrame:
        """Return all ratings for the given ids, which must be distinct."""
        buckets = [row.bucket for row in ids.select(self._bucket).distinct().collect()]
        pruned_df = self._rows.filter(col("bucket").isin(buckets)).drop("bucket")
        return skew_join(
            pruned_df, ids, [self._key], spread_by=USER_ITEM_KEY, how="left_semi"
        )


def refresh_model(
    model: FactorModel, histories: Mapping[str, DataFrame], reg_param: float
) -> FactorModel:
    """Refit the given users, then the given items, leaving all other vectors unchanged.

    `histories` maps each id column to all events for the ids to refit; the latest per pair is used.
    The cost therefore scales with the changed ids. Ids that are new to the model get a vector.
    """
    for key in (USER, ITEM):
        refitted_vectors = fold_in(
            latest_per_pair(histories[key]),
            model.vectors(OPPOSITE_SIDE[key]),
            reg_param,
        )
        refitted_vectors = refitted_vectors.select(
            key, col("features").cast("array<float>")
        )
        unchanged_vectors = model.vectors(key).join(refitted_vectors, key, "left_anti")
        model = model.with_side(key, unchanged_vectors.union(refitted_vectors))
    return model


def compare_models(
    serving_model: FactorModel,
    candidate_model: FactorModel,
    test_df: DataFrame,
    fallback_rating: float,
) -> Row:
    """Return `n_tests`, `serving_mse` and `candidate_mse`, computed on the same test ratings.

    Pairs that a model cannot score are predicted as `fallback_rating`, so a model gains no
    advantage from covering fewer users.
    """

    def compute_mse(prediction_col: str) -> Column:
        prediction = coalesce(prediction_col, lit(fallback_rating))
        return avg((col("rating") - prediction) ** 2).alias(f"{prediction_col}_mse")

    scored_df = materialize(
        predict_ratings(serving_model, test_df, USER_ITEM_KEY, name="serving")
    )
    scored_df = predict_ratings(
        candidate_model, scored_df, USER_ITEM_KEY, name="candidate"
    )
    return scored_df.agg(
        count("*").alias("n_tests"), compute_mse("serving"), compute_mse("candidate")
    ).first()
