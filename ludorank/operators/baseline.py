"""Baseline model that predicts a rating as global mean + item bias + user bias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ludorank.operators.model import ITEM, OPPOSITE_SIDE, USER, union_sides
from ludorank.operators.scoring import mean_rating
from ludorank.operators.skew import HotKeys
from ludorank.sources.folders import RollingScratch, materialize

ITERATIONS_PER_CHECKPOINT = 5


def fit_biases(ratings: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Fit user and item biases with `iterations` rounds of alternating updates, items first.

    Each bias is the sum of residuals after subtracting the global mean and the opposite side's
    biases, divided by the rating count plus `damping`. Damping shrinks the biases of users and
    items with few ratings towards zero.
    """
    if iterations < 1:
        raise ValueError("Fitting needs at least one iteration")
    global_mean = lit(mean_rating(ratings)).cast("double")
    pairs = materialize(
        ratings.groupBy(USER, ITEM).agg(
            count("*").alias("count"),
            F.sum(col("rating") - global_mean).alias("excess"),
        )
    )
    # Salt the pairs identically in every iteration so that Spark can reuse the shuffle.
    hot_keys = {key: HotKeys(pairs, [key]) for key in (USER, ITEM)}

    def fit_side(key: str, opposite_biases: DataFrame | None) -> DataFrame:
        if opposite_biases is None:
            with_bias = pairs.withColumn("bias", lit(0.0))
        else:
            with_bias = hot_keys[OPPOSITE_SIDE[key]].join(
                pairs, opposite_biases.select(OPPOSITE_SIDE[key], "bias"), [key]
            )
        residual_sum = F.sum(col("excess") - col("count") * col("bias"))
        return with_bias.groupBy(key).agg(
            F.sum("count").alias("n_ratings"),
            (residual_sum / (F.sum("count") + damping)).alias("bias"),
        )

    item_biases = fit_side(ITEM, None)
    scratch = RollingScratch()
    for iteration in range(2, iterations + 1):
        item_biases = fit_side(ITEM, fit_side(USER, item_biases))
        if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            with scratch.step():
                item_biases = materialize(item_biases)
    return union_sides(fit_side(USER, item_biases), item_biases).withColumn(
        "global_mean", global_mean
    )
