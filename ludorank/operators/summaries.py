"""Summary statistics of ratings by item and by user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from ludorank.operators.catalog import filter_board_games
from ludorank.operators.model import ITEM, USER
from ludorank.operators.ordering import desc_rounded, top_k_per_group, with_prefix_sum
from ludorank.operators.ratings import get_latest_ratings, select_rating_triples
from ludorank.operators.skew import skew_join
from ludorank.sources.folders import materialize

FOUR_DIGITS = r"\A[0-9]{4}\z"

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% and near-exact counts for small sets.
SKETCH_BITS = 14


def summarize_items(ratings: DataFrame) -> DataFrame:
    """Compute count, mean, stddev, exact median and comment count of each item's latest ratings.

    All statistics come from a histogram of the item's rating values, so the median never needs
    all of an item's ratings in one task. Comments are reduced to a flag before the first shuffle.
    """
    flagged_df = ratings.withColumn(
        "comment", coalesce(col("comment") != "", lit(False))
    )
    histogram = (
        get_latest_ratings(flagged_df)
        .groupBy(ITEM, col("rating").cast("double").alias("rating"))
        .agg(F.count("*").alias("count"), count_if("comment").alias("comments"))
    )
    cumulative_histogram = materialize(
        with_prefix_sum(histogram, ["rating"], "count", "below", within=[ITEM])
    )
    rating = col("rating")
    count = col("count")
    count_below = col("below")
    item_stats = cumulative_histogram.groupBy(ITEM).agg(
        F.sum(count).alias("n_raters"),
        (F.sum(rating * count) / F.sum(count)).alias("mean_rating"),
    )
    midpoint = col("n_raters") / 2
    is_median_bin = (count_below <= midpoint) & (count_below + count >= midpoint)
    variance = F.sum(count * (rating - col("mean_rating")) ** 2) / F.sum(count)
    return (
        skew_join(cumulative_histogram, item_stats, [ITEM], spread_by=["rating"])
        .groupBy(ITEM)
        .agg(
            F.max("n_raters").alias("n_raters"),
            F.max("mean_rating").alias("mean_rating"),
            sqrt(variance).alias("stddev_rating"),
            avg(when(is_median_bin, rating)).alias("median_rating"),
            F.sum("comments").alias("n_comments"),
        )
    )


def summarize_users(ratings: DataFrame) -> DataFrame:
    """Compute each user's item count, mean rating, mean of those items' means and favorite item."""
    latest_ratings = materialize(
        get_latest_ratings(select_rating_triples(ratings)).select(USER, ITEM, "rating")
    )
    item_means = latest_ratings.groupBy(ITEM).agg(avg("rating").alias("item_mean"))
    return (
        skew_join(latest_ratings, item_means, [ITEM], spread_by=[USER])
        .groupBy(USER)
        .agg(
            F.count("*").alias("n_items"),
            avg("rating").alias("mean_rating"),
            avg("item_mean").alias("crowd_mean"),
            min_by(ITEM, struct(-col("rating"), ITEM)).alias("favorite_item_id"),
        )
    )


def get_top_games_by_year(
    ratings: DataFrame, catalog: DataFrame, n: int, rater_threshold: int
) -> DataFrame:
    """Return each year's `n` top-rated board games with more than `rater_threshold` raters."""
    item_stats = (
        get_latest_ratings(select_rating_triples(ratings))
        .groupBy(ITEM)
        .agg(F.count("*").alias("n_raters"), avg("rating").alias("mean_rating"))
        .filter(col("n_raters") > rater_threshold)
    )
    eligible_games = (
        filter_board_games(catalog)
        .filter(col("year_published").rlike(FOUR_DIGITS))
        .groupBy("year_published", ITEM)
        .agg(F.min("item_name").alias("item_name"))
    )
    order_by = [desc_rounded("mean_rating"), ITEM]
    top_games = top_k_per_group(
        eligible_games.join(item_stats, ITEM), ["year_published"], order_by, n
    )
    return top_games.select(
        "year_published", "rank", ITEM, "item_name", "n_raters", "mean_rating"
    )


def estimate_raters(pairs: DataFrame) -> DataFrame:
    """Estimate distinct users per item, plus an overall estimate in a row with a null item id."""
    sketches = materialize(
        pairs.groupBy(ITEM).agg(hll_sketch_agg(USER, SKETCH_BITS).alias("sketch"))
    )
    overall_sketch = sketches.agg(lit(None), hll_union_agg("sketch"))
    estimate = zeroifnull(hll_sketch_estimate("sketch"))
    return sketches.union(overall_sketch).select(ITEM, estimate.alias("approx_raters"))


def find_heavy_hitter_items(ratings: DataFrame, min_share: float) -> DataFrame:
    """Return items with at least `min_share` of the non-null item rows, with counts and `n_total`.

    Counts are combined map-side before the shuffle, which is exact and as cheap as a sketch here.
    """
    items = ratings.select(ITEM).filter(col(ITEM).isNotNull())
    n_total = items.count()
    return (
        items.groupBy(ITEM)
        .agg(F.count("*").alias("approx_rows"))
        .filter(col("approx_rows") / lit(max(n_total, 1)) >= min_share)
        .withColumn("n_total", lit(n_total).cast("bigint"))
    )
