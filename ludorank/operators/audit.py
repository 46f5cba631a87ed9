"""Data quality checks on stored ratings, for internal consistency and against the catalogue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    when,
)

from ludorank.operators.catalog import filter_board_games
from ludorank.operators.ratings import USER_ITEM_KEY
from ludorank.operators.skew import skew_join
from ludorank.sources.folders import materialize

# Limits imposed by the service and the ratings table.
LOWEST_RATING, HIGHEST_RATING = 1, 10
MAX_NAME_LENGTH = 100

RULES = (
    "null_id",
    "null_rating",
    "out_of_range",
    "bad_name",
    "unknown_item",
    "repeated_pair",
    "id_clash",
)


def find_rule_violations(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per `rating_id` and violated `rule`."""
    cross_row_violations = {
        "unknown_item": _find_orphan_ratings(ratings, catalog),
        "repeated_pair": _find_duplicate_pairs(ratings),
        "id_clash": _find_id_collisions(ratings),
    }
    labelled = (
        df.select("rating_id", lit(rule)) for rule, df in cross_row_violations.items()
    )
    return reduce(DataFrame.union, labelled, _find_row_level_violations(ratings))


def violations_by_rule(violations: DataFrame) -> DataFrame:
    """Return the violation count and first violating id per rule, including rules that pass."""
    rules = violations.sparkSession.range(1).select(
        explode(lit(list(RULES))).alias("rule")
    )
    return (
        violations.unionByName(rules, allowMissingColumns=True)
        .groupBy("rule")
        .agg(
            count("rating_id").alias("n_rows"),
            F.min("rating_id").alias("first_rating_id"),
        )
    )


def coverage_by_item(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Reconcile each game's service-declared rating count with its stored distinct rater count."""
    declared_counts = (
        filter_board_games(catalog)
        .groupBy("item_id")
        .agg(F.max("ratings_count").alias("declared"))
    )
    stored_counts = (
        ratings.filter(col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(count("*").alias("n_rows"), count_distinct("user_id").alias("n_raters"))
    )
    n_missing = col("declared") - col("n_raters")
    coverage = (
        when(n_missing > 0, "short")
        .when(n_missing == 0, "complete")
        .when(n_missing < 0, "over")
        .otherwise("undeclared")
    )
    return (
        declared_counts.join(stored_counts, "item_id", "full")
        .fillna(0, ["n_rows", "n_raters"])
        .withColumns({"n_missing": n_missing, "coverage": coverage})
    )


def _find_row_level_violations(ratings: DataFrame) -> DataFrame:
    rating, name = col("rating"), col("user_name")
    conditions = {
        "null_id": col("user_id").isNull() | col("item_id").isNull(),
        "null_rating": rating.isNull(),
        "out_of_range": ~rating.between(LOWEST_RATING, HIGHEST_RATING),
        "bad_name": name.isNull() | ~length(name).between(1, MAX_NAME_LENGTH),
    }
    violated_rules = array(
        *(when(condition, rule) for rule, condition in conditions.items())
    )
    return ratings.select("rating_id", explode(violated_rules).alias("rule")).dropna()


def _find_orphan_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    with_item_id = ratings.filter(col("item_id").isNotNull())
    catalog_ids = catalog.select("item_id").distinct()
    return skew_join(
        with_item_id, catalog_ids, ["item_id"], spread_by=["rating_id"], how="left_anti"
    )


def _find_duplicate_pairs(ratings: DataFrame) -> DataFrame:
    pairs = ratings.select("rating_id", *USER_ITEM_KEY).dropna()
    duplicate_keys = (
        pairs.groupBy(USER_ITEM_KEY)
        .agg(F.min("rating_id").alias("first"), count("*").alias("count"))
        .filter(col("count") > 1)
    )
    matched = skew_join(pairs, duplicate_keys, USER_ITEM_KEY, spread_by=["rating_id"])
    return matched.filter(col("rating_id") > col("first"))


def _find_id_collisions(ratings: DataFrame) -> DataFrame:
    user_cols = ["user_name", "user_id"]
    user_ratings = ratings.select("rating_id", *user_cols).dropna()
    name_id_pairs = materialize(user_ratings.select(user_cols).distinct())

    def find_collisions(key: str) -> DataFrame:
        duplicate_keys = name_id_pairs.groupBy(key).count().filter(col("count") > 1)
        return skew_join(
            name_id_pairs, duplicate_keys, [key], spread_by=user_cols, how="left_semi"
        ).select(user_cols)

    collisions = find_collisions("user_name").union(find_collisions("user_id"))
    return skew_join(
        user_ratings, collisions, user_cols, spread_by=["rating_id"], how="left_semi"
    )
