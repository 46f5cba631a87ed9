"""User name to id mapping. Names are matched exactly, including case, spaces and Unicode form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from ludorank.operators.ordering import get_max_id, with_row_numbers
from ludorank.operators.skew import skew_join, prefilter_dimension

PARSED_ORDER = ["raw_id", "rating_pos"]


def get_stored_user_ids(
    ratings: DataFrame, wanted: DataFrame | None = None
) -> DataFrame:
    """Return the earliest non-null id per stored user name, limited to `wanted` names if given."""
    valid_df = ratings.filter(col("user_name").isNotNull() & col("user_id").isNotNull())
    if wanted is not None:
        user_names = wanted.select("user_name").distinct()
        valid_df = skew_join(
            valid_df,
            user_names,
            ["user_name"],
            spread_by=["rating_id"],
            how="left_semi",
        )
    return valid_df.groupBy("user_name").agg(
        min_by("user_id", "rating_id").alias("user_id")
    )


def with_user_ids(
    df: DataFrame, dictionary: DataFrame, row_key: Sequence[str]
) -> DataFrame:
    """Add `user_id` by looking up `user_name` in the dictionary; unmatched names get null."""
    user_ids = dictionary.select("user_name", "user_id")
    return skew_join(df, user_ids, ["user_name"], spread_by=row_key, how="left")


def assign_user_ids(
    parsed_ratings: DataFrame, existing_users: DataFrame | None = None, after: int = 0
) -> DataFrame:
    """Assign ids from `after + 1` to names not in `existing_users`, ordered by first appearance."""
    user_names = parsed_ratings.groupBy("user_name").agg(
        F.min(struct(PARSED_ORDER)).alias("first")
    )
    if existing_users is not None:
        existing_users = prefilter_dimension(
            existing_users, parsed_ratings.select("user_name")
        )
        user_names = user_names.join(existing_users, "user_name", "left_anti")
    numbered_df = with_row_numbers(
        user_names.select("user_name", "first.*"), PARSED_ORDER, "user_id", after
    )
    return numbered_df.select("user_name", "user_id")


def extended_dictionary(
    stored_ratings: DataFrame, parsed_ratings: DataFrame
) -> DataFrame:
    """Return the stored names and ids, plus new parsed names with higher ids, flagged `is_new`."""
    existing_users = get_stored_user_ids(stored_ratings)
    new_users = assign_user_ids(
        parsed_ratings, existing_users, get_max_id(stored_ratings, "user_id")
    )
    return existing_users.withColumn("is_new", lit(False)).union(
        new_users.withColumn("is_new", lit(True))
    )


def remap_factors(
    dictionary: DataFrame, old_dictionary: DataFrame, user_factors: DataFrame
) -> DataFrame:
    """Add `old_user_id` and `features` to each user in a new dictionary, matching on user name."""
    old_user_ids = old_dictionary.select(
        "user_name", col("user_id").alias("old_user_id")
    )
    vectors = user_factors.select(col("user_id").alias("old_user_id"), "features")
    vectors_by_name = skew_join(
        old_user_ids, vectors, ["old_user_id"], spread_by=["user_name"], how="left"
    )
    return dictionary.join(vectors_by_name, "user_name", "left").select(
        "user_id", "user_name", "old_user_id", "features"
    )
