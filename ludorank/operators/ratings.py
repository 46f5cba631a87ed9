"""The ratings table: building it from parsed ratings, merging into it and resolving repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from ludorank.operators.extract import RATINGS, ParsedResponses
from ludorank.operators.ordering import (
    get_max_id,
    last_per_key,
    with_row_numbers,
    with_prefix_sum,
)
from ludorank.operators.skew import skew_join
from ludorank.operators.users import PARSED_ORDER, extended_dictionary, with_user_ids
from ludorank.sources.folders import materialize

RATING_COLUMNS = ["rating_id", "user_name", "user_id", "item_id", "rating", "comment"]
USER_ITEM_KEY = ["user_id", "item_id"]
USER_NAME_ITEM_KEY = ["user_name", "item_id"]


def is_complete() -> Column:
    """Whether a row has a user, an item and a rating."""
    return (
        col("user_id").isNotNull()
        & col("item_id").isNotNull()
        & col("rating").isNotNull()
    )


def select_rating_triples(ratings: DataFrame) -> DataFrame:
    """The complete rows as `rating_id`, `user_id`, `item_id` and `rating`; repeats stay."""
    return ratings.filter(is_complete()).select("rating_id", *USER_ITEM_KEY, "rating")


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """The latest complete row of each user and item, with `n_versions` and `was_changed`.

    Every column is aggregated by itself, so those that a caller does not use are never read.
    """
    complete = ratings.filter(is_complete())
    values = [column for column in ratings.columns if column not in USER_ITEM_KEY]
    return complete.groupBy(USER_ITEM_KEY).agg(
        *(max_by(column, "rating_id").alias(column) for column in values),
        count("*").alias("n_versions"),
        (F.min("rating") != F.max("rating")).alias("was_changed"),
    )


def assign_rating_ids(parsed: ParsedResponses) -> DataFrame:
    """The parsed ratings with a `rating_id` from 1, by response and then in document order.

    Only the count of each response is sorted, never the ratings themselves.
    """
    verdicts = parsed.verdicts().filter(
        (col("target") == RATINGS.name) & (col("n_rows") > 0)
    )
    offsets = with_prefix_sum(
        verdicts.select("raw_id", "n_rows"), ["raw_id"], "n_rows", "offset"
    )
    return (
        parsed.ratings()
        .join(offsets.drop("n_rows"), "raw_id")
        .withColumn("rating_id", col("offset") + col("rating_pos"))
        .drop("offset")
    )


def build_ratings_table(parsed: ParsedResponses, dictionary: DataFrame) -> DataFrame:
    """The parsed ratings in the shape of the stored table, with user ids from `dictionary`."""
    return skew_join(
        assign_rating_ids(parsed),
        dictionary,
        ["user_name"],
        spread_by=PARSED_ORDER,
        keys_from=parsed.ratings(),
    ).select(RATING_COLUMNS)


def upsert_ratings(stored: DataFrame, parsed_ratings: DataFrame) -> DataFrame:
    """The stored table after each parsed pair's last rating is applied, with each row's `action`.

    Stored rows keep their ids. New pairs and new names continue after the largest stored ids.
    """
    newer = materialize(last_per_key(parsed_ratings, USER_NAME_ITEM_KEY, PARSED_ORDER))
    update = struct("rating", "comment")
    matched = skew_join(
        stored,
        newer.select(*USER_NAME_ITEM_KEY, update.alias("update")),
        USER_NAME_ITEM_KEY,
        spread_by=["rating_id"],
        how="left",
    )
    action = when(col("update") != update, "updated").otherwise("kept")
    existing = matched.withColumns(
        {"action": action, "update": coalesce("update", update)}
    ).select("rating_id", "user_name", "user_id", "item_id", "update.*", "action")

    unmatched = newer.join(
        stored.select(USER_NAME_ITEM_KEY).distinct(), USER_NAME_ITEM_KEY, "left_anti"
    )
    numbered = with_row_numbers(
        unmatched, PARSED_ORDER, "rating_id", get_max_id(stored, "rating_id")
    )
    inserted = with_user_ids(
        numbered, extended_dictionary(stored, parsed_ratings), ["rating_id"]
    )
    return existing.unionByName(
        inserted.select(*RATING_COLUMNS, lit("inserted").alias("action"))
    )


def detect_rating_changes(stored: DataFrame, parsed_ratings: DataFrame) -> DataFrame:
    """The pairs of re-crawled items whose rating was 'added', 'changed' or is now 'unseen'."""
    new = parsed_ratings.groupBy(USER_NAME_ITEM_KEY).agg(
        max_by("rating", struct(PARSED_ORDER)).alias("new_rating")
    )
    comparable = skew_join(
        stored.filter(col("user_name").isNotNull() & col("rating").isNotNull()),
        parsed_ratings.select("item_id").distinct(),
        ["item_id"],
        spread_by=["rating_id"],
        how="left_semi",
    )
    old = comparable.groupBy(USER_NAME_ITEM_KEY).agg(
        max_by("rating", "rating_id").alias("old_rating")
    )
    before = col("old_rating")
    now = col("new_rating")
    change_type = (
        when(before.isNull(), "added").when(now.isNull(), "unseen").otherwise("changed")
    )
    return (
        old.join(new, USER_NAME_ITEM_KEY, "full")
        .filter(~before.eqNullSafe(now))
        .withColumn("change_type", change_type)
    )
