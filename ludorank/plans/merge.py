"""Jobs that incrementally merge a newer crawl into the existing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludorank.operators import users
from ludorank.operators.catalog import upsert_items
from ludorank.operators.extract import CATALOG, RATINGS, parse_responses
from ludorank.operators.ratings import detect_rating_changes, upsert_ratings
from ludorank.plans.load import parse_with_quarantine
from ludorank.sources.folders import materialize, resolve_output_folder
from ludorank.sources.store import Table
from ludorank.sources.tables import read_table


def merge_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each crawled item's latest record into `item_catalog`, and return that table."""
    out = resolve_output_folder(spark, out_dir)
    parsed = parse_with_quarantine(
        read_table(spark, data_dir, "raw_responses"), out, CATALOG
    )
    table = Table(out / "item_catalog")
    existing_df = table.read_or(read_table(spark, data_dir, "item_catalog"))
    return table.replace(upsert_items(existing_df, parsed.items())).read()


def merge_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert crawled ratings into `item_ratings` by user name and item, and return that table.

    Existing rating ids and user ids never change, so a saved model stays valid.
    """
    out = resolve_output_folder(spark, out_dir)
    parsed = parse_with_quarantine(
        read_table(spark, data_dir, "raw_responses"), out, RATINGS
    )
    table = Table(out / "item_ratings")
    existing_df = table.read_or(read_table(spark, data_dir, "item_ratings"))
    return table.replace(upsert_ratings(existing_df, parsed.ratings())).read()


def extend_user_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `user_dictionary`, preserving existing ids and assigning the next ids to new users."""
    existing_df = read_table(spark, data_dir, "item_ratings")
    user_dictionary_df = users.extended_dictionary(
        existing_df, _read_crawled_ratings(spark, data_dir)
    )
    return (
        Table(resolve_output_folder(spark, out_dir) / "user_dictionary")
        .replace(user_dictionary_df)
        .read()
    )


def rating_changes_between_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings that are new, changed or missing in the newer crawl."""
    existing_df = read_table(spark, data_dir, "item_ratings")
    return detect_rating_changes(
        existing_df, _read_crawled_ratings(spark, data_dir)
    ).select("user_name", "item_id", "change_type", "old_rating", "new_rating")


def remap_user_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remap saved user factors to the ids assigned by a full reload, matching on user name.

    The factors are written to `remapped_user_factors`, with the new dictionary as a companion.
    """
    remapped_df = materialize(
        users.remap_factors(
            users.assign_user_ids(_read_crawled_ratings(spark, data_dir)),
            users.get_stored_user_ids(read_table(spark, data_dir, "item_ratings")),
            read_table(spark, data_dir, "user_factors"),
        )
    )
    Table(resolve_output_folder(spark, out_dir) / "remapped_user_factors").replace(
        remapped_df.select("user_id", "features").dropna(),
        user_dictionary=remapped_df.select("user_name", "user_id"),
    )
    return remapped_df


def _read_crawled_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_responses(
        read_table(spark, data_dir, "raw_responses"), RATINGS
    ).ratings()
