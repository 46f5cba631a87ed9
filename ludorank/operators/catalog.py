"""Filters and upsert logic for the item catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from ludorank.operators.ordering import last_per_key
from ludorank.operators.skew import skew_join

# The item type whose ratings are collected, and the types excluded from the catalogue.
RATED_TYPE = "boardgame"
UNCATALOGUED_TYPES = ("thing", "videogamehardware")

# An item is popular if the rating count declared by the service exceeds this threshold.
POPULARITY_THRESHOLD = 10

CATALOG_COLUMNS = [
    "item_id",
    "item_type",
    "item_name",
    "year_published",
    "image",
    "thumbnail",
    "ratings_count",
]


def is_rated_type(item_type: Column) -> Column:
    """Return whether ratings are crawled and loaded for items of this type."""
    return item_type == RATED_TYPE


def is_catalogued_type(item_type: Column) -> Column:
    """Return whether items of this type belong in the catalogue."""
    return ~item_type.isin(*UNCATALOGUED_TYPES)


def filter_board_games(catalog: DataFrame) -> DataFrame:
    """Return the catalogue rows whose item type is `RATED_TYPE`."""
    return catalog.filter(is_rated_type(col("item_type")))


def filter_popular_items(
    catalog: DataFrame, threshold: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Return the catalogue rows whose `ratings_count` exceeds `threshold`."""
    return catalog.filter(col("ratings_count") > threshold)


def get_latest_items(parsed_items: DataFrame) -> DataFrame:
    """Return the latest parsed row per item, ordered by response and then by position in it."""
    return last_per_key(parsed_items, ["item_id"], ["raw_id", "item_pos"])


def upsert_items(catalog: DataFrame, parsed_items: DataFrame) -> DataFrame:
    """Upsert each parsed item's latest row into the catalogue and tag all rows with an `action`."""
    latest_items = get_latest_items(parsed_items).select(CATALOG_COLUMNS)
    parsed_ids = parsed_items.select("item_id").distinct()
    unchanged = skew_join(
        catalog, parsed_ids, ["item_id"], spread_by=None, how="left_anti"
    )
    existing_ids = catalog.select("item_id", lit("replaced").alias("action")).distinct()
    upserted = latest_items.join(existing_ids, "item_id", "left").fillna(
        {"action": "inserted"}
    )
    return unchanged.select(*CATALOG_COLUMNS, lit("kept").alias("action")).unionByName(
        upserted
    )
