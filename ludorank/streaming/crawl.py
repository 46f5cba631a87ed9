"""Streaming jobs that ingest fetch outcomes, monitor crawl health and parse responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when, zeroifnull

from ludorank.operators.catalog import CATALOG_COLUMNS, get_latest_items
from ludorank.operators.events import exported_ratings, rate_events
from ludorank.operators.extract import (
    CATALOG,
    RATINGS,
    ParsedResponses,
    validate_responses,
)
from ludorank.operators.ordering import get_max_id, last_per_key
from ludorank.operators.ratings import USER_ITEM_KEY
from ludorank.operators.responses import LANDED_SCHEMA, aggregate_hourly_health
from ludorank.operators.skew import skew_join
from ludorank.operators.users import PARSED_ORDER, assign_user_ids, with_user_ids
from ludorank.plans.crawl import land_in, working_raw_table
from ludorank.plans.load import get_quarantine_table
from ludorank.sources.files import read_lines
from ludorank.sources.folders import resolve_output_folder
from ludorank.sources.store import Table, UpsertTable
from ludorank.sources.tables import read_table, create_small_dataframe
from ludorank.streaming.runner import DEFAULT_BATCHES, Stream


def stream_land_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Append each fetch attempt to `raw_responses` exactly once, however late duplicates arrive.

    Returns the landed attempts. Pass the output folder to the parsing jobs as their `data_dir`.
    """
    out = resolve_output_folder(spark, out_dir)
    stream = Stream(out, "land_outcomes")
    raw_table = Table(out / "raw_responses").seed(
        create_small_dataframe(spark, [], LANDED_SCHEMA)
    )
    outcomes_df = stream.read(data_dir, "fetch_outcomes", batches)
    stream.for_each_batch(
        outcomes_df, lambda batch_df, label: land_in(raw_table, batch_df, label)
    )
    raw_df = read_table(spark, out.path, "raw_responses", LANDED_SCHEMA)
    return raw_df.filter(col("fetch_id").isNotNull()).drop("raw_id")


def stream_crawl_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert success, refusal and connection failure metrics per UTC hour into `crawl_health`."""
    out = resolve_output_folder(spark, out_dir)
    stream = Stream(out, "crawl_health")
    health_table = UpsertTable(
        out / "crawl_health",
        lambda df: last_per_key(df, ["hour_start"], ["n_attempts"]),
    )
    health_df = aggregate_hourly_health(
        stream.read(data_dir, "fetch_outcomes", batches)
    )
    stream.for_each_batch(health_df, health_table.upsert, mode="update")
    return health_table.read()


def stream_upsert_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert each item from its latest response into `live_catalog`, regardless of arrival order."""
    out = resolve_output_folder(spark, out_dir)
    stream = Stream(out, "upsert_catalog")
    catalog_table = UpsertTable(out / "live_catalog", get_latest_items)

    def process_batch(validated_df: DataFrame, label: str) -> None:
        parsed = ParsedResponses(validated_df, CATALOG)
        get_quarantine_table(CATALOG, out).append(parsed.rejects(), label)
        catalog_table.upsert(parsed.items(), label)

    raw_df = stream.read(data_dir, "raw_responses", batches)
    stream.for_each_batch(validate_responses(raw_df, CATALOG), process_batch)
    return catalog_table.read().select(*CATALOG_COLUMNS, "raw_id")


def stream_load_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Parse ratings from incoming responses and append them to `crawled_ratings`.

    New user names get sequential ids in `crawled_users`. That table is written first, so a failure
    between the writes cannot leave a rating with an id that is later assigned to another user.
    """
    out = resolve_output_folder(spark, out_dir)
    stream = Stream(out, "load_ratings")
    ratings_table = Table(out / "crawled_ratings")
    users_table = Table(out / "crawled_users")

    def process_batch(validated_df: DataFrame, label: str) -> None:
        parsed = ParsedResponses(validated_df, RATINGS)
        get_quarantine_table(RATINGS, out).append(parsed.rejects(), label)
        existing_users_df = users_table.read() if users_table.exists() else None
        max_user_id = (
            0 if existing_users_df is None else get_max_id(existing_users_df, "user_id")
        )
        users_table.append(
            assign_user_ids(parsed.ratings(), existing_users_df, max_user_id), label
        )
        ratings_table.append(
            with_user_ids(parsed.ratings(), users_table.read(), PARSED_ORDER), label
        )

    raw_df = stream.read(data_dir, "raw_responses", batches)
    stream.for_each_batch(validate_responses(raw_df, RATINGS), process_batch)
    columns = [*PARSED_ORDER, "user_name", "user_id", "item_id", "rating", "comment"]
    return ratings_table.read().select(columns)


def stream_outcomes_to_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Land outcomes, parse them into catalog and ratings, and export each new rating as an event.

    `raw_responses` is seeded from the input table, and each stage streams from an upstream stage's
    output table. Events are appended to `crawled_event_feed`. Returns every parsed rating with the
    origin of its response and the number of matching exported events.
    """
    out = resolve_output_folder(spark, out_dir)
    working_raw_table(spark, data_dir, out)
    stream_land_outcomes(spark, data_dir, out.path, batches=batches)
    stream_upsert_catalog(spark, out.path, out.path, batches=batches)
    ratings_df = stream_load_ratings(spark, out.path, out.path, batches=batches)
    stream = Stream(out, "export_crawled_events")
    feed_folder = out / "crawled_event_feed"
    parsed_df = stream.read(
        out.path, "crawled_ratings", batches, ratings_df.schema.toDDL()
    )
    stream.append_files(rate_events(parsed_df), feed_folder, "text")

    origins_df = read_table(spark, out.path, "raw_responses", LANDED_SCHEMA).select(
        when(col("fetch_id").isNull(), "stored").otherwise("fetched").alias("origin"),
        coalesce("fetch_id", "raw_id").alias("origin_id"),
        "raw_id",
    )
    join_keys = [*USER_ITEM_KEY, "rating"]
    export_counts_df = (
        exported_ratings(read_lines(spark, feed_folder.path)).groupBy(join_keys).count()
    )
    joined_df = skew_join(
        ratings_df, export_counts_df, join_keys, spread_by=PARSED_ORDER, how="left"
    )
    columns = [
        "origin",
        "origin_id",
        "rating_pos",
        "raw_id",
        "user_name",
        *join_keys,
        "comment",
    ]
    return joined_df.join(origins_df, "raw_id").select(
        *columns, zeroifnull("count").alias("n_exported")
    )
