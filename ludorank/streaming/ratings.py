"""Streaming jobs that export ratings as JSON events, upsert ratings and rank trending items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, desc, window

from ludorank.operators import events
from ludorank.operators.ordering import last_per_key, top_k_per_group
from ludorank.operators.ratings import USER_ITEM_KEY, get_latest_ratings
from ludorank.plans.inputs import read_rating_triples
from ludorank.sources.files import read_lines
from ludorank.sources.folders import Folder, resolve_output_folder
from ludorank.sources.store import Table, UpsertTable
from ludorank.streaming.runner import DEFAULT_BATCHES, Stream


class LiveRatings:
    """The `live_ratings` table, seeded from stored ratings and updated from parsed events."""

    def __init__(self, spark: SparkSession, data_dir: str, out: Folder):
        self._quarantine = UpsertTable(
            out / "quarantine/streamed_events", events.once_each
        )
        self.table = UpsertTable(out / "live_ratings", events.latest_per_pair)
        stored_df = get_latest_ratings(read_rating_triples(spark, data_dir))
        self.table.stored.seed(events.as_earliest_events(stored_df))

    def apply(self, parsed_df: DataFrame, label: str) -> None:
        """Upsert the valid events of a micro-batch and quarantine the invalid ones."""
        self._quarantine.upsert(events.invalid_events(parsed_df), label)
        valid_df = events.valid_events(parsed_df)
        self.table.upsert(
            valid_df.withColumn("rating", col("rating").cast("float")), label
        )


def stream_export_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Append newly stored ratings to `rate_event_feed` as JSON Lines and return the feed."""
    out = resolve_output_folder(spark, out_dir)
    stream = Stream(out, "export_events")
    feed_folder = out / "rate_event_feed"
    events_df = events.rate_events(stream.read(data_dir, "item_ratings", batches))
    stream.append_files(events_df, feed_folder, "text")
    return read_lines(spark, feed_folder.path)


def stream_upsert_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain the latest stored or streamed rating per user-item pair in `live_ratings`.

    Ratings are ordered by event time rather than arrival time, so the query is stateless.
    Invalid events go to `quarantine/streamed_events`.
    """
    out = resolve_output_folder(spark, out_dir)
    stream = Stream(out, "upsert_ratings")
    live_ratings = LiveRatings(spark, data_dir, out)
    event_log_df = stream.read(data_dir, "rate_event_log", batches)
    stream.for_each_batch(events.parse_rate_events(event_log_df), live_ratings.apply)
    return live_ratings.table.read().select(
        *USER_ITEM_KEY, "rating", "event_no", "sent_at"
    )


def stream_trending_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n: int = 10,
    days: int = 7,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain the top `n` items by rating count per sliding window in `trending_items`.

    Windows span `days` days and start at each UTC midnight. Counts only increase, so an item can
    enter the top `n` only when its own count changes. Each micro-batch therefore ranks only the
    previous top `n` and the updated counts.
    """
    out = resolve_output_folder(spark, out_dir)
    stream = Stream(out, "trending_items")
    trending_table = Table(out / "trending_items")
    events_df = events.distinct_valid_events(
        stream.read(data_dir, "rate_event_log", batches)
    )
    counts_df = (
        events_df.groupBy(window("sent_at", f"{days} days", "1 day"), "item_id")
        .agg(count("*").alias("n_events"), avg("rating").alias("mean_rating"))
        .select(
            col("window.start").alias("window_start"),
            "item_id",
            "n_events",
            "mean_rating",
        )
    )

    def process_batch(updates_df: DataFrame, label: str) -> None:
        candidates_df = trending_table.read_or(updates_df).union(updates_df)
        latest_df = last_per_key(
            candidates_df, ["window_start", "item_id"], ["n_events"]
        )
        ranked_df = top_k_per_group(
            latest_df, ["window_start"], [desc("n_events"), "item_id"], n
        )
        trending_table.replace(ranked_df, label)

    stream.for_each_batch(counts_df, process_batch, mode="update")
    return trending_table.read().select(
        "window_start", "rank", "item_id", "n_events", "mean_rating"
    )
