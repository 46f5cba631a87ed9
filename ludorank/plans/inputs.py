"""Input table readers shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludorank.operators.events import parse_rate_events, valid_events
from ludorank.operators.ratings import select_rating_triples
from ludorank.operators.scoring import resolve_requests
from ludorank.operators.sizing import repartition_small_scan
from ludorank.operators.users import get_stored_user_ids
from ludorank.sources.tables import read_table


def read_rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored ratings that are usable for training."""
    return select_rating_triples(read_table(spark, data_dir, "item_ratings"))


def read_parsed_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all logged events with their validation results, including redeliveries."""
    event_log = read_table(spark, data_dir, "rate_event_log")
    return parse_rate_events(repartition_small_scan(event_log, "event_no"))


def read_valid_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid events from the log, including redeliveries."""
    return valid_events(read_parsed_event_log(spark, data_dir))


def read_requested_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored `user_id` for each known `user_name` in the score requests."""
    ratings = read_table(spark, data_dir, "item_ratings")
    return get_stored_user_ids(
        ratings, wanted=read_table(spark, data_dir, "score_requests")
    )


def read_resolved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the score requests and resolve each user name to its `user_id` in the ratings table."""
    requests = read_table(spark, data_dir, "score_requests")
    return resolve_requests(requests, read_requested_user_ids(spark, data_dir))
