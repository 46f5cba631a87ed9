"""Streaming jobs. Each processes all available input, stops, and returns its output table.

Rerun a job with the same `out_dir` to resume from its checkpoint with exactly-once semantics.
"""

from ludorank.streaming.crawl import (
    stream_crawl_health,
    stream_land_outcomes,
    stream_load_ratings,
    stream_outcomes_to_events,
    stream_upsert_catalog,
)
from ludorank.streaming.ratings import (
    stream_export_events,
    stream_trending_items,
    stream_upsert_ratings,
)
from ludorank.streaming.retraining import stream_retrain_model
from ludorank.streaming.serving import (
    stream_model_error,
    stream_refresh_recommendations,
    stream_score_requests,
)

__all__ = [
    "stream_land_outcomes",
    "stream_crawl_health",
    "stream_upsert_catalog",
    "stream_load_ratings",
    "stream_outcomes_to_events",
    "stream_export_events",
    "stream_upsert_ratings",
    "stream_trending_items",
    "stream_score_requests",
    "stream_model_error",
    "stream_refresh_recommendations",
    "stream_retrain_model",
]
