"""Streaming jobs that use the saved model for scoring, recommendations and error monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, inline, lit, struct

from ludorank.operators.als import REG, fold_in
from ludorank.operators.evaluation import add_daily_errors, daily_errors
from ludorank.operators.events import (
    distinct_valid_events,
    latest_per_pair,
    parse_rate_events,
    valid_events,
)
from ludorank.operators.model import ITEM, USER
from ludorank.operators.ordering import last_per_key
from ludorank.operators.ratings import USER_ITEM_KEY
from ludorank.operators.scoring import score_requests, predict_ratings, resolve_requests
from ludorank.operators.search import ROUNDED_DOT, top_matches
from ludorank.operators.skew import skew_join
from ludorank.operators.users import get_stored_user_ids
from ludorank.sources.folders import materialize, resolve_output_folder
from ludorank.sources.models import read_model
from ludorank.sources.store import Table, UpsertTable
from ludorank.sources.tables import read_table
from ludorank.streaming.ratings import LiveRatings
from ludorank.streaming.runner import DEFAULT_BATCHES, Stream, parse_batch_number


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Append predictions to `request_answers` as requests arrive.

    Requests that cannot be scored go to `unanswered_requests` with the reason.
    """
    out = resolve_output_folder(spark, out_dir)
    stream = Stream(out, "score_requests")
    predictions_table = Table(out / "request_answers")
    model = read_model(spark, data_dir)
    user_lookup_df = materialize(
        get_stored_user_ids(read_table(spark, data_dir, "item_ratings"))
    )

    def process_batch(requests_df: DataFrame, label: str) -> None:
        results_df = materialize(
            score_requests(model, resolve_requests(requests_df, user_lookup_df))
        )
        is_scored = col("outcome") == "ok"
        Table(out / "unanswered_requests").append(
            results_df.filter(~is_scored).drop("prediction"), label
        )
        predictions_table.append(
            results_df.filter(is_scored).select(
                "request_id", *USER_ITEM_KEY, "prediction"
            ),
            label,
        )

    stream.for_each_batch(
        stream.read(data_dir, "score_requests", batches), process_batch
    )
    return predictions_table.read()


def stream_model_error(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Track error and cold-start rate in `daily_model_error` to indicate when to retrain."""
    out = resolve_output_folder(spark, out_dir)
    stream = Stream(out, "model_error")
    error_table = Table(out / "daily_model_error")
    model = read_model(spark, data_dir)

    def process_batch(events_df: DataFrame, label: str) -> None:
        errors_df = daily_errors(predict_ratings(model, events_df, ["event_no"]))
        error_table.replace(
            (
                add_daily_errors(error_table.read(), errors_df)
                if error_table.exists()
                else errors_df
            ),
            label,
        )

    event_log_df = stream.read(data_dir, "rate_event_log", batches)
    stream.for_each_batch(distinct_valid_events(event_log_df), process_batch)
    return error_table.read().drop("squared_error")


def stream_refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n: int = 10,
    reg: float = REG,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain the top `n` unrated items in `live_recommendations` for users who post ratings.

    Events are upserted into `live_ratings`. Each micro-batch then folds in its users against the
    fixed item factors and overwrites their factors and recommendation lists.
    """
    out = resolve_output_folder(spark, out_dir)
    stream = Stream(out, "refresh_recommendations")
    live_ratings = LiveRatings(spark, data_dir, out)
    item_factors_df = read_table(spark, data_dir, "item_factors")
    recommendations_table = UpsertTable(
        out / "live_recommendations", lambda df: last_per_key(df, [USER], ["batch_no"])
    )

    def process_batch(parsed_df: DataFrame, label: str) -> None:
        live_ratings.apply(parsed_df, label)
        active_users_df = valid_events(parsed_df).select(USER).distinct()
        history_df = live_ratings.table.stored.read()
        active_history_df = skew_join(
            history_df,
            active_users_df,
            [USER],
            spread_by=[ITEM, "event_no"],
            how="left_semi",
        )
        latest_df = materialize(latest_per_pair(active_history_df))
        user_factors_df = fold_in(latest_df, item_factors_df, reg)
        top_items_df = top_matches(
            user_factors_df.select(USER, "features"),
            item_factors_df,
            n,
            ROUNDED_DOT,
            barred=latest_df.select(USER_ITEM_KEY),
        ).toDF(USER, "rank", ITEM, "score")
        recommendation = struct("rank", ITEM, "score")
        recommendations_df = top_items_df.groupBy(USER).agg(
            collect_list(recommendation).alias("list")
        )
        updates_df = user_factors_df.join(recommendations_df, USER, "left")
        recommendations_table.upsert(
            updates_df.withColumn("batch_no", lit(parse_batch_number(label))), label
        )

    event_log_df = stream.read(data_dir, "rate_event_log", batches)
    stream.for_each_batch(parse_rate_events(event_log_df), process_batch)
    return recommendations_table.read().select(USER, inline("list"), "n_ratings")
