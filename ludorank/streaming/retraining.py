"""Incremental model retraining with champion/challenger evaluation."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ludorank.operators import events
from ludorank.operators.als import REG, SEED
from ludorank.operators.parallel import run_concurrently
from ludorank.operators.ratings import USER_ITEM_KEY, get_latest_ratings
from ludorank.operators.retraining import BucketedRatings, compare_models, refresh_model
from ludorank.operators.scoring import mean_rating
from ludorank.operators.skew import skew_join
from ludorank.operators.tuning import fold_of_pair
from ludorank.plans.inputs import read_rating_triples
from ludorank.sources.folders import (
    Folder,
    materialize,
    resolve_output_folder,
    temporary_scratch,
)
from ludorank.sources.models import load_model, read_saved_model
from ludorank.sources.store import Table, VersionedFolder
from ludorank.sources.tables import MODEL_FOLDER, create_small_dataframe
from ludorank.streaming.runner import DEFAULT_BATCHES, Stream, parse_batch_number

DECISION_SCHEMA = (
    "batch_no int, n_events bigint, n_held_out bigint, serving_mse double, candidate_mse double, "
    "published boolean, model_version int"
)


class RetrainingDecision(NamedTuple):
    """The retraining result for one micro-batch. The defaults describe the initial model."""

    batch_no: int = 0
    n_events: int = 0
    n_held_out: int = 0
    serving_mse: float | None = None
    candidate_mse: float | None = None
    published: bool = False
    model_version: int = 0


def stream_retrain_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reg: float = REG,
    hold_out_one_in: int = 5,
    seed: int = SEED,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Retrain on incoming rate events, publishing to `model` only when holdout MSE improves.

    Each micro-batch refits the users and items with events since the last published model. One in
    `hold_out_one_in` of the batch's user-item pairs is held out to compare the candidate with the
    serving model. If the candidate is better, a version trained with the holdout events included
    is published. Otherwise, all events carry over to the next candidate, so every valid event is
    used for training.

    Returns `retraining_log`, with both MSEs, the decision and the serving version for each batch.
    """
    out = resolve_output_folder(spark, out_dir)
    if not VersionedFolder(out / MODEL_FOLDER).exists():
        read_saved_model(spark, data_dir).save(out / MODEL_FOLDER)
    is_holdout = fold_of_pair(hold_out_one_in, seed) == 0
    stream = Stream(out, "retrain_model")
    event_log_df = stream.read(data_dir, "rate_event_log", batches)
    with temporary_scratch():
        retrainer = _Retrainer(
            out, read_rating_triples(spark, data_dir), is_holdout, reg
        )
        stream.for_each_batch(
            events.distinct_valid_events(event_log_df), retrainer.take_batch
        )
    return retrainer.decisions.read()


class _Retrainer:
    def __init__(
        self, out: Folder, ratings_df: DataFrame, is_holdout: Column, reg: float
    ):
        self.decisions = Table(out / "retraining_log")
        self._spark = out.spark
        self._posted = Table(out / "retraining_events")
        self._model_folder = out / MODEL_FOLDER
        self._serving = load_model(self._model_folder)
        stored_df = materialize(
            events.as_earliest_events(get_latest_ratings(ratings_df))
        )
        self._stored = {key: BucketedRatings(stored_df, key) for key in USER_ITEM_KEY}
        self._cold_guess = mean_rating(stored_df) or 0.0
        self._held_out = is_holdout
        self._reg = reg

    def take_batch(self, batch_df: DataFrame, label: str) -> None:
        if self.decisions.has(label):
            return
        batch_no = parse_batch_number(label)
        self._posted.append(batch_df.withColumn("batch_no", lit(batch_no)), label)
        decision = self._decide(batch_no, batch_df.count())
        self.decisions.append(
            create_small_dataframe(self._spark, [decision], DECISION_SCHEMA), label
        )

    def _decide(self, batch_no: int, n_events: int) -> RetrainingDecision:
        last_published = RetrainingDecision(
            **self._serving.training.get("decision", {})
        )
        if last_published.batch_no == batch_no:
            # A previous run published the model but was interrupted before logging the decision.
            return last_published
        events_df = self._posted.read()
        pending_df = events_df.filter(col("batch_no") > last_published.batch_no)
        history_dfs = run_concurrently(
            self._spark,
            lambda key: self._history(key, pending_df, events_df),
            USER_ITEM_KEY,
        )
        is_test = self._held_out & col("batch_no").eqNullSafe(batch_no)
        candidate_model, full_model = run_concurrently(
            self._spark,
            lambda train_dfs: refresh_model(
                self._serving, dict(zip(USER_ITEM_KEY, train_dfs)), self._reg
            ),
            [[history_df.filter(~is_test) for history_df in history_dfs], history_dfs],
        )
        test_df = materialize(events.latest_per_pair(events_df.filter(is_test)))
        metrics = compare_models(
            self._serving, candidate_model, test_df, self._cold_guess
        )
        should_publish = (
            metrics.n_tests > 0 and metrics.candidate_mse < metrics.serving_mse
        )
        decision = RetrainingDecision(
            batch_no,
            n_events,
            *metrics,
            should_publish,
            last_published.model_version + should_publish,
        )
        if should_publish:
            full_model.save(
                self._model_folder, reg=self._reg, decision=decision._asdict()
            )
            self._serving = load_model(self._model_folder)
        return decision

    def _history(
        self, key: str, pending_df: DataFrame, events_df: DataFrame
    ) -> DataFrame:
        """Return all stored ratings and events for the `key` values in `pending_df`."""
        affected_ids_df = materialize(pending_df.select(key).distinct())
        matched_df = skew_join(
            events_df, affected_ids_df, [key], spread_by=["event_no"], how="left_semi"
        )
        stored_df = self._stored[key].of(affected_ids_df)
        return materialize(matched_df.unionByName(stored_df, allowMissingColumns=True))
