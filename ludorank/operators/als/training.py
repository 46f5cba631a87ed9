"""ALS training: random initialization, warm starts and fold-in."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat

from ludorank.operators.als.blocks import Side, block_ratings
from ludorank.operators.als.tasks import Layout
from ludorank.operators.model import (
    ITEM,
    OPPOSITE_SIDE,
    USER,
    FactorModel,
    ModelGrid,
    vector_length,
)
from ludorank.operators.skew import skew_join
from ludorank.sources.folders import RollingScratch, materialize, eager_shuffle_cleanup

# Default hyperparameters: rank, iterations, regularization and initialization seed.
RANK = 50
ITERATIONS = 20
REG = 0.1
SEED = 7

# Shuffle files accumulate on disk between checkpoints, so a large fit checkpoints every iteration.
MAX_ITERATIONS_PER_CHECKPOINT = 7
SHUFFLE_BYTES_PER_CHECKPOINT = 2 << 30
# Batch the settings, at the cost of more stages, if one full-grid iteration could exceed this.
SHUFFLE_BYTES_PER_GRID = 8 << 30


class Setting(NamedTuple):
    """The rank and regularization of one model."""

    rank: int
    reg: float


def train_als(
    ratings: DataFrame,
    rank: int = RANK,
    iterations: int = ITERATIONS,
    reg: float = REG,
    seed: int = SEED,
) -> FactorModel:
    """Fit a model to rows of non-null `user_id`, `item_id` and `rating`, including duplicates."""
    return train_als_grid(ratings, [Setting(rank, reg)], iterations, seed)[0]


def train_als_grid(
    ratings: DataFrame,
    settings: Sequence[Setting],
    iterations: int = ITERATIONS,
    seed: int = SEED,
    core_fraction: float = 1.0,
) -> ModelGrid:
    """Fit one model per setting, with the same results as separate `train_als` calls.

    On small inputs the settings share every stage. On large inputs they share the rating blocks
    and run in batches, so that an iteration needs no more disk than the highest rank does alone.

    When fits run concurrently, `core_fraction` sizes this one for a fraction of the cluster.
    """
    layout = Layout(settings, "float")
    scratch = RollingScratch()
    batches = _batch_settings(ratings, layout)

    def fit_batch(batch: Layout) -> FactorModel:
        items, users = (side.with_layout(batch) for side in sides)
        return _run_als(items, users, users.deliver_random(seed), iterations)

    with scratch.step(), eager_shuffle_cleanup(ratings.sparkSession):
        widest_batch = max(batches, key=lambda batch: batch.width)
        sides = block_ratings(ratings, widest_batch, [ITEM, USER], core_fraction)
        models = [fit_batch(batch) for batch in batches]
    if len(models) == 1:
        return ModelGrid(models[0], layout.spans)
    with scratch.step(), eager_shuffle_cleanup(ratings.sparkSession):
        users = _concat_factors([model.users for model in models], USER)
        items = _concat_factors([model.items for model in models], ITEM)
    return ModelGrid(FactorModel(users, items, layout.width), layout.spans)


def continue_als(
    ratings: DataFrame,
    initial_factors: DataFrame,
    iterations: int,
    reg: float = REG,
    precision: str = "double",
) -> FactorModel:
    """Warm-start training from user or item `initial_factors`, using only the ratings they cover.

    Each iteration solves the opposite side first. Training is deterministic. Between steps,
    factors are stored in the given `precision`, either 'double' or 'float'.
    """
    key, covered_ratings, layout = _select_covered_ratings(
        ratings, initial_factors, reg, precision
    )
    first, second = block_ratings(covered_ratings, layout, [OPPOSITE_SIDE[key], key])
    return _run_als(first, second, first.receive_table(initial_factors), iterations)


def fold_in(
    ratings: DataFrame, fixed_factors: DataFrame, reg: float = REG
) -> DataFrame:
    """Solve for user factors given fixed item factors, or vice versa.

    Returns the id column, `n_ratings` and double-precision `features`. Ratings with no matching
    vector in `fixed_factors` are ignored.
    """
    key, covered_ratings, layout = _select_covered_ratings(
        ratings, fixed_factors, reg, "double"
    )
    if dict(fixed_factors.dtypes)["features"] == "array<float>":
        # Only the fixed factors are shuffled, and upcasting them to double afterwards is lossless.
        layout = Layout(layout.settings, "double", sent="float")
    with eager_shuffle_cleanup(ratings.sparkSession):
        (side,) = block_ratings(covered_ratings, layout, [OPPOSITE_SIDE[key]])
    return side.factor_table(_run_steps([side], side.receive_table(fixed_factors)))


def _batch_settings(ratings: DataFrame, layout: Layout) -> list[Layout]:
    """Group the settings into batches that are fitted together."""
    if len(layout.settings) == 1:
        return [layout]
    if 2 * ratings.count() * layout.record.itemsize <= SHUFFLE_BYTES_PER_GRID:
        return [layout]
    batches, remaining_width = [], 0
    for rank, reg in layout.settings:
        if rank > remaining_width:
            batches.append([])
            remaining_width = max(map(len, layout.spans))
        batches[-1].append((rank, reg))
        remaining_width -= rank
    return [Layout(batch, "float") for batch in batches]


def _concat_factors(tables: Sequence[DataFrame], key: str) -> DataFrame:
    """Concatenate each id's vectors across factor tables and materialize the result."""

    def append_features(acc: DataFrame, factors: DataFrame) -> DataFrame:
        joined = acc.join(factors.select(key, col("features").alias("more")), key)
        return joined.withColumn("features", concat("features", "more")).drop("more")

    return materialize(reduce(append_features, tables))


def _run_als(
    first: Side, second: Side, messages: DataFrame, iterations: int
) -> FactorModel:
    """Alternately solve `first` and `second`, starting from the factor `messages` for `first`."""
    if iterations < 1:
        raise ValueError("Training needs at least one iteration")
    iterations_in_budget = SHUFFLE_BYTES_PER_CHECKPOINT // (
        2 * first.most_bytes_per_step() + 1
    )
    steps_per_checkpoint = 2 * min(
        max(iterations_in_budget, 1), MAX_ITERATIONS_PER_CHECKPOINT
    )
    steps = [first, second] * iterations
    scratch = RollingScratch()
    while len(steps) > 1:
        # Start with an odd step count so every checkpoint holds `first`, usually the smaller side.
        n_steps = (len(steps) - 1) % steps_per_checkpoint or steps_per_checkpoint
        with scratch.step():
            solved, steps = _run_steps(steps[:n_steps], messages), steps[n_steps:]
        messages = steps[0].receive(solved)
    tables = {
        first.key: first.factor_table(solved),
        second.key: second.factor_table(_run_steps(steps, messages)),
    }
    return FactorModel(tables[USER], tables[ITEM], first.layout.width)


def _run_steps(sides: Sequence[Side], messages: DataFrame) -> DataFrame:
    """Solve the sides in order and materialize the last result so it survives executor loss."""
    with eager_shuffle_cleanup(messages.sparkSession):
        for side in sides[:-1]:
            messages = side.solve_and_deliver(messages)
        return materialize(sides[-1].solve(messages))


def _select_covered_ratings(
    ratings: DataFrame, factors: DataFrame, reg: float, precision: str
) -> tuple[str, DataFrame, Layout]:
    key = USER if USER in factors.columns else ITEM
    layout = Layout([Setting(vector_length(factors) or RANK, reg)], precision)
    covered_ratings = skew_join(
        ratings, factors.select(key), [key], spread_by=ratings.columns, how="left_semi"
    )
    return key, covered_ratings, layout
