"""Rating predictions for user-item pairs."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    lit,
    pmod,
    posexplode_outer,
    shiftright,
    when,
    xxhash64,
)

from ludorank.functions.vectors import dot
from ludorank.operators.model import ITEM, USER, FactorModel, ModelGrid
from ludorank.operators.sizing import cores, fits_broadcast, repartition_small_scan
from ludorank.operators.skew import HotKeys, skew_join
from ludorank.sources.folders import materialize

VECTOR_COLUMNS = ("user_vector", "item_vector")

# Each task holds one block's user vectors in a hash table and sorts the block's pairs by item.
MAX_BLOCK_BYTES = 256 << 20
BYTES_PER_HASHED_ROW = 100
BYTES_PER_SORTED_PAIR = 64


def predict_ratings(
    model: FactorModel,
    pairs: DataFrame,
    row_key: Sequence[str],
    *,
    drop_cold: bool = False,
    keep_vectors: bool = False,
    name: str = "prediction",
    details: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Add the model's unclipped prediction to each row of `pairs`, identified by `row_key`.

    A pair whose user or item has no vector gets null, never NaN, or is dropped with `drop_cold`.
    Set `keep_vectors` to also return `user_vector` and `item_vector`.

    `details` maps either id column to a table with one row per id. Its other columns are joined
    along with the vectors, which avoids an extra shuffle when there are many pairs.
    """
    details = details or {}
    joined_df = _join_vectors(
        model, pairs, row_key, "inner" if drop_cold else "left", **details
    )
    detail_cols = [
        column for key, table in details.items() for column in table.drop(key).columns
    ]
    output_cols = [
        *pairs.columns,
        *detail_cols,
        *(VECTOR_COLUMNS if keep_vectors else ()),
    ]
    return joined_df.select(
        *output_cols, dot(*VECTOR_COLUMNS, range(model.rank)).alias(name)
    )


def predict_with_model_grid(
    grid: ModelGrid, pairs: DataFrame, row_key: Sequence[str]
) -> DataFrame:
    """Score each pair with every model in one join; a 1-based `grid_no` identifies the model."""
    dot_products = (dot(*VECTOR_COLUMNS, span) for span in grid.spans)
    return (
        _join_vectors(grid.wide, pairs, row_key, "left")
        .withColumn("products", array(*dot_products))
        .select(
            *pairs.columns, posexplode_outer("products").alias("grid_no", "prediction")
        )
        .withColumn("grid_no", col("grid_no") + 1)
    )


def predict_rating(model: FactorModel, user_id: int, item_id: int) -> float | None:
    """Predict the rating for one pair, pushing the id filters down to the factor scans."""
    user = model.users.filter(col(USER) == user_id).select("features").first()
    item = model.items.filter(col(ITEM) == item_id).select("features").first()
    if user is None or item is None:
        return None
    return sum(a * b for a, b in zip(user.features, item.features, strict=True))


def score_requests(model: FactorModel, requests: DataFrame) -> DataFrame:
    """Add a `prediction` to resolved requests, and an `outcome` giving the reason if it is null."""
    outcome = (
        when(col(USER).isNull(), "unknown_name")
        .when(col("user_vector").isNull(), "cold_user")
        .when(col("item_vector").isNull(), "cold_item")
        .otherwise("ok")
    )
    return _join_vectors(model, requests, ["request_id"], "left").select(
        *requests.columns,
        outcome.alias("outcome"),
        dot(*VECTOR_COLUMNS, range(model.rank)).alias("prediction"),
    )


def score_with_fallback(
    model: FactorModel, requests: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Score requests from the first available `source`: model, then item, user or global mean."""
    predictions = predict_ratings(model, requests, ["request_id"], name="model")
    for key, source in ((ITEM, "item_mean"), (USER, "user_mean")):
        means = ratings.groupBy(key).agg(avg("rating").alias(source))
        predictions = skew_join(
            predictions,
            means,
            [key],
            spread_by=["request_id"],
            how="left",
            keys_from=requests,
        )
    predictions = predictions.withColumn(
        "global_mean", lit(mean_rating(ratings)).cast("double")
    )
    sources = ["model", "item_mean", "user_mean", "global_mean"]
    available_sources = (when(col(source).isNotNull(), source) for source in sources)
    return predictions.select(
        "request_id",
        coalesce(*available_sources, lit("none")).alias("source"),
        coalesce(*sources).alias("prediction"),
    )


def resolve_requests(requests: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Look up each request's `user_id` by name, materializing the result for downstream joins."""
    resolved_df = skew_join(
        requests, dictionary, ["user_name"], spread_by=["request_id"], how="left"
    )
    return materialize(resolved_df.select("request_id", "user_name", USER, ITEM))


def mean_rating(ratings: DataFrame) -> float | None:
    """Return the mean of all ratings, or None if there are none."""
    return ratings.agg(avg("rating")).first()[0]


def _join_vectors(
    model: FactorModel,
    pairs: DataFrame,
    row_key: Sequence[str],
    how: str,
    **details: DataFrame,
) -> DataFrame:
    """Join `user_vector`, `item_vector` and any user or item `details` to the pairs.

    Users are the larger side and are joined first, so the pairs are shuffled without vectors. If
    the item join would need a second shuffle of many pairs, both are joined in blocks instead.
    """
    if not (fits_broadcast(model.vectors(ITEM)) or fits_broadcast(pairs.select(ITEM))):
        return _join_in_blocks(model, pairs, row_key, how, **details)
    joined_df = repartition_small_scan(pairs, *row_key)
    # Join details before vectors, user details last, so the user vector join reuses their shuffle.
    for key in (key for key in (ITEM, USER) if key in details):
        joined_df = skew_join(
            joined_df,
            details[key],
            [key],
            spread_by=row_key,
            how="left",
            keys_from=pairs,
        )
    for key, vector_col in zip((USER, ITEM), VECTOR_COLUMNS):
        vectors = model.vectors(key).toDF(key, vector_col)
        joined_df = skew_join(
            joined_df, vectors, [key], spread_by=row_key, how=how, keys_from=pairs
        )
    return joined_df


def _join_in_blocks(
    model: FactorModel,
    pairs: DataFrame,
    row_key: Sequence[str],
    how: str,
    **details: DataFrame,
) -> DataFrame:
    """Shuffle the pairs once into user blocks, then join the vectors within each block.

    A block receives one copy of each vector its pairs reference. Item vectors are sort-merge
    joined rather than held in memory, which allows large blocks and little replication. The pairs
    of a hot user are salted across consecutive blocks.
    """
    user_vectors = model.vectors(USER).toDF(USER, "user_vector")
    item_vectors = model.vectors(ITEM).toDF(ITEM, "item_vector")
    element_bytes = (
        4 if dict(user_vectors.dtypes)["user_vector"] == "array<float>" else 8
    )
    n_pairs = pairs.count()
    row_bytes = BYTES_PER_HASHED_ROW + element_bytes * model.rank
    memory_bytes = user_vectors.count() * row_bytes + n_pairs * BYTES_PER_SORTED_PAIR
    n_blocks = max(math.ceil(memory_bytes / MAX_BLOCK_BYTES), cores(pairs.sparkSession))

    # Cast first: equal ids produce the same hash only if they have the same type.
    block_id = shiftright(
        xxhash64(col(USER).try_cast(user_vectors.schema[USER].dataType)), 1
    )
    if hot_keys := HotKeys(pairs, [USER], n_pairs // (4 * n_blocks) + 1):
        pairs = hot_keys.slice(pairs, row_key, "_slice")
        block_id += coalesce("_slice", lit(0))
    block_id = pmod(block_id, lit(n_blocks)).cast("int")
    pairs = pairs.withColumn("_block", block_id).drop("_slice")

    def partition_by_user_block(df: DataFrame) -> DataFrame:
        if hot_keys:
            df = hot_keys.copy_to_slices(df, "_slice").filter(col("_slice") < n_blocks)
        df = df.withColumn("_block", block_id).drop("_slice")
        return df.repartitionById(n_blocks, "_block").hint("shuffle_hash")

    block_items = pairs.select("_block", ITEM).distinct()
    if ITEM in details:
        block_items = block_items.join(details[ITEM], ITEM, "left")
    block_items = block_items.join(item_vectors, ITEM, how).repartitionById(
        n_blocks, "_block"
    )

    joined_df = pairs.repartitionById(n_blocks, "_block")
    joined_df = joined_df.join(block_items.hint("merge"), ["_block", ITEM], how)
    if USER in details:
        joined_df = joined_df.join(
            partition_by_user_block(details[USER]), ["_block", USER], "left"
        )
    return joined_df.join(
        partition_by_user_block(user_vectors), ["_block", USER], how
    ).drop("_block")
