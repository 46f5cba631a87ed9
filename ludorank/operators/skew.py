"""Skew-aware joins that keep partitions balanced when one key has a large share of the rows."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from ludorank.operators.sizing import fits_broadcast, get_shuffle_partitions
from ludorank.sources.folders import materialize

MIN_HOT_ROWS = 1_000
ROW_KEY = "_row"

_hot_keys_cache: deque[tuple[tuple, DataFrame, HotKeys]] = deque(maxlen=16)


class HotKeys:
    """Keys with more than `threshold` rows, salted to about half that many rows per salt value.

    There are fewer hot keys than the row count divided by `threshold`. The default threshold is
    half the average rows per task, so the task count bounds the list regardless of data size.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], threshold: int | None = None
    ):
        spark = df.sparkSession
        if threshold is None:
            threshold = max(
                df.count() // (2 * get_shuffle_partitions(spark)), MIN_HOT_ROWS
            )
        hot_keys_table = (
            df.groupBy(*keys)
            .count()
            .filter(col("count") > threshold)
            .select(
                *(col(key).alias(f"_hot_{key}") for key in keys),
                ceil(2 * col("count") / threshold).cast("int").alias("_slices"),
            )
            .toArrow()
        )
        self.keys = list(keys)
        self._hot = (
            spark.createDataFrame(hot_keys_table) if hot_keys_table.num_rows else None
        )

    def __bool__(self) -> bool:
        return self._hot is not None

    def slice(self, df: DataFrame, spread_by: Sequence[str], name: str) -> DataFrame:
        """Add a salt column by hashing the `spread_by` columns; it is null for non-hot keys."""
        salt = pmod(xxhash64(*spread_by), col("_slices")).cast("int")
        return self._with_slice_count(df).withColumn(name, salt).drop("_slices")

    def copy_to_slices(self, df: DataFrame, name: str) -> DataFrame:
        """Replicate each row once per salt value of its key; non-hot keys get salt 0."""
        exploded_salt = explode(sequence(lit(0), coalesce("_slices", lit(1)) - 1))
        return (
            self._with_slice_count(df).withColumn(name, exploded_salt).drop("_slices")
        )

    def join(
        self,
        fact_df: DataFrame,
        dim_df: DataFrame,
        spread_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join on the keys, salting hot keys and replicating their dimension rows per salt value."""
        if not self:
            return fact_df.join(dim_df, self.keys, how)
        salted_df = self.slice(fact_df, spread_by, "_slice").fillna({"_slice": 0})
        replicated_df = self.copy_to_slices(dim_df, "_slice")
        return salted_df.join(replicated_df, [*self.keys, "_slice"], how).drop("_slice")

    def _with_slice_count(self, df: DataFrame) -> DataFrame:
        join_condition = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in self.keys]
        return df.join(broadcast(self._hot), join_condition, "left").select(
            *df.columns, "_slices"
        )


def skew_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_keys: Sequence[str],
    *,
    spread_by: Sequence[str] | None,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension table with few rows per key.

    A dimension within the broadcast threshold is broadcast. Otherwise, the fact keys are broadcast
    if they fit, so that a large dimension is filtered instead of shuffled. If both are large, hot
    keys (including null) are salted by the `spread_by` columns, which must uniquely identify the
    fact rows within a key. Pass None if `fact_df` may contain exact duplicates.

    `keys_from` is a cheaper DataFrame with the keys of all fact rows, used in place of `fact_df`
    to measure size and skew.
    """
    join_keys = list(join_keys)
    if fits_broadcast(dim_df):
        return fact_df.join(broadcast(dim_df), join_keys, how)
    fact_keys_df = (fact_df if keys_from is None else keys_from).select(join_keys)
    if fits_broadcast(fact_keys_df):
        return fact_df.join(prefilter_dimension(dim_df, fact_keys_df), join_keys, how)
    hot_keys = _get_hot_keys(fact_keys_df)
    if hot_keys and spread_by is None:
        return hot_keys.join(_with_row_key(fact_df), dim_df, [ROW_KEY], how).drop(
            ROW_KEY
        )
    return hot_keys.join(fact_df, dim_df, spread_by, how)


def prefilter_dimension(dim_df: DataFrame, fact_keys_df: DataFrame) -> DataFrame:
    """Filter a large dimension to the keys in `fact_keys_df`, if possible without shuffling it."""
    if fits_broadcast(dim_df) or not fits_broadcast(fact_keys_df):
        return dim_df
    return dim_df.join(
        broadcast(fact_keys_df.distinct()), fact_keys_df.columns, "left_semi"
    )


def skew_join_many_to_many(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Perform an inner `skew_join` where `right_df` may also have hot keys."""
    hot_keys = None if fits_broadcast(right_df) else HotKeys(right_df, join_keys)
    if not hot_keys:
        return skew_join(left_df, right_df, join_keys, spread_by=spread_by)
    salted_df = (
        hot_keys.slice(_with_row_key(right_df), [ROW_KEY], "_part")
        .fillna({"_part": 0})
        .drop(ROW_KEY)
    )
    replicated_df = hot_keys.copy_to_slices(left_df, "_part")
    return skew_join(
        replicated_df, salted_df, [*join_keys, "_part"], spread_by=spread_by
    ).drop("_part")


def _get_hot_keys(keys_df: DataFrame) -> HotKeys:
    """Return a table's hot keys, cached across joins. They affect query plans, never results."""
    cache_key = (
        keys_df.sparkSession,
        get_shuffle_partitions(keys_df.sparkSession),
        MIN_HOT_ROWS,
        keys_df.columns,
    )
    for entry_key, entry_df, hot_keys in tuple(_hot_keys_cache):
        if entry_key == cache_key and entry_df.sameSemantics(keys_df):
            return hot_keys
    hot_keys = HotKeys(keys_df, keys_df.columns)
    _hot_keys_cache.append((cache_key, keys_df, hot_keys))
    return hot_keys


def _with_row_key(df: DataFrame) -> DataFrame:
    """Add a `ROW_KEY` unique even for exact duplicates, materialized to be stable across retries."""
    return materialize(df.withColumn(ROW_KEY, monotonically_increasing_id()))
