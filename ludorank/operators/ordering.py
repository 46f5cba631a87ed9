"""Row numbers, prefix sums and top rows per group, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from ludorank.sources.folders import materialize

Order = Sequence[Column | str]

# Scores that match to this many decimal places are ties, regardless of summation order.
TIE_DECIMALS = 9


def desc_rounded(score_col: str) -> Column:
    """Return a descending sort key, rounded so that floating-point error does not break ties."""
    return F.round(score_col, TIE_DECIMALS).desc()


def with_row_numbers(
    df: DataFrame, order_by: Order, output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers from `after + 1`; `order_by` must uniquely identify each row.

    Each task sorts and numbers one range partition. Only per-partition statistics are collected,
    to offset each partition's row numbers by the sizes of the preceding partitions.
    """
    partitioned_df = _materialize_range_partitions(df, order_by)
    partition_stats = partitioned_df.groupBy("_range").agg(count("*"), F.min("_serial"))
    row_number = col("_serial") + _range_offset(partition_stats, after + 1)
    return partitioned_df.select(row_number.alias(output_col), *df.columns)


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum id in `id_col`, or 0 if there is none. New ids start after this value."""
    return df.agg(F.max(id_col)).first()[0] or 0


def with_prefix_sum(
    df: DataFrame,
    order_by: Order,
    value_col: str,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of `value_col` over all preceding rows in the same `within` group.

    A group may span any number of range partitions. A window sums its rows in each partition,
    then its subtotals from preceding partitions are added. The `within` columns must not be null.
    """
    partitioned_df = _materialize_range_partitions(df, [*within, *order_by])
    window_keys = [*within, "_range"]
    subtotals = partitioned_df.groupBy(window_keys).agg(
        F.sum(value_col).alias("_subtotal")
    )
    if within:
        offset = _exclusive_prefix_sum("_subtotal", within, ["_range"])
        partitioned_df = partitioned_df.join(
            subtotals.withColumn("_carried", offset), window_keys
        )
    else:
        partitioned_df = partitioned_df.withColumn(
            "_carried", _range_offset(subtotals.select("*", lit(0)), 0)
        )
    prefix_sum = col("_carried") + _exclusive_prefix_sum(
        value_col, window_keys, ["_serial"]
    )
    return partitioned_df.select(*df.columns, prefix_sum.alias(output_col))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first `k` rows of each group with a 1-based `rank`.

    Spark plans this pattern as a window group limit, so each task emits at most `k` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by `order_by`, plus any `aggregates` over all rows of the key.

    Uses an aggregation so that rows of a hot key are partially aggregated before the shuffle.
    """
    value_cols = [column for column in df.columns if column not in keys]
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    last_row = max_by(struct(value_cols), struct(*order_by)).alias("_last")
    deduplicated_df = (
        df.groupBy(*keys)
        .agg(last_row, *agg_exprs)
        .select(*keys, "_last.*", *aggregates)
    )
    return deduplicated_df.select(*df.columns, *aggregates)


def _materialize_range_partitions(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort rows, adding a partition id (`_range`) and counter (`_serial`).

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(sorted_df.withColumns(position_cols))


def _range_offset(partition_stats: DataFrame, start: int) -> Column:
    """Return the offset that makes partitions contiguous, from rows of (id, size, first value)."""
    sorted_stats = sorted(partition_stats.collect())
    offsets = np.zeros(sorted_stats[-1][0] + 1 if sorted_stats else 1, dtype=np.int64)
    for partition_id, size, first_value in sorted_stats:
        offsets[partition_id] = start - first_value
        start += size
    return get(lit(offsets), "_range")


def _exclusive_prefix_sum(
    value_col: str, group_cols: Sequence[str], order_by: Order
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - col(value_col)
