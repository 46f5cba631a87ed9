"""Collect query rows to the driver in blocks that are small enough to broadcast."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ludorank.operators.ordering import with_prefix_sum
from ludorank.sources.folders import materialize

ROW_OVERHEAD_BYTES = 16


class Block(NamedTuple):
    rows: pa.Table
    is_last: bool


def collect_in_blocks(
    df: DataFrame, row_bytes: Column, block_bytes: int, order: Sequence[str]
) -> Iterator[Block]:
    """Collect all rows in one or more blocks, which may exceed `block_bytes` by less than a row."""
    sized_df = df.withColumn("_size", row_bytes.cast("bigint") + ROW_OVERHEAD_BYTES)
    total_bytes = sized_df.agg(F.sum("_size")).first()[0] or 0
    if total_bytes <= block_bytes:
        yield Block(df.toArrow(), is_last=True)
        return
    offsets_df = materialize(with_prefix_sum(sized_df, order, "_size", "_before"))
    for start in range(0, total_bytes, block_bytes):
        block = offsets_df.filter(
            col("_before").between(start, start + block_bytes - 1)
        )
        yield Block(
            block.select(df.columns).toArrow(),
            is_last=start + block_bytes >= total_bytes,
        )
