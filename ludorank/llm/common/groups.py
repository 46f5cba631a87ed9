"""Operations on skewed groups, where a single group may hold a third of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

TILE_COLUMNS = ("low_block", "high_block")
_NUM_SALTS = 64


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    spread_by: Sequence[str],
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add per-`key` aggregates to each row, dropping groups that fail `having`.

    Unlike a window, this never moves a whole group to one partition. Rows are salted by the
    `spread_by` columns, and each group tracks its salts in a bitmask, so its aggregates are
    replicated only to those salts. Adaptive query execution may split the join further. `rows` is
    evaluated twice unless it is materialized.
    """
    salt = pmod(xxhash64(*spread_by), lit(_NUM_SALTS)).cast("int")
    salted = rows.withColumn("_salt", salt)
    groups = salted.groupBy(key).agg(
        bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    if having is not None:
        groups = groups.filter(having)
    all_salts = sequence(lit(0), lit(_NUM_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: bit_get("_salts", salt) == 1)
    replicated = groups.select(key, *aggregates, explode(used_salts).alias("_salt"))
    return salted.join(replicated, [key, "_salt"]).drop("_salt")


def replicate_to_tiles(
    rows: DataFrame, hash_cols: Sequence[str], n_blocks: Column
) -> DataFrame:
    """Replicate rows so that every pair in a group shares a tile of bounded size.

    Each row is hashed to a `block` of its group and copied to every tile (a pair of blocks, see
    `TILE_COLUMNS`) containing that block. Pairs within one block belong to its diagonal tile.
    """
    blocked = rows.withColumn("block", assign_block(hash_cols, n_blocks))
    return into_open_tiles(blocked, n_blocks, n_open=n_blocks)


def assign_block(hash_cols: Sequence[str], n_blocks: Column) -> Column:
    """Hash `hash_cols` to a deterministic block number from 0 to `n_blocks` - 1."""
    return pmod(xxhash64(*hash_cols), n_blocks).cast("int")


def into_open_tiles(rows: DataFrame, n_blocks: Column, n_open: Column) -> DataFrame:
    """Replicate rows to those tiles of their `block` that hold one of the first `n_open` blocks."""
    n_tiles = when(col("block") < n_open, n_blocks).otherwise(n_open).cast("int")
    return (
        rows.withColumn("_other", explode(sequence(lit(0), n_tiles - 1)))
        .withColumns(
            dict(
                zip(
                    TILE_COLUMNS,
                    [least("block", "_other"), greatest("block", "_other")],
                )
            )
        )
        .drop("_other")
    )
