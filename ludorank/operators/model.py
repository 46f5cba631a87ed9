"""Latent factor model that predicts a rating as the dot product of user and item vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size

from ludorank.functions.vectors import slice_vector
from ludorank.sources.folders import materialize

USER, ITEM = "user_id", "item_id"
OPPOSITE_SIDE = {USER: ITEM, ITEM: USER}


@dataclass(frozen=True)
class FactorModel:
    """Factor tables for `users` (`user_id`, `features`) and `items` (`item_id`, `features`).

    All vectors have length `rank`. A freshly trained model also has `n_ratings` in both tables.
    """

    users: DataFrame
    items: DataFrame
    rank: int

    @classmethod
    def from_tables(cls, users: DataFrame, items: DataFrame) -> FactorModel:
        """Build a model from two factor tables, inferring the rank from the vector length."""
        return cls(users, items, vector_length(items) or vector_length(users))

    def vectors(self, key: str) -> DataFrame:
        """Return the id column `key` and `features` from the matching factor table."""
        return {USER: self.users, ITEM: self.items}[key].select(key, "features")

    def with_side(self, key: str, factors: DataFrame) -> FactorModel:
        """Return a copy of the model with the factor table for `key` replaced."""
        return (
            replace(self, users=factors)
            if key == USER
            else replace(self, items=factors)
        )

    def restricted(self, key: str, df: DataFrame) -> FactorModel:
        """Return a copy of the model with the factors for `key` filtered to the ids in `df`."""
        ids = df.select(key).distinct()
        return self.with_side(
            key, materialize(self.vectors(key).join(ids, key, "left_semi"))
        )


@dataclass(frozen=True)
class ModelGrid(Sequence):
    """Models over the same users and items, stored as slices (`spans`) of the vectors in `wide`."""

    wide: FactorModel
    spans: Sequence[range]

    def __len__(self) -> int:
        return len(self.spans)

    def __getitem__(self, index: int) -> FactorModel:
        span = self.spans[index]
        sliced_cols = {"features": slice_vector("features", span)}
        users = self.wide.users.withColumns(sliced_cols)
        items = self.wide.items.withColumns(sliced_cols)
        return FactorModel(users, items, len(span))


def vector_length(factors: DataFrame) -> int:
    """Return the length of the vectors in a factor table, or 0 if the table is empty."""
    first_row = factors.select(size("features")).first()
    return first_row[0] if first_row else 0


def union_sides(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union a per-user and a per-item table, keyed by `side` ('user' or 'item') and `id`."""

    def label_side(df: DataFrame, side: str, key: str) -> DataFrame:
        return df.select(lit(side).alias("side"), col(key).alias("id"), "*").drop(key)

    return label_side(users, "user", USER).unionByName(label_side(items, "item", ITEM))
