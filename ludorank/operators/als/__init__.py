"""Alternating least squares on explicit ratings.

Every function here minimizes the sum over ratings of `(rating - u . v)^2 + reg * (|u|^2 + |v|^2)`,
the same objective as MLlib's ALS. It is reimplemented on DataFrames because the jobs need features
that MLlib lacks: 64-bit ids, warm starts from saved factors, several hyperparameter settings in
one pass over the ratings, and splitting the ratings of heavily skewed items across tasks.
"""

from ludorank.operators.als.training import (
    ITERATIONS,
    RANK,
    REG,
    SEED,
    Setting,
    continue_als,
    fold_in,
    train_als,
    train_als_grid,
)

__all__ = [
    "ITERATIONS",
    "RANK",
    "REG",
    "SEED",
    "Setting",
    "continue_als",
    "fold_in",
    "train_als",
    "train_als_grid",
]
