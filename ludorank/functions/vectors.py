"""Double-precision arithmetic on factor vector columns, referenced by name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    exists,
    expr,
    lit,
    sqrt,
    try_divide,
    when,
    zip_with,
)


def dot(left: str, right: str, indices: range) -> Column:
    """Compute the dot product over `indices`; return null if either vector is null.

    The sum is unrolled because Spark generates code for plain expressions but interprets array
    lambdas, which is several times slower. Shorter vectors fall back to the lambda form. That
    branch also makes Spark split the sum into small methods, instead of fusing it into one that is
    too large for the JIT compiler.
    """
    terms = [f"double(get({left}, {i})) * double(get({right}, {i}))" for i in indices]
    products = zip_with(
        slice_vector(left, indices),
        slice_vector(right, indices),
        lambda a, b: a.cast("double") * b,
    )
    in_bounds = array_size(left) >= max(indices.stop, 1)
    return when(in_bounds, expr(_balanced_sum(terms or ["0d"]))).otherwise(
        _array_sum(products)
    )


def cosine(left: str, right: str, indices: range) -> Column:
    """Compute the cosine similarity; return null if either vector is zero."""
    squared_norm_product = dot(left, left, indices) * dot(right, right, indices)
    return try_divide(dot(left, right, indices), sqrt(squared_norm_product))


def euclidean_distance(left: str, right: str) -> Column:
    """Compute the Euclidean distance between two vectors."""
    return sqrt(
        _array_sum(zip_with(left, right, lambda a, b: (a.cast("double") - b) ** 2))
    )


def is_nonzero(vector: str) -> Column:
    """Check whether the vector has any nonzero element."""
    return exists(vector, lambda x: x != 0)


def slice_vector(vector: str, indices: range) -> Column:
    """Slice a vector by a contiguous range of zero-based indices."""
    return F.slice(vector, indices.start + 1, len(indices))


def _array_sum(terms: Column) -> Column:
    return aggregate(terms, lit(0.0), lambda acc, x: acc + x)


def _balanced_sum(terms: list[str]) -> str:
    mid = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )
