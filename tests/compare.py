"""Helpers for order-insensitive DataFrame comparison with floating-point tolerance."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq


def collect_rows(df):
    """Collect the rows of a DataFrame as dictionaries."""
    return _normalize_arrow_types(df.toArrow()).to_pylist()


def read_stored_rows(data_dir, table):
    """Read the rows of an input table as dictionaries."""
    return _normalize_arrow_types(
        pq.read_table(f"{data_dir}/{table}.parquet")
    ).to_pylist()


def run_sql(statement, data_dir):
    """Run a DuckDB statement on the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_table(df, expected):
    """Assert that the DataFrame has the same columns, types and rows as an Arrow table."""
    actual = _normalize_arrow_types(df.toArrow())
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    _assert_same(actual.to_pylist(), expected.to_pylist(), actual.column_names)


def assert_same_rows(df, expected):
    """Assert that the DataFrame's rows match a list of dictionaries, ignoring their extra keys."""
    _assert_same(collect_rows(df), expected, df.columns)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _assert_same(actual, expected, columns):
    actual, expected = (
        sorted(([row[name] for name in columns] for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if not _is_close(actual_row, expected_row):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted):
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _normalize_arrow_types(table):
    """Cast timestamps to timezone-naive UTC and make list elements unnamed and nullable."""

    def normalize_type(data_type):
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )
