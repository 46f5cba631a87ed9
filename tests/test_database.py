"""Tests for JDBC tables, using an embedded database private to the test process."""

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id
from ludorank.sources.database import DatabaseTable, create_embedded_database_url
from ludorank.sources.tables import create_small_dataframe
from tests import tables
from tests.compare import get_physical_plan


@pytest.fixture
def url(spark):
    return create_embedded_database_url(spark)


@pytest.fixture
def short_names(spark, url):
    """A table with uppercase column names and a NAME column limited to VARCHAR(5)."""
    initial_df = create_small_dataframe(spark, [(1, "old")], "ID bigint, NAME string")
    initial_df.write.option("createTableColumnTypes", "NAME VARCHAR(5)").jdbc(
        url, "names"
    )
    return DatabaseTable(spark, url, "names")


def names(spark, *values):
    return create_small_dataframe(
        spark, list(enumerate(values)), "id bigint, name string"
    )


def read_stored_names(table):
    return sorted(row[1] for row in table.read(split_by="id").collect())


def test_replace_preserves_schema_and_is_atomic(spark, short_names):
    short_names.replace(names(spark, "a", "b"))
    with pytest.raises(Exception, match="truncation"):
        short_names.replace(names(spark, "c", "much too long"))
    assert read_stored_names(short_names) == ["a", "b"]


def test_duplicates_from_task_retry_are_not_published(spark, short_names, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def duplicate_first_write(writer, url, table, **options):
        monkeypatch.undo()
        original_jdbc(writer, url, table, **options)
        original_jdbc(writer, url, table, mode="append", **options)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    short_names.append(names(spark, "new"))
    assert read_stored_names(short_names) == ["new", "old"]


def test_partitioned_read_balances_sparse_ids_and_pushes_down_filters(spark, url):
    ids = [(id_,) for id_ in [None, -(1 << 62), *range(400), 1 << 62]]
    # Dummy credentials; the embedded database accepts any.
    table = DatabaseTable(
        spark, url, "ids", {"user": "someone", "password": "none"}, connections=4
    )
    table.append(create_small_dataframe(spark, ids, "id bigint"))
    df = table.read(split_by="id")
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(ids) and max(partition_sizes) < 110
    assert "EqualTo(id,7)" in get_physical_plan(df.filter("id = 7"))


def test_failed_append_records_no_attempts(spark, short_names):
    with pytest.raises(Exception, match="truncation"):
        short_names.append(names(spark, "much too long"), attempts=spark.range(1))
    assert short_names.beside("attempts").read().isEmpty()
