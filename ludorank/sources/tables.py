"""Schemas and readers for the input tables."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from ludorank.sources.database import DatabaseTable, is_database
from ludorank.sources.folders import Folder
from ludorank.sources.store import Table, VersionedFolder

SCHEMAS = {
    "raw_responses": "raw_id bigint, url string, status string, body string",
    "fetch_outcomes": (
        "fetch_id bigint, url string, http_code int, error_text string, body string, "
        "finished_at timestamp"
    ),
    "item_catalog": (
        "item_id bigint, item_type string, item_name string, year_published string, "
        "image string, thumbnail string, ratings_count int"
    ),
    "item_ratings": (
        "rating_id bigint, user_name string, user_id bigint, item_id bigint, rating float, "
        "comment string"
    ),
    "rating_lines": "line_id bigint, line string",
    "rate_event_log": "event_no bigint, sent_at timestamp, payload string",
    "score_requests": "request_id bigint, user_name string, item_id bigint",
    "user_factors": "user_id bigint, features array<float>",
    "item_factors": "item_id bigint, features array<float>",
}

MODEL_FOLDER = "model"
FACTOR_TABLES = ("user_factors", "item_factors")


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read an input table with its declared schema, or a wider `schema` with columns it may lack.

    A table published in `data_dir` takes precedence over the plain `<name>.parquet`, so one job's
    output folder can be the next job's input. If `data_dir` is a JDBC URL, the table is read from
    that database.
    """
    schema = schema or SCHEMAS[name]
    if is_database(data_dir):
        return DatabaseTable(spark, data_dir, name).snapshot(schema)
    return spark.read.schema(schema).parquet(*_get_table_paths(spark, data_dir, name))


def read_table_or_empty(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read an input table, or return an empty DataFrame if the table does not exist yet."""
    if is_database(data_dir):
        is_missing = not DatabaseTable(spark, data_dir, name).exists()
    else:
        folder = Folder(spark, data_dir)
        is_missing = folder.exists() and not {name, f"{name}.parquet"} & set(
            folder.names()
        )
    if is_missing:
        return create_small_dataframe(spark, [], schema or SCHEMAS[name])
    return read_table(spark, data_dir, name, schema)


def read_companion(
    spark: SparkSession, data_dir: str, table_name: str, companion_name: str
) -> DataFrame | None:
    """Read a companion table published with an input table, or return None if missing."""
    if is_database(data_dir):
        return None
    table = Table(Folder(spark, data_dir) / table_name)
    return table.companion(companion_name) if table.exists() else None


def get_table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint for detecting changes to a table.

    File-based tables need only a file listing; database tables require a full scan.
    """
    if is_database(data_dir):
        hash_input_df = DatabaseTable(spark, data_dir, name).read()
    else:
        files_df = spark.read.load(
            _get_table_paths(spark, data_dir, name), format="binaryFile"
        )
        hash_input_df = files_df.select("path", "length", "modificationTime")
    count, checksum = hash_input_df.agg(
        F.count("*"), F.sum(xxhash64("*").cast("decimal(38)"))
    ).first()
    return f"{count}:{checksum}"


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, with its size known to the optimizer."""
    parsed_schema = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(parsed_schema.names)
    }
    return spark.createDataFrame(pa.table(columns), parsed_schema)


def ratings_from_rows(
    spark: SparkSession, rows: Sequence[tuple[int, int, float]]
) -> DataFrame:
    """Create a DataFrame from `(user_id, item_id, rating)` tuples for training or scoring."""
    return create_small_dataframe(
        spark, rows, "user_id bigint, item_id bigint, rating double"
    )


def _get_table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    is_factor_table = name in FACTOR_TABLES
    versioned_folder = VersionedFolder(
        Folder(spark, data_dir) / (MODEL_FOLDER if is_factor_table else name)
    )
    if not versioned_folder.exists():
        return [f"{data_dir}/{name}.parquet"]
    return [
        f"{path}/{name}" if is_factor_table else path
        for path in versioned_folder.paths()
    ]
