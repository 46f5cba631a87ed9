"""Corpus table readers, and a unique key for joining results back to their documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    xxhash64,
)

from ludorank.operators.ordering import with_row_numbers
from ludorank.operators.sizing import repartition_small_scan
from ludorank.operators.skew import skew_join


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text` and any additional columns."""
    return repartition_small_scan(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: `doc_id` and a `quality` of 0 or 1."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training: `item_id` and `text`."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


class KeyedCorpus:
    """A corpus whose `rows` hold a unique `doc_key` (ascending with the id), `doc_id` and `text`.

    The key is the id itself if all ids are non-null and distinct. Otherwise it is a surrogate row
    number, assigned once in id order with nulls last and ties broken by a hash of the text.
    """

    def __init__(self, docs: DataFrame):
        self._columns = docs.columns
        df = docs.select(
            col("doc_id").cast("bigint"),
            col("text").cast("string"),
            struct("*").dropFields("text").alias("rest"),
        )
        n_rows, n_ids = df.agg(count("*"), count_distinct("doc_id")).first()
        self._keys_are_ids = n_rows == n_ids
        if self._keys_are_ids:
            # Spark adds no null filter for a non-nullable join key, so all joins reuse one shuffle.
            self.whole_rows = df.withColumn("doc_key", coalesce("doc_id", lit(0)))
        else:
            order = [asc_nulls_last("doc_id"), xxhash64("text")]
            self.whole_rows = with_row_numbers(df, order, "doc_key")
        self.rows = self.whole_rows.select("doc_key", "doc_id", "text")

    def with_id_of(
        self, df: DataFrame, key_col: str, id_col: str, spread_by: str
    ) -> DataFrame:
        """Replace the document keys in `key_col` with their document ids in `id_col`."""
        if self._keys_are_ids:
            return df.withColumnRenamed(key_col, id_col)
        id_lookup = self.rows.select(
            col("doc_key").alias(key_col), col("doc_id").alias(id_col)
        )
        return skew_join(df, id_lookup, [key_col], spread_by=[spread_by]).drop(key_col)

    def with_rest(self, df: DataFrame) -> DataFrame:
        """Join all columns of `whole_rows` except `text` to `df` on `doc_key`."""
        return df.join(self.whole_rows.drop("text"), "doc_key")

    def original_columns(self, df: DataFrame) -> DataFrame:
        """Project a subset of `whole_rows` back to the input columns, with its current `text`."""
        columns = [
            col("text") if name == "text" else col("rest")[name]
            for name in self._columns
        ]
        return df.select(columns).toDF(*self._columns)
