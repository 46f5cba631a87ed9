"""Tests that row numbering, prefix sums and joins are correct and avoid task skew."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from ludorank.operators.ordering import (
    last_per_key,
    with_row_numbers,
    top_k_per_group,
    with_prefix_sum,
)
from ludorank.operators.skew import skew_join, skew_join_many_to_many
from ludorank.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.settings import override_settings


@pytest.fixture(autouse=True)
def all_partitions_kept(spark):
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def facts(spark):
    """A skewed fact table where key 0 and null each account for a third of the rows."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 1000)
    return spark.range(6000).withColumn("key", key)


@pytest.fixture
def dimension(spark):
    return spark.range(900).select(col("id").alias("key"), (-col("id")).alias("value"))


def test_row_numbers_are_contiguous_across_partitions(spark):
    numbered_df = with_row_numbers(
        spark.range(1000).repartition(7), [desc("id")], "number", after=10
    )
    assert_same_rows(
        numbered_df, [{"number": 1010 - id_, "id": id_} for id_ in range(1000)]
    )
    assert len(numbered_df.inputFiles()) > 1


def test_prefix_sum_spans_partitions_within_skewed_group(facts):
    totals_df = with_prefix_sum(
        facts.filter("key < 2"), ["id"], "id", "before", within=["key"]
    )
    for key in (0, 1):
        rows = collect_rows(totals_df.filter(col("key") == key).orderBy("id"))
        expected = accumulate(row["id"] for row in rows)
        assert [row["before"] + row["id"] for row in rows] == list(expected)
    assert "SinglePartition" not in get_physical_plan(totals_df)


def test_global_prefix_sum_avoids_single_partition(spark):
    totals_df = with_prefix_sum(spark.range(500), ["id"], "id", "before")
    assert_same_rows(
        totals_df, [{"id": id_, "before": sum(range(id_))} for id_ in range(500)]
    )
    assert "SinglePartition" not in get_physical_plan(totals_df)


def test_top_k_applies_partial_limit_before_shuffle(facts):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_k_per_group(facts, ["key"], ["id"], 3)
    )


def test_last_per_key_preserves_nulls_in_latest_row(spark):
    versions = [(1, None, "a"), (1, 2, None), (1, 1, "b")]
    df = create_small_dataframe(spark, versions, "k int, at int, v string")
    assert collect_rows(last_per_key(df, ["k"], ["at"])) == [
        {"k": 1, "at": 2, "v": None}
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(facts, dimension, as_if_large, how):
    joined_df = skew_join(facts, dimension, ["key"], spread_by=["id"], how=how)
    expected_df = facts.join(dimension, "key", how)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df, collect_rows(expected_df))


def test_skew_join_splits_hot_key_across_partitions(
    spark, facts, dimension, as_if_large
):
    with override_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = skew_join(facts, dimension, ["key"], spread_by=["id"], how="left")
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("value"))
            .collect()
        )
    assert max(row[1] for row in partition_stats) < facts.count() / 8


def test_many_to_many_join_splits_key_skewed_on_both_sides(spark, facts, as_if_large):
    right_df = spark.range(30).select(greatest(col("id") - 20, lit(0)).alias("key"))
    joined_df = skew_join_many_to_many(
        facts.filter("id < 12"), right_df, ["key"], spread_by=["id"]
    )
    assert_same_rows(
        joined_df, collect_rows(facts.filter("id < 12").join(right_df, "key"))
    )
    assert (
        joined_df.filter("key = 0").select(spark_partition_id()).distinct().count() > 2
    )


@pytest.mark.parametrize(("threshold", "broadcast"), [("10m", True), ("1k", False)])
def test_dimension_is_broadcast_only_within_threshold(
    spark, facts, dimension, threshold, broadcast
):
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        plan = get_physical_plan(skew_join(facts, dimension, ["key"], spread_by=["id"]))
    assert ("SortMergeJoin" not in plan) == broadcast


def test_small_fact_table_prefilters_large_dimension_with_semi_join(spark, dimension):
    small_facts_df = create_small_dataframe(
        spark, [(1, 5), (2, 5), (3, None), (4, 5000)], "id bigint, key bigint"
    )
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined_df = skew_join(
            small_facts_df, dimension, ["key"], spread_by=["id"], how="left"
        )
        assert "LeftSemi, BuildRight" in get_physical_plan(joined_df)
        assert_same_rows(
            joined_df, collect_rows(small_facts_df.join(dimension, "key", "left"))
        )
