"""Connected components of the bipartite user-item rating graph.

User nodes are first eliminated by linking each user's items to the one with the smallest id. The
remaining item graph is contracted with the alternating large-star/small-star algorithm of Kiveris
et al., "Connected Components in MapReduce and Beyond" (2014), which takes roughly log(n) passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    posexplode,
    when,
)

from ludorank.operators.model import ITEM, USER, union_sides
from ludorank.operators.skew import skew_join
from ludorank.sources.folders import RollingScratch, materialize


def find_rating_components(ratings: DataFrame) -> DataFrame:
    """Return each user and item with its `component_id` (smallest item id) and component size."""
    min_item_per_user = materialize(ratings.groupBy(USER).agg(F.min(ITEM).alias("low")))
    edges = (
        skew_join(ratings, min_item_per_user, [USER], spread_by=["rating_id"])
        .select(col(ITEM).alias("high"), "low")
        .filter(col("high") != col("low"))
    )
    stars = contract_to_stars(materialize(edges.distinct())).toDF(ITEM, "root")

    def assign_component(df: DataFrame, key: str) -> DataFrame:
        with_root = skew_join(df, stars, [ITEM], spread_by=[key], how="left")
        return with_root.select(key, coalesce("root", ITEM).alias("component_id"))

    users = assign_component(min_item_per_user.withColumnRenamed("low", ITEM), USER)
    nodes = materialize(
        union_sides(users, assign_component(ratings.select(ITEM).distinct(), ITEM))
    )
    component_sizes = nodes.groupBy("component_id").agg(
        count_if(col("side") == "user").alias("n_users"),
        count_if(col("side") == "item").alias("n_items"),
    )
    with_sizes = skew_join(nodes, component_sizes, ["component_id"], spread_by=["id"])
    return with_sizes.select("side", "id", "component_id", "n_users", "n_items")


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire `high` -> `low` edges until each points to the minimum node of its component."""
    scratch = RollingScratch()
    while not _is_star_forest(edges):
        with scratch.step():
            edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest lower neighbour of its `low` node, if there is one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_join(edges, min_neighbours, ["low"], spread_by=["high"], how="left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    joined = skew_join(edges, _min_neighbours(edges), ["high"], spread_by=["low"])
    node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(node.alias("high"), col("least").alias("low")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has a total degree of 1."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.min("end").alias("end")
    )
    return nodes.filter((col("end") == 0) & (col("degree") > 1)).isEmpty()
