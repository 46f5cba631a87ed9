"""K-means clustering of items by their latent factors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from ludorank.functions.vectors import euclidean_distance
from ludorank.operators.model import ITEM
from ludorank.sources.folders import materialize

ITEMS_PER_PARTITION = 100_000
MIN_PARTITIONS = 4
MAX_ITERATIONS = 50


def cluster_items(item_factors: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Return each item's cluster (identified by its smallest item id) and centroid distance."""
    points = item_factors.withColumn("point", array_to_vector("features"))
    assignments = _assign_clusters(points, n_clusters, seed)
    cluster_stats = materialize(
        assignments.groupBy("cluster").agg(
            F.min(ITEM).alias("cluster_id"),
            count("*").alias("cluster_size"),
            vector_to_array(Summarizer.mean(col("point"))).alias("mean"),
        )
    )
    return assignments.join(broadcast(cluster_stats), "cluster").select(
        ITEM,
        "cluster_id",
        "cluster_size",
        euclidean_distance("features", "mean").alias("distance"),
    )


def _assign_clusters(items: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    n_items = items.count()
    if min(n_items, n_clusters) < 2:
        return items.withColumn("cluster", lit(0))
    # Initialization samples by row position, so partition and sort deterministically to keep
    # results reproducible.
    n_partitions = max(n_items // ITEMS_PER_PARTITION, MIN_PARTITIONS)
    sorted_items = items.repartition(n_partitions, ITEM).sortWithinPartitions(ITEM)
    k_means = KMeans(
        featuresCol="point",
        predictionCol="cluster",
        k=n_clusters,
        maxIter=MAX_ITERATIONS,
        seed=seed,
    )
    return k_means.fit(sorted_items).transform(items)
