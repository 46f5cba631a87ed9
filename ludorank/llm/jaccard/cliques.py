"""Find cliques in large clusters of near duplicates without pairwise comparisons.

A cluster's centre C is the set of shingles present in most nodes of its first block. If two sets
are missing m and m' shingles of C and have e and e' extra shingles, their intersection has at least
|C| - m - m' elements and their union at most |C| + e + e'. All sets with m + t e <= (1 - t) |C| / 2
therefore have pairwise similarity of at least t. This holds for any C, so the choice of centre only
affects how much of the search is pruned, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from ludorank.functions.arrays import run_lengths
from ludorank.llm.common.batches import (
    Batches,
    Columns,
    map_batches,
    text_slices,
    rebatch_by_key,
)
from ludorank.llm.common.groups import with_group_aggregates
from ludorank.llm.common.text import Texts
from ludorank.llm.jaccard.shingles import ShingleSets
from ludorank.operators.skew import skew_join
from ludorank.sources.folders import materialize


def find_cliques(
    large_shards: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each `node` near a centre, its clique's minimum node as `root`, and its `n_links` there.

    Each node is only compared with the centre of its largest shard, so cliques never overlap.
    """
    largest_shard = min_by(struct("shard", "block"), struct(-col("n_blocks"), "shard"))
    assignments = materialize(
        large_shards.groupBy("node", "copies").agg(largest_shard.alias("home"))
    )
    assigned_texts = materialize(
        assignments.join(texts, "node").select("node", "copies", "home.*", "text")
    )
    centres = _compute_centres(assigned_texts.filter(col("block") == 0), shingle_words)
    nodes = skew_join(assigned_texts, centres, ["shard"], spread_by=["node"])

    def filter_near_centre(batches: Batches) -> Iterator[Columns]:
        for batch, batch_texts in text_slices(batches):
            is_near = [
                is_near_centre(
                    shingles, np.frombuffer(centre.as_py(), np.uint64), threshold
                )
                for shingles, centre in zip(
                    ShingleSets.of(batch_texts, shingle_words).split(), batch["centre"]
                )
            ]
            yield batch.select(["shard", "node", "copies"]).filter(is_near).columns

    members = materialize(
        map_batches(
            nodes, filter_near_centre, "shard bigint, node bigint, copies bigint"
        )
    )
    cliques = with_group_aggregates(
        members, "shard", ["node"], root=F.min("node"), n_rows=F.sum("copies")
    )
    n_links = col("n_rows") - col("copies")
    return materialize(cliques.select("node", "root", n_links.alias("n_links")))


def is_near_centre(
    shingles: np.ndarray, centre: np.ndarray, threshold: Fraction
) -> bool:
    """Check whether a set is close enough to `centre` that any two such sets meet `threshold`."""
    numerator, denominator = threshold.as_integer_ratio()
    n_common = len(np.intersect1d(shingles, centre, assume_unique=True))
    n_missing = len(centre) - n_common
    n_extra = len(shingles) - n_common
    return 2 * (denominator * n_missing + numerator * n_extra) <= (
        denominator - numerator
    ) * len(centre)


def _compute_centres(blocks: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each shard's `centre` as packed hashes, using a single block of bounded size."""

    def find_majority_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "shard"):
            shards = batch["shard"].to_numpy()
            for start, size in zip(*run_lengths(shards)):
                sets = ShingleSets.of(
                    Texts.from_arrow(batch["text"][start : start + size]), shingle_words
                )
                shingles, counts = np.unique(sets.hashes, return_counts=True)
                yield [shards[start]], [shingles[2 * counts > size].tobytes()]

    by_shard = (
        blocks.select("shard", "text")
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    return materialize(
        map_batches(by_shard, find_majority_shingles, "shard bigint, centre binary")
    )
