"""Link documents with similar word shingle sets and group them into connected components.

1. Documents with identical sets collapse into one node, so duplicates cost the same as one text.
2. Nodes that share a signature (see `shingles`) are assigned to a shard keyed by their minimum node.
   Near duplicates share most signatures and so occupy few shards. Nodes that share none are skipped.
3. Shards are split into tiles of bounded size, in which DivideSkip computes the exact overlaps.
4. The union-find trees from all tiles are merged into connected components.

No link is missed, and pairs are never materialized as rows. Shingles are compared by 64-bit hashes.
In a large cluster of distinct near duplicates, links among nodes close to the centre are counted in
linear time (see `cliques`), and only the remaining nodes are compared with the whole cluster.
Deduplication does not need link counts, so it skips tiles whose nodes are already connected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ludorank.functions.arrays import run_lengths, to_list_array
from ludorank.llm.common.batches import Batches, Columns, map_batches, text_slices
from ludorank.llm.common.corpus import KeyedCorpus
from ludorank.llm.common.groups import (
    TILE_COLUMNS,
    assign_block,
    into_open_tiles,
    with_group_aggregates,
)
from ludorank.llm.common.recurring import find_duplicate_keys
from ludorank.llm.jaccard.cliques import find_cliques
from ludorank.llm.jaccard.shingles import (
    ShingleSets,
    build_frequency_levels,
    compute_signatures,
    hashes_to_slots,
)
from ludorank.llm.jaccard.tiles import LINK_SCHEMA, link_tiles
from ludorank.operators.components import contract_to_stars
from ludorank.operators.parallel import broadcast_with_code
from ludorank.operators.sizing import get_shuffle_partitions
from ludorank.operators.skew import skew_join
from ludorank.sources.folders import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

BLOCK_NODES = 384
BLOCK_SHINGLES = 200_000

# Frequencies only determine shingle order, and any order gives the same links. Shingles are counted
# only in corpus slices where they reach a minimum count, and the most frequent ones are broadcast.
PROFILE_SLICE_BYTES = 4 << 20
MIN_COUNT_IN_SLICE = 3
MAX_FREQUENT_SHINGLES = 1 << 19

_PROFILE_SCHEMA = (
    "doc_key bigint, doc_id bigint, n_shingles bigint, digest binary, "
    "frequent array<struct<slot: int, count: int>>"
)


class _MatchContext(NamedTuple):
    """The `text` of each `node`, with the shingle width and similarity threshold for matching."""

    texts: DataFrame
    width: int
    threshold: Fraction


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each document.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than
    `shingle_words` words forms one shingle. Two rows are linked if the Jaccard similarity of their
    sets is at least `min_similarity`. `component_id` is the minimum id in a connected component.

    Null or blank texts have an empty set and no links. Duplicate rows are linked to each other.
    Null ids sort last; other columns are ignored.
    """
    corpus = KeyedCorpus(docs.select("doc_id", "text"))
    components = _assign_components(
        corpus.rows, shingle_words, min_similarity, _find_all_links
    )
    labelled = corpus.with_id_of(
        components, "root", "component_id", spread_by="doc_key"
    )
    return labelled.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Keep one row with the minimum id per `jaccard_join` component, preserving all columns."""
    corpus = KeyedCorpus(docs)
    components = _assign_components(
        corpus.rows, shingle_words, min_similarity, _find_spanning_links
    )
    duplicate_keys = components.filter(col("doc_key") != col("root")).select("doc_key")
    return corpus.original_columns(
        corpus.whole_rows.join(duplicate_keys, "doc_key", "left_anti")
    )


def _assign_components(
    corpus: DataFrame,
    shingle_words: int,
    min_similarity: float,
    find_links: Callable[[DataFrame, _MatchContext], DataFrame],
) -> DataFrame:
    """Return each document's key, id, set size, component `root` key and number of links found."""
    if shingle_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "Shingles need a word or more, and the similarity must be in (0, 1]"
        )
    threshold = Fraction(min_similarity).limit_denominator()
    profiles = materialize(_profile_documents(corpus, shingle_words))
    doc_nodes = materialize(
        with_group_aggregates(
            profiles, "digest", ["doc_key"], node=F.min("doc_key"), copies=count("*")
        ).select("doc_key", "doc_id", "n_shingles", "node", "copies")
    )
    nodes = doc_nodes.filter(col("doc_key") == col("node")).select(
        "node", "copies", "n_shingles"
    )
    shared_signatures = _find_shared_signatures(
        corpus, profiles, shingle_words, threshold
    ).join(nodes, "node")
    matching = _MatchContext(
        corpus.select(col("doc_key").alias("node"), "text"), shingle_words, threshold
    )
    links = find_links(
        _assign_blocks(_shards(materialize(shared_signatures))), matching
    )

    linked = skew_join(
        doc_nodes, _merge_trees(links), ["node"], spread_by=["doc_key"], how="left"
    )
    has_words = col("n_shingles") > 0
    n_links = col("copies") - 1 + coalesce("n_links", lit(0))
    return linked.select(
        "doc_key",
        "doc_id",
        "n_shingles",
        when(has_words, coalesce("root", "node"))
        .otherwise(col("doc_key"))
        .alias("root"),
        when(has_words, n_links).otherwise(0).alias("n_links"),
    )


def _profile_documents(corpus: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each set's size and digest, and list each slice's frequent shingles on its first row."""

    def profile_batches(batches: Batches) -> Iterator[Columns]:
        for batch, texts in text_slices(batches, PROFILE_SLICE_BYTES):
            sets = ShingleSets.of(texts, shingle_words)
            sorted_hashes = np.sort(sets.hashes)
            run_starts, counts = run_lengths(sorted_hashes)
            is_frequent = counts >= MIN_COUNT_IN_SLICE
            fields = (
                hashes_to_slots(sorted_hashes[run_starts[is_frequent]]),
                counts[is_frequent],
            )
            frequent = to_list_array(
                np.pad([is_frequent.sum()], (0, texts.size - 1)),
                pa.StructArray.from_arrays(fields, ["slot", "count"]),
            )
            yield batch["doc_key"], batch[
                "doc_id"
            ], sets.sizes, sets.digests(), frequent

    return map_batches(corpus, profile_batches, _PROFILE_SCHEMA)


def _find_shared_signatures(
    corpus: DataFrame, profiles: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    counts = (
        profiles.select(inline("frequent"))
        .groupBy("slot")
        .agg(F.sum("count").alias("n"))
    )
    top_slots = counts.orderBy(desc("n"), "slot").limit(MAX_FREQUENT_SHINGLES).toArrow()
    levels = build_frequency_levels(
        top_slots["slot"].to_numpy(), top_slots["n"].to_numpy()
    )
    broadcast_levels = broadcast_with_code(corpus.sparkSession, levels)
    shared_signatures = find_duplicate_keys(
        corpus,
        lambda texts: compute_signatures(
            ShingleSets.of(texts, shingle_words), broadcast_levels.value, threshold
        ),
    )
    return shared_signatures.select("key", col("doc_key").alias("node"))


def _shards(shared_signatures: DataFrame) -> DataFrame:
    """Return one row per node and `shard` it belongs to, with a list of the node's earlier shards."""
    assignments = with_group_aggregates(
        shared_signatures,
        "key",
        ["node"],
        col("n_nodes") > 1,
        shard=F.min("node"),
        n_nodes=count("*"),
    )
    nodes = assignments.groupBy("node", "copies", "n_shingles").agg(
        sort_array(collect_set("shard")).alias("shards")
    )
    exploded = materialize(nodes).select("*", posexplode("shards").alias("at", "shard"))
    return exploded.withColumn("earlier_shards", F.slice("shards", 1, "at")).drop(
        "shards", "at"
    )


def _assign_blocks(shards: DataFrame) -> DataFrame:
    with_block_counts = with_group_aggregates(
        shards, "shard", ["node"], n_blocks=_required_block_count(lit(True))
    )
    return with_block_counts.withColumn(
        "block", assign_block(["node"], col("n_blocks"))
    )


def _required_block_count(is_member: Column) -> Column:
    """Return an aggregate expression for the number of bounded-size blocks the selected nodes need."""
    n_nodes = count_if(is_member)
    n_shingles = F.sum(when(is_member, col("n_shingles")))
    load = greatest(n_nodes / BLOCK_NODES, n_shingles / BLOCK_SHINGLES)
    return least(ceil(load), n_nodes).cast("int")


def _find_all_links(shards: DataFrame, matching: _MatchContext) -> DataFrame:
    """Count every link once, deriving links within a clique from its size and searching for the rest."""
    is_large_shard = col("n_blocks") > 1
    large_shards = materialize(shards.filter(is_large_shard))
    if large_shards.isEmpty():
        return _search_first_blocks(shards, matching)
    cliques = find_cliques(large_shards, *matching)
    small_shards = _with_roots(shards.filter(~is_large_shard), cliques).withColumn(
        "n_open", lit(1)
    )
    reassigned = _reassign_blocks(large_shards, cliques).select(small_shards.columns)
    return cliques.union(_search(small_shards.union(reassigned), matching))


def _find_spanning_links(shards: DataFrame, matching: _MatchContext) -> DataFrame:
    """Find a subset of links that gives the same connected components as the full set.

    Each shard's first block is compared with every block, which connects most of a near-duplicate
    cluster in linear time. Only the remaining nodes then need to be compared with all the others.
    """
    shards = materialize(shards)
    links = _search_first_blocks(shards, matching)
    remaining = shards.filter(col("block") > 0)
    if remaining.isEmpty():
        return links
    return links.union(
        _search(materialize(_reassign_blocks(remaining, _merge_trees(links))), matching)
    )


def _with_roots(shards: DataFrame, trees: DataFrame) -> DataFrame:
    """Add the `root` of each node's tree, defaulting to the node itself."""
    joined = shards.join(trees.select("node", "root"), "node", "left")
    return joined.withColumn("root", coalesce("root", "node"))


def _reassign_blocks(shards: DataFrame, trees: DataFrame) -> DataFrame:
    """Reassign blocks so that the first `n_open` contain the nodes outside a shard's largest tree."""
    with_roots = materialize(_with_roots(shards, trees))
    tree_sizes = with_roots.groupBy("shard", "root").count()
    largest_trees = tree_sizes.groupBy("shard").agg(
        F.max(struct("count", "root")).root.alias("largest")
    )
    is_open = col("root") != col("largest")
    n_open = col("n_open")
    with_block_counts = with_group_aggregates(
        skew_join(with_roots, largest_trees, ["shard"], spread_by=["node"]),
        "shard",
        ["node"],
        having=n_open > 0,
        n_open=_required_block_count(is_open),
        n_closed=_required_block_count(~is_open),
    )
    closed_block = n_open + assign_block(["node"], col("n_closed"))
    block = when(is_open, assign_block(["node"], n_open)).otherwise(closed_block)
    return with_block_counts.withColumns(
        {"block": block, "n_blocks": n_open + col("n_closed")}
    )


def _search_first_blocks(shards: DataFrame, matching: _MatchContext) -> DataFrame:
    return _search(
        shards.withColumns({"root": col("node"), "n_open": lit(1)}), matching
    )


def _search(shards: DataFrame, matching: _MatchContext) -> DataFrame:
    """Find and materialize links across `root`s in tiles with one of the first `n_open` blocks."""
    texts, shingle_words, threshold = matching
    tiles = (
        into_open_tiles(shards.join(texts, "node"), col("n_blocks"), col("n_open"))
        .withColumn("tile", xxhash64("shard", *TILE_COLUMNS))
        .repartition(get_shuffle_partitions(texts.sparkSession), "tile")
        .sortWithinPartitions("tile", "shard", *TILE_COLUMNS)
    )
    links = map_batches(
        tiles,
        lambda batches: link_tiles(batches, shingle_words, threshold),
        LINK_SCHEMA,
    )
    return materialize(links)


def _merge_trees(links: DataFrame) -> DataFrame:
    """Return the connected component `root` and total link count for each linked `node`."""
    edges = (
        links.filter(col("node") != col("root"))
        .select("node", "root")
        .toDF("high", "low")
    )
    stars = contract_to_stars(materialize(edges.distinct())).toDF("node", "root")
    by_node = links.unionByName(stars, allowMissingColumns=True).groupBy("node")
    return materialize(
        by_node.agg(F.min("root").alias("root"), F.sum("n_links").alias("n_links"))
    )
