"""Tests for the Jaccard similarity join on document shingles."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ludorank.llm import queries
from ludorank.llm.common.text import lengths_to_bounds
from ludorank.llm.jaccard import join
from ludorank.llm.jaccard.cliques import is_near_centre
from ludorank.llm.jaccard.divide_skip import InvertedIndex, merge_skip
from ludorank.llm.jaccard.shingles import (
    ShingleSets,
    build_frequency_levels,
    compute_signatures,
)
from ludorank.statements import load_duckdb_statement
from tests.compare import assert_same_rows, assert_same_table, run_sql
from tests.llm import brute_force as plain
from tests.llm.corpora import (
    make_corpus,
    apply_word_edits,
    generate_text,
    make_clean_rows,
    make_dirty_rows,
)

SETS = st.sets(st.integers(0, 30), min_size=1)
CHANGES = st.sets(st.integers(0, 18), max_size=4)
LEVELS = build_frequency_levels(np.array([3, 8, 9]) << 4, np.array([5, 500, 50]))


@given(st.lists(SETS.map(sorted), max_size=9), st.integers(1, 6))
def test_merge_skip_finds_all_frequent_values(posting_lists, min_count):
    counts = sorted(
        Counter(value for values in posting_lists for value in values).items()
    )
    assert list(merge_skip(posting_lists, min_count)) == [
        pair for pair in counts if pair[1] >= min_count
    ]


@given(st.lists(SETS, min_size=2, max_size=12), SETS, st.integers(1, 8))
def test_divide_skip_finds_exact_overlaps(sets, query, min_overlap):
    index = InvertedIndex([np.array(sorted(shingles)) for shingles in sets])
    candidates = range(1, len(sets))
    actual = dict(
        zip(*index.overlapping(np.array(sorted(query)), min_overlap, candidates))
    )
    overlaps = {i: len(sets[i] & query) for i in candidates}
    assert actual == {
        i: overlap for i, overlap in overlaps.items() if overlap >= min_overlap
    }


@given(
    st.lists(CHANGES, min_size=20, max_size=40),
    CHANGES,
    st.integers(1, 14),
    st.integers(0, 9),
)
def test_overlaps_are_exact_for_dense_posting_lists(
    diffs, query_diff, min_overlap, start
):
    query, *sets = (set(range(12)) ^ diff for diff in [query_diff, *diffs])
    index = InvertedIndex([np.array(sorted(shingles)) for shingles in sets])
    candidates = range(start, len(sets) - start)
    actual = dict(
        zip(*index.overlapping(np.array(sorted(query)), min_overlap, candidates))
    )
    overlaps = {i: len(sets[i] & query) for i in candidates}
    assert actual == {
        i: overlap for i, overlap in overlaps.items() if overlap >= min_overlap
    }


@settings(max_examples=500)
@given(
    st.lists(st.sampled_from(["ab", "ab", "ab", "a", "b"]), max_size=25),
    st.integers(0, 25),
)
def test_sets_exactly_at_the_threshold_share_a_signature(memberships, position):
    memberships.insert(position, "ab")
    a, b = (
        [i << 4 for i, names in enumerate(memberships) if name in names]
        for name in "ab"
    )
    sets = ShingleSets(np.array(a + b, np.uint64), lengths_to_bounds([len(a), len(b)]))
    keys, set_indices = compute_signatures(
        sets, LEVELS, Fraction(memberships.count("ab"), len(memberships))
    )
    assert set(keys[set_indices == 0]) & set(keys[set_indices == 1])


@given(
    st.lists(CHANGES, min_size=2, max_size=20), st.integers(0, 16), st.integers(1, 20)
)
def test_sets_near_centre_form_a_clique(diffs, centre_size, numerator):
    centre = np.arange(centre_size)
    threshold = Fraction(numerator, 20)
    sets = filter(None, (set(range(centre_size)) ^ diff for diff in diffs))
    clique = [
        shingles
        for shingles in sets
        if is_near_centre(np.array(sorted(shingles)), centre, threshold)
    ]
    assert all(len(a & b) >= threshold * len(a | b) for a, b in combinations(clique, 2))


def test_components_and_edge_counts_match_brute_force(spark, rows):
    result_df = join.jaccard_join(make_corpus(spark, rows), 3, 0.9)
    assert_same_rows(result_df, plain.find_jaccard_components(rows, 3, 90))


@pytest.mark.parametrize("width, percent", [(5, 80), (1, 40)])
def test_edges_are_counted_once_when_shards_are_tiled(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr(join, "BLOCK_NODES", 5)
    result_df = join.jaccard_join(
        make_corpus(spark, make_clean_rows()), width, percent / 100
    )
    assert_same_rows(
        result_df, plain.find_jaccard_components(make_clean_rows(), width, percent)
    )


def test_filter_keeps_first_row_per_component_and_preserves_columns(spark):
    docs_df = make_corpus(spark, make_dirty_rows())
    deduped_df = join.drop_near_duplicates(docs_df)
    base_row = docs_df.first().asDict()
    components = plain.find_jaccard_components(make_dirty_rows(), 5, 80)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df, [base_row | row for row in components if row["is_first"]]
    )


def test_report_matches_duckdb(spark, sample_dir):
    expected = run_sql(load_duckdb_statement("shingle_components"), sample_dir)
    assert_same_table(queries.near_duplicate_components(spark, sample_dir), expected)


@pytest.mark.parametrize("block_nodes", [1, 4])
def test_filter_finds_all_components_after_tile_pruning(
    spark, monkeypatch, block_nodes
):
    docs_df = make_corpus(spark, make_clean_rows())
    component_ids = {row.component_id for row in join.jaccard_join(docs_df).collect()}
    monkeypatch.setattr(join, "BLOCK_NODES", block_nodes)
    assert sorted(
        row.doc_id for row in join.drop_near_duplicates(docs_df).collect()
    ) == sorted(component_ids)


def test_dense_cluster_edges_are_counted_without_tiling(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(join, "BLOCK_NODES", 10)
    original_tile_fn = join.into_open_tiles
    replica_counts = []

    def tile_spy(*args):
        tiles_df = original_tile_fn(*args)
        replica_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(join, "into_open_tiles", tile_spy)
    cluster = [
        apply_word_edits(generate_text("crowd", 170), seed, 1) for seed in range(400)
    ]
    outliers = [
        apply_word_edits(generate_text("crowd", 170), -seed, 2 + seed % 2)
        for seed in range(1, 7)
    ]
    rows = list(enumerate(outliers + cluster + cluster[:30] + outliers[:2]))
    expected = plain.find_jaccard_components(rows, 3, 90)
    assert len({row["n_links"] for row in expected}) > 2
    assert_same_rows(join.jaccard_join(make_corpus(spark, rows), 3, 0.9), expected)
    # Fully tiling the cluster would replicate each node 40 times.
    assert sum(replica_counts) < 10 * len(cluster)


def test_filter_has_linear_cost_on_near_duplicate_cluster(spark, monkeypatch):
    monkeypatch.setattr(join, "BLOCK_NODES", 10)
    original_tile_fn = join.into_open_tiles
    shard_stats = []
    replica_counts = []

    def tile_spy(shards_df, *args):
        tiles_df = original_tile_fn(shards_df, *args)
        shard_stats.append(shards_df.selectExpr("count(*)", "sum(n_blocks)").first())
        replica_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(join, "into_open_tiles", tile_spy)
    cluster = [
        (i, apply_word_edits(generate_text("crowd", 150), i, 1)) for i in range(1_000)
    ]
    assert [
        row.doc_id
        for row in join.drop_near_duplicates(make_corpus(spark, cluster)).collect()
    ] == [0]
    n_members, n_unpruned_replicas = shard_stats[0]
    assert sum(replica_counts) < 3 * n_members < n_unpruned_replicas / 10
