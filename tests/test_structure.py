"""Tests for connected components, clustering, rating-based neighbours and approximate aggregates."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ludorank import plans
from ludorank.statements import load_duckdb_statement
from tests import brute_force as plain
from tests.compare import assert_same_rows, collect_rows, run_sql, read_stored_rows
from tests.tables import write_tables


def brute_force_components(ratings):
    component_by_node = {}
    for row in ratings:
        endpoints = [(side, row[f"{side}_id"]) for side in ("user", "item")]
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in endpoints), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    rows = []
    for component in {
        id(nodes): nodes for nodes in component_by_node.values()
    }.values():
        item_ids = [id_ for side, id_ in component if side == "item"]
        component_fields = {
            "component_id": min(item_ids),
            "n_users": len(component) - len(item_ids),
            "n_items": len(item_ids),
        }
        rows += [
            {"side": side, "id": id_} | component_fields for side, id_ in component
        ]
    return rows


def test_connected_components_match_brute_force(spark, data_dir):
    ratings = plain.filter_complete_ratings(read_stored_rows(data_dir, "item_ratings"))
    assert_same_rows(
        plans.rating_graph_components(spark, data_dir), brute_force_components(ratings)
    )


def test_long_path_graph_is_single_component(spark, tmp_path):
    item_ids = np.random.default_rng(4).permutation(200).tolist()
    rows = [
        (2 * i + offset, "", i, item_ids[i + offset], 5, "")
        for i in range(199)
        for offset in (0, 1)
    ]
    components_df = plans.rating_graph_components(
        spark, write_tables(tmp_path, item_ratings=rows)
    )
    assert list(map(tuple, components_df.drop("side", "id").distinct().collect())) == [
        (0, 199, 200)
    ]


def test_approx_distinct_raters_are_within_five_percent(spark, data_dir):
    rate_events = run_sql(
        load_duckdb_statement("typed_rate_events"), data_dir
    ).to_pylist()
    ratings = plain.filter_complete_ratings(
        read_stored_rows(data_dir, "item_ratings") + rate_events
    )
    groups = plain.group_by_key(ratings, "item_id") | {None: ratings}
    estimates = collect_rows(plans.approx_distinct_raters(spark, data_dir))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        exact_count = len({row["user_id"] for row in groups[estimate["item_id"]]})
        assert abs(estimate["approx_raters"] - exact_count) <= max(
            0.05 * exact_count, 2
        )


def test_approx_error_quantiles_are_within_rank_tolerance(spark, data_dir):
    errors = np.sort(
        np.abs(run_sql(load_duckdb_statement("scored_ratings"), data_dir)["error"])
    )
    rows = collect_rows(plans.approx_error_quantiles(spark, data_dir))
    n = len(errors)
    assert [row["percentile"] for row in rows] == [25, 50, 75, 90, 99]
    for row in rows:
        assert row["n_scored"] == n
        if n:
            quantile = row["percentile"] / 100
            min_rank = math.floor((quantile - 0.001) * n)
            max_rank = math.ceil((quantile + 0.001) * n) + 1
            assert (
                errors[max(min_rank, 1) - 1]
                <= row["abs_error"]
                <= errors[min(max_rank, n) - 1]
            )
        else:
            assert row["abs_error"] is None
