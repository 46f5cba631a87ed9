"""Tests for incremental reads of growing tables, chained streams and per-batch cleanup."""

from collections import Counter
from pathlib import Path

import pytest

from ludorank import plans, streaming
from ludorank.sources.folders import materialize, allocate_scratch_folder
from ludorank.sources.store import Table
from ludorank.sources.tables import SCHEMAS, create_small_dataframe
from ludorank.statements import load_duckdb_statement
from ludorank.streaming.following import SourceChangedError
from ludorank.streaming.runner import Stream
from tests import brute_force as plain
from tests.compare import assert_same_rows, collect_rows, run_sql, read_stored_rows
from tests.tables import (
    START_TIME,
    comment,
    make_document_xml,
    make_item_xml,
    make_url,
    write_tables,
)


def make_requests(*ids):
    return [(request_id, "amy", 1) for request_id in ids]


def make_outcome(fetch_id):
    body = make_document_xml(make_item_xml(7, comment(f"player{fetch_id}", fetch_id)))
    return fetch_id, make_url([7]), 200, None, body, START_TIME


def collect_new_batches(data_dir, out, num_batches=1):
    """Run the score request stream once and return the request IDs in each new micro-batch."""
    stream, batches = Stream(out, "follow"), []
    requests_df = stream.read(data_dir, "score_requests", num_batches)
    stream.for_each_batch(
        requests_df, lambda batch_df, _: batches.append(materialize(batch_df).collect())
    )
    return [sorted(row.request_id for row in batch) for batch in batches]


def test_single_file_source_reads_new_rows_and_fails_on_deleted_rows(tmp_path, out):
    def write_and_stream(*ids):
        return collect_new_batches(
            write_tables(tmp_path, score_requests=make_requests(*ids)), out
        )

    assert [
        write_and_stream(5),
        write_and_stream(1, 5, 9),
        collect_new_batches(str(tmp_path), out),
    ] == [[[5]], [[1, 9]], []]
    with pytest.raises(SourceChangedError, match="no longer"):
        write_and_stream(1, 9, 10)


def test_table_source_reads_published_appends_and_fails_on_replace(spark, out):
    def make_requests_df(*ids):
        return create_small_dataframe(
            spark, make_requests(*ids), SCHEMAS["score_requests"]
        ).coalesce(1)

    table = Table(out / "score_requests").replace(make_requests_df(1))
    assert collect_new_batches(out.path, out) == [[1]]
    table.append(make_requests_df(2)).append(make_requests_df(3))
    make_requests_df(4).write.parquet(f"{table.folder.path}/000000004-added-stopped")
    assert collect_new_batches(out.path, out) == [[2, 3]]
    table.replace(make_requests_df(5))
    with pytest.raises(SourceChangedError, match="Start over"):
        collect_new_batches(out.path, out)


def test_batches_stay_balanced_with_outlier_id_and_scratch_is_cleaned_up(
    spark, tmp_path, out
):
    scratch_root = Path(allocate_scratch_folder(spark).path).parent
    initial_paths = set(scratch_root.iterdir())
    data_dir = write_tables(
        tmp_path, score_requests=make_requests(*range(900), 1 << 40)
    )
    assert [
        len(batch) for batch in collect_new_batches(data_dir, out, 3)
    ] == pytest.approx([300] * 3, abs=2)
    assert set(scratch_root.iterdir()) == initial_paths


@pytest.mark.parametrize("land", [streaming.stream_land_outcomes])
def test_interleaved_landing_and_parsing_matches_batch_load(spark, tmp_path, out, land):
    for outcomes in ([make_outcome(1)], [make_outcome(1), make_outcome(2)]):
        land(spark, write_tables(tmp_path, fetch_outcomes=outcomes), out.path)
        streamed_df = streaming.stream_load_ratings(
            spark, out.path, out.path, batches=1
        )
    expected = collect_rows(plans.load_item_ratings(spark, out.path))
    assert len(expected) == 2
    assert_same_rows(streamed_df.drop("raw_id", "rating_pos"), expected)


def test_outcomes_produce_ratings_and_events_exactly_once(spark, data_dir, out):
    streaming.stream_outcomes_to_events(spark, data_dir, out.path, batches=2)
    actual_df = streaming.stream_outcomes_to_events(spark, data_dir, out.path)
    responses_by_id = {
        row["raw_id"]: row for row in collect_rows(Table(out / "raw_responses").read())
    }
    fetch_ids = {
        row["fetch_id"] for row in read_stored_rows(data_dir, "fetch_outcomes")
    }
    assert len(responses_by_id) == len(
        read_stored_rows(data_dir, "raw_responses")
    ) + len(fetch_ids)
    expected = plain.load_ratings(responses_by_id.values())
    rating_counts = Counter(
        (row["user_id"], row["item_id"], row["rating"]) for row in expected
    )
    for row in expected:
        fetch_id = responses_by_id[row["raw_id"]]["fetch_id"]
        row["origin"] = "stored" if fetch_id is None else "fetched"
        row["origin_id"] = row["raw_id"] if fetch_id is None else fetch_id
        row["n_exported"] = rating_counts[row["user_id"], row["item_id"], row["rating"]]
    assert_same_rows(actual_df.drop("user_id"), expected)


def test_refreshed_recommendations_match_full_recompute_for_active_users(
    spark, data_dir
):
    item_vectors = plain.vectors_by_id(
        read_stored_rows(data_dir, "item_factors"), "item_id"
    )
    live_ratings = run_sql(load_duckdb_statement("live_ratings"), data_dir).to_pylist()
    active_users = {
        row["user_id"] for row in live_ratings if row["event_no"] is not None
    }
    eligible_ratings = [
        row
        for row in live_ratings
        if row["user_id"] in active_users and row["item_id"] in item_vectors
    ]
    user_vectors = plain.solve_ridge_vectors(
        eligible_ratings, "user_id", item_vectors, 0.1
    )
    expected = []
    for user_id, rows in plain.group_by_key(eligible_ratings, "user_id").items():
        unrated_items = item_vectors.keys() - {row["item_id"] for row in rows}
        scores = {
            item_id: float(user_vectors[user_id] @ item_vectors[item_id])
            for item_id in unrated_items
        }
        top_items = sorted(
            scores, key=lambda item_id: (-round(scores[item_id], 9), item_id)
        )[:10]
        expected += [
            {
                "user_id": user_id,
                "rank": rank,
                "item_id": item_id,
                "score": scores[item_id],
            }
            | {"n_ratings": len(rows)}
            for rank, item_id in enumerate(top_items, 1)
        ]
    assert_same_rows(
        streaming.stream_refresh_recommendations(spark, data_dir, batches=2), expected
    )
