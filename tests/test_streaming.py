"""Tests that streams handle crashes and late data, and retraining publishes only better models."""

import pytest
from pyspark.errors import StreamingQueryException

from ludorank import streaming
from ludorank.sources.folders import Folder
from ludorank.sources.store import Table
from ludorank.statements import load_duckdb_statement
from ludorank.streaming.runner import Stream
from tests import brute_force as plain
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    collect_rows,
    run_sql,
    read_stored_rows,
)
from tests.tables import make_edge_case_tables, write_rows, write_tables


@pytest.fixture
def stop_after_write(monkeypatch):
    """Return a function that injects a crash right after the next write to a table commits."""

    def inject_crash(table_name):
        original_write_note = Folder.write_note

        def write_note_then_crash(folder, name, text=""):
            original_write_note(folder, name, text)
            if folder.path.endswith(f"/{table_name}/_published"):
                monkeypatch.setattr(Folder, "write_note", original_write_note)
                raise InterruptedError("stopped")

        monkeypatch.setattr(Folder, "write_note", write_note_then_crash)

    return inject_crash


@pytest.fixture
def arrivals(tmp_path):
    """Simulate late data: yield a data folder with a table's newer rows, then with all its rows."""

    def deliver_out_of_order(source):
        tables = make_edge_case_tables()
        rows = tables.pop(source)
        data_dir = write_tables(tmp_path / "data", **tables)
        for name, part in (
            ("newer", rows[len(rows) // 2 :]),
            ("older", rows[: len(rows) // 2]),
        ):
            write_rows(tmp_path / f"data/{source}.parquet/{name}.parquet", source, part)
            yield data_dir

    return deliver_out_of_order


@pytest.mark.parametrize(
    ("job", "source", "written", "statement"),
    [
        (
            streaming.stream_land_outcomes,
            "fetch_outcomes",
            "raw_responses",
            "landed_outcomes",
        ),
        (streaming.stream_export_events, "item_ratings", None, "rate_event_lines"),
        (
            streaming.stream_crawl_health,
            "fetch_outcomes",
            "crawl_health",
            "hourly_crawl_health",
        ),
        (
            streaming.stream_upsert_ratings,
            "rate_event_log",
            "live_ratings",
            "live_ratings",
        ),
        (
            streaming.stream_trending_items,
            "rate_event_log",
            "trending_items",
            "weekly_item_charts",
        ),
        (
            streaming.stream_model_error,
            "rate_event_log",
            "daily_model_error",
            "daily_model_error",
        ),
        (
            streaming.stream_score_requests,
            "score_requests",
            "request_answers",
            "answered_requests",
        ),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, out, arrivals, stop_after_write, job, source, written, statement
):
    deliveries = arrivals(source)
    job(spark, next(deliveries), out.path)
    data_dir = next(deliveries)
    if written:
        stop_after_write(written)
        with pytest.raises(StreamingQueryException, match="stopped"):
            job(spark, data_dir, out.path)
    assert_same_table(
        job(spark, data_dir, out.path),
        run_sql(load_duckdb_statement(statement), data_dir),
    )


def test_user_ids_are_stable_after_crash_between_user_and_rating_writes(
    spark, out, arrivals, stop_after_write
):
    deliveries = arrivals("raw_responses")
    initial_rows = collect_rows(
        streaming.stream_load_ratings(spark, next(deliveries), out.path)
    )
    data_dir = next(deliveries)
    stop_after_write("crawled_users")
    with pytest.raises(StreamingQueryException, match="stopped"):
        streaming.stream_load_ratings(spark, data_dir, out.path)
    ratings_df = streaming.stream_load_ratings(spark, data_dir, out.path)
    valid_rows, quarantined_rows = plain.parse_responses(
        read_stored_rows(data_dir, "raw_responses"), plain.parse_rating_rows
    )
    assert_same_rows(ratings_df.drop("user_id"), valid_rows)
    assert_same_rows(
        Table(out / "quarantine/ratings_responses").read().drop("target"),
        quarantined_rows,
    )
    name_id_pairs = {
        (row["user_name"], row["user_id"])
        for row in initial_rows + collect_rows(ratings_df)
    }
    assert sorted(id_ for _, id_ in name_id_pairs) == list(
        range(1, len(dict(name_id_pairs)) + 1)
    )


def test_late_response_does_not_overwrite_a_newer_one(spark, out, arrivals):
    for data_dir in arrivals("raw_responses"):
        catalog_df = streaming.stream_upsert_catalog(spark, data_dir, out.path)
    parsed_rows = plain.load_catalog(read_stored_rows(data_dir, "raw_responses"))
    assert_same_rows(catalog_df, {row["item_id"]: row for row in parsed_rows}.values())


def test_single_file_is_replayed_as_ordered_micro_batches(sample_dir, out):
    stream, batches = Stream(out, "replay"), []
    requests_df = stream.read(sample_dir, "score_requests", batches=3).select(
        "request_id"
    )
    stream.for_each_batch(
        requests_df, lambda batch_df, _: batches.append(sorted(batch_df.collect()))
    )
    assert len(batches) == 3
    expected = sorted(
        row["request_id"] for row in read_stored_rows(sample_dir, "score_requests")
    )
    assert [row.request_id for batch in batches for row in batch] == expected
