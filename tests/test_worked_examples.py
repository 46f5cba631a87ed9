"""Tests of job results and side output tables against small, hand-computed examples.

All names and payloads are synthetic.
"""

import math

import pytest

from ludorank import plans, streaming
from ludorank.sources.store import Table
from tests.tables import (
    START_TIME,
    comment,
    make_document_xml,
    make_event_json,
    make_item_xml,
    make_url,
    write_tables,
)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    response_xml = make_document_xml(
        make_item_xml(10, comment("new", 5), comment("bo", 5))
    )
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        item_ratings=[
            (1, "amy", 1, 10, 8, ""),
            (2, "bo", 2, 10, 6, ""),
            (3, "bo", 2, 20, 12, ""),
            (4, "bo", 2, 20, 9, ""),
            (5, "", 3, 40, 5, ""),
            (6, "cy", 4, None, None, ""),
        ],
        item_catalog=[
            (10, "boardgame", "Ten", "1999", "", "", 11),
            (20, "boardgame", "Twenty", "1999", "", "", 10),
            (30, "boardgame", "Thirty", "2004", "", "", 50),
        ],
        user_factors=[(1, [2.0]), (2, [-1.0])],
        item_factors=[(10, [3.0]), (20, [4.0]), (30, [1.0])],
        score_requests=[
            (1, "amy", 20),
            (2, "Amy", 10),
            (3, "amy", 99),
            (4, None, None),
        ],
        rate_event_log=[
            *[(1, START_TIME, make_event_json(1, 10, 9))] * 2,
            (2, START_TIME, make_event_json(1, 30, 8)),
            (3, START_TIME, make_event_json(2, 30, 7.5)),
            (4, START_TIME, "{"),
        ],
        raw_responses=[(1, make_url([10]), "200", response_xml)],
    )


def collect_sorted_tuples(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()))


def test_validation_reports_every_rule_violation(spark, data, out):
    summary_df = plans.validate_ratings(spark, data, out.path)
    findings = collect_sorted_tuples(Table(out / "rating_findings").read())
    assert findings == [
        (3, "out_of_range"),
        (4, "repeated_pair"),
        (5, "bad_name"),
        (5, "unknown_item"),
        (6, "null_id"),
        (6, "null_rating"),
    ]
    expected = [(rule, 1, rating_id) for rating_id, rule in findings] + [
        ("id_clash", 0, None)
    ]
    assert collect_sorted_tuples(summary_df) == sorted(expected)


def test_prediction_fallbacks_apply_in_priority_order(spark, data):
    assert collect_sorted_tuples(plans.predict_with_fallback(spark, data)) == [
        (1, "model", 8.0),
        (2, "item_mean", 7.0),
        (3, "user_mean", 8.0),
        (4, "global_mean", 8.0),
    ]


def test_yearly_ranking_uses_latest_rating_per_user(spark, data):
    ranking_df = plans.top_games_per_year(spark, data, raters_above=0)
    assert collect_sorted_tuples(ranking_df, "rank", "item_id", "mean_rating") == [
        (1, 20, 9.0),
        (2, 10, 7.0),
    ]


def test_user_id_lookup_reports_unknown_names(spark, data, out):
    assert collect_sorted_tuples(plans.lookup_user_ids(spark, data, out.path)) == [
        ("amy", 1)
    ]
    assert collect_sorted_tuples(Table(out / "unknown_user_names").read()) == [("Amy",)]


def test_streams_quarantine_unprocessable_records(spark, data, out):
    streaming.stream_upsert_ratings(spark, data, out.path, batches=1)
    quarantined_df = Table(out / "quarantine/streamed_events").read()
    assert collect_sorted_tuples(quarantined_df, "event_no", "payload") == [(4, "{")]
    streaming.stream_score_requests(spark, data, out.path, batches=1)
    assert collect_sorted_tuples(
        Table(out / "unanswered_requests").read(), "request_id", "outcome"
    ) == [
        (2, "unknown_name"),
        (3, "cold_item"),
        (4, "unknown_name"),
    ]


def test_remapped_factors_are_stored_with_new_user_dictionary(spark, data, out):
    plans.remap_user_factors(spark, data, out.path)
    remapped_table = Table(out / "remapped_user_factors")
    assert collect_sorted_tuples(remapped_table.read()) == [(2, [-1.0])]
    assert collect_sorted_tuples(remapped_table.companion("user_dictionary")) == [
        ("bo", 2),
        ("new", 1),
    ]
