"""Tests that parsing preserves unusual text and markup. All test data is synthetic."""

import sys
import unicodedata

import pytest
from pyspark.sql.functions import col
from ludorank.functions.text import strip_unprintable
from ludorank.operators.extract import CATALOG, RATINGS, parse_responses
from ludorank.sources.tables import SCHEMAS, create_small_dataframe
from tests.tables import make_xml_edge_cases

CASES = list(make_xml_edge_cases())


@pytest.fixture(scope="module")
def parsed(spark):
    raw_rows = [
        (raw_id, "", "200", body)
        for raw_id, body in enumerate(make_xml_edge_cases().values())
    ]
    return parse_responses(
        create_small_dataframe(spark, raw_rows, SCHEMAS["raw_responses"]),
        CATALOG,
        RATINGS,
    )


def test_rejects_only_invalid_responses(parsed):
    assert {
        (CASES[row.raw_id], row.target): row.reason
        for row in parsed.rejects().collect()
    } == {
        (case, target): reason
        for case, reason in [
            ("id in capitals", "bad_id"),
            ("external entity", "bad_xml"),
            ("exploding entities", "bad_xml"),
            ("unclosed markup in text", "bad_xml"),
        ]
        for target in ("catalog", "ratings")
    } | {
        ("rating beyond 32 bits", "ratings"): "bad_rating"
    }


def test_preserves_user_names_and_comments(parsed):
    ratings = sorted(parsed.ratings().collect())
    assert [(row.user_name, row.rating, row.comment) for row in ratings] == [
        ("amy", 1, ""),
        ("amy\U0001fae0", 2, ""),
        ("", 4, ""),
        ("a ID='1'", 5, ""),
        ('O\'$1\\ "x"', 6, ""),
    ]


def test_preserves_element_text(parsed):
    assert {
        CASES[row.raw_id]: row.image for row in parsed.items().collect() if row.image
    } == {
        "entities": '&a;&a;$1\\ "x"',
        "markup in text": "axc<b>",
        "names in literal text": '<Name ID="1">',
    }


@pytest.mark.skipif(
    unicodedata.unidata_version != "15.1.0", reason="needs Unicode 15.1 tables"
)
def test_strip_unprintable_removes_exactly_unicode_category_c(spark):
    all_chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    df = create_small_dataframe(spark, [("".join(all_chars),)], "body string")
    cleaned_text = df.select(strip_unprintable(col("body"))).first()[0]
    assert not set(cleaned_text) ^ {
        char for char in all_chars if unicodedata.category(char)[0] != "C"
    }
