"""Tests for licence notice scanning. All documents are synthetic."""

import random

from ludorank.llm import queries
from ludorank.llm.licenses.scan import scan_licenses
from ludorank.llm.licenses.templates import TEMPLATES, Template
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm import brute_force as plain
from tests.llm.corpora import make_corpus, apply_word_edits, generate_text


def expected_scan(rows, templates, percent):
    return [
        {"doc_id": doc_id, "n_words": len(plain.split_alphanumeric_words(text))}
        | {"matches": plain.find_license_matches(text, templates, percent)}
        for doc_id, text in rows
    ]


def test_scan_matches_brute_force(spark, rows):
    notices = [
        apply_word_edits(template.text, i, i % 3)
        for i, template in enumerate(TEMPLATES * 3)
    ]
    rows = [
        (doc_id, text and f"{text} {notice}. {generate_text(1, 5)}")
        for (doc_id, text), notice in zip(rows, notices * 2)
    ]
    assert_same_rows(
        scan_licenses(make_corpus(spark, rows)), expected_scan(rows, TEMPLATES, 80)
    )


def test_custom_templates_can_be_short_overlap_and_exceed_text_bounds(spark):
    templates = [
        Template("one", "[a]"),
        Template("loose", "a b a b"),
        Template("key", "b [c] c a"),
    ]
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices("abcd", k=i % 12))) for i in range(60)]
    result_df = scan_licenses(make_corpus(spark, rows), templates, 0.5)
    assert_same_rows(result_df, expected_scan(rows, templates, 50))


def test_report_separates_base_phrases_without_python_udfs(spark, tmp_path):
    rows = [
        (1, "Licensed under CC BY-NC 4.0. ALL RIGHTS\nreserved; cc_by"),
        (2, "Distributed under the Apache License, Version 2.0."),
        (
            3,
            "Licensed under the Apache License, Version 1.1; all rıghts reserved, cc byé",
        ),
        (4, None),
    ]
    make_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.license_labels(spark, str(tmp_path))
    assert not any(
        node in get_physical_plan(report_df) for node in ("Python", "Arrow", "Pandas")
    )
    assert sorted(map(tuple, report_df.collect())) == [
        (1, 12, 3, 2, 10, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0),
        (2, 8, 0, None, None, "", "apache-2.0", 0.875),
        (3, 13, 0, None, None, "", "", 0.0),
        (4, 0, 0, None, None, "", "", 0.0),
    ]
