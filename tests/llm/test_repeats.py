"""Tests for removing repeated passages with suffix trees and suffix arrays."""

from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ludorank.llm import queries
from ludorank.llm.common.suffix_array import sort_suffixes
from ludorank.llm.common.text import Texts
from ludorank.llm.repeats import pieces, removal, suffix_tree
from ludorank.llm.repeats.suffix_buckets import find_repeated_bytes
from ludorank.llm.repeats.units import ByteUnits, WordUnits
from ludorank.statements import load_duckdb_statement
from tests.compare import assert_same_rows, assert_same_table, run_sql, read_stored_rows
from tests.llm import brute_force as plain
from tests.llm.corpora import make_corpus, make_clean_rows

TWO_LETTER_TEXTS = st.lists(st.text("ab", max_size=40), min_size=1, max_size=6)


def expected_bytes(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    for (doc_id, _), text, flags in zip(
        rows, texts, plain.flag_repeated_windows(texts, window)
    ):
        retained = bytes(b for b, is_repeated in zip(text, flags) if not is_repeated)
        spans = plain.flags_to_spans(flags)
        yield (
            {
                "doc_id": doc_id,
                "n_bytes": len(text),
                "n_removed": sum(flags),
                "spans": spans,
            }
            | {
                "kept": retained,
                "text": retained.decode(errors="replace"),
                "n_spans": len(spans),
            }
            | {"kept_sha256": sha256(retained).hexdigest()}
        )


def assert_words_removed(result_df, rows, window):
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    expected = [
        (doc_id, len(words), sum(flags), plain.flags_to_spans(flags))
        + ([word for word, is_repeated in zip(words, flags) if not is_repeated],)
        for (doc_id, _), words, flags in zip(
            rows, texts, plain.flag_repeated_windows(texts, window)
        )
    ]
    actual = [
        (*row[:3], [span.asDict() for span in row.spans], row.text.encode().split())
        for row in result_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@given(st.lists(st.sampled_from([1, 2, 1 << 40]), max_size=150), st.integers(1, 160))
def test_suffixes_are_sorted_and_bucketed_to_the_given_depth(symbols, depth):
    order, buckets = sort_suffixes(np.array(symbols, np.int64), depth)
    prefixes = [symbols[i : i + depth] for i in range(len(symbols))]
    assert sorted(order) == list(range(len(symbols)))
    assert [prefixes[i] for i in order] == sorted(prefixes)
    assert buckets.tolist() == [
        sorted(prefixes).index(prefix) + 1 for prefix in prefixes
    ]


def test_partition_by_prefix_respects_max_group_size():
    symbols = np.random.default_rng(1).choice([1, 1, 1, 2, 3], 3_000)
    groups = list(suffix_tree.partition_by_prefix(symbols, np.arange(2_980), 50, 20))
    assert sorted(np.concatenate(groups)) == list(range(2_980))
    assert max(map(len, groups)) <= 50


def test_only_left_diverse_nodes_are_maximal_repeats():
    symbols = np.array([1, 5, 6, 7, 2, 5, 6, 7, 3])
    paths = np.lib.stride_tricks.sliding_window_view(
        np.pad(symbols, (0, 8)).astype(">u4"), 9
    )
    tree = suffix_tree.Subtrees(np.arange(9), paths.copy(), 9 - np.arange(9))
    lengths = tree.maximal_repeat_lengths(np.roll(symbols, 1), min_depth=2)
    assert {leaf: length for leaf, length in zip(tree.leaves, lengths) if length} == {
        1: 3,
        5: 3,
    }


@pytest.mark.parametrize(
    "units_of, find, gap",
    [
        (ByteUnits, find_repeated_bytes, ""),
        (WordUnits, suffix_tree.find_repeated_words, " "),
    ],
)
@given(
    TWO_LETTER_TEXTS,
    st.integers(1, 9),
    st.integers(1, 9),
    st.sampled_from([20, 1 << 20]),
)
def test_sharded_search_finds_all_repeats(
    units_of, find, gap, texts, window, ngram_size, budget
):
    search = pieces.RepeatSearch(
        units_of, find, window, min(ngram_size, window), budget
    )
    units = units_of(Texts.from_list([gap.join(text).encode() for text in texts]))
    keys = np.arange(len(texts))
    sorted_pieces = sorted(
        pieces.extract_pieces(units, search.runs(units, search.gram), keys, 0 * keys)
    )
    flags = [[False] * len(text) for text in texts]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pieces, "MAX_GROUP_BYTES", budget)
        patch.setattr(suffix_tree, "GROUP_PATH_WORDS", budget)
        for columns in search.repeated_spans(
            sorted_pieces[i : i + 7] for i in range(0, len(sorted_pieces), 7)
        ):
            for key, start, end in zip(*columns):
                flags[key][start:end] = [True] * (end - start)
    assert flags == plain.flag_repeated_windows(texts, window)


def test_remove_repeated_words_matches_brute_force(spark, rows):
    assert_words_removed(
        removal.remove_repeated_words(make_corpus(spark, rows)), rows, 35
    )


def test_remove_repeated_bytes_matches_brute_force(spark, rows):
    result_df = removal.remove_repeated_bytes(make_corpus(spark, rows))
    assert_same_rows(result_df, list(expected_bytes(rows, 200)))


def test_splitting_skewed_anchors_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(removal, "CROWDED_RUNS", 8)
    docs_df = make_corpus(spark, make_clean_rows())
    assert_words_removed(
        removal.remove_repeated_words(docs_df, 12), make_clean_rows(), 12
    )
    assert_same_rows(
        removal.remove_repeated_bytes(docs_df, 50),
        list(expected_bytes(make_clean_rows(), 50)),
    )


def test_preserves_whitespace_of_retained_words(spark):
    docs_df = make_corpus(spark, [(1, " A\n\nx y z\tB x y"), (2, "x  y\nz")])
    result_df = removal.remove_repeated_words(docs_df, 3)
    assert dict(result_df.select("doc_id", "text").collect()) == {
        1: " A\n\nB x y",
        2: "",
    }


def test_word_report_matches_duckdb(spark, sample_dir):
    expected = run_sql(load_duckdb_statement("words_outside_repeats"), sample_dir)
    assert_same_table(queries.repeated_word_passages(spark, sample_dir), expected)


def test_byte_report_matches_brute_force_on_sample(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]
    report_df = queries.repeated_byte_strings(spark, sample_dir)
    assert_same_rows(report_df, list(expected_bytes(rows, 200)))
