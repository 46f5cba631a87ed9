"""Tests for the quality classifier. The junk texts are synthetic."""

import zlib

import numpy as np
import pytest

from ludorank.llm import queries
from ludorank.llm.common.text import Texts
from ludorank.llm.quality import classifier
from ludorank.llm.quality.boosting import BoostingParams, fit_forest
from ludorank.llm.quality.statistics import text_statistics
from ludorank.sources.tables import create_small_dataframe
from tests.compare import collect_rows, read_stored_rows
from tests.llm.corpora import make_corpus, generate_text

LABEL_SCHEMA = "doc_id bigint, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_statistics_for_short_and_empty_texts():
    stats = text_statistics(Texts.from_list([b"", b"Go on.\nGo on.\n12345"]))
    assert not any(values[0] for values in stats.values())
    expected = {
        "n_words": 5,
        "n_lines": 3,
        "digit_share": 5 / 19,
        "longest_word_bytes": 5,
        "repeated_word_share": 2 / 5,
        "top_2_gram_share": 2 / 4,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)


def test_forest_learns_feature_interaction_and_matches_tree_traversal():
    rows = np.random.default_rng(0).normal(size=(3_000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > -0.5)).astype(float)
    forest = fit_forest(rows[:2_000], labels[:2_000], BoostingParams(n_trees=30))
    predicted = forest.predict(rows[2_000:])
    assert np.mean((predicted > 0.5) == labels[2_000:]) > 0.97
    for row, probability in zip(rows[2_000:2_020], predicted):
        margin = forest.bias
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_training_ignores_held_out_and_invalid_labels(spark):
    texts = [
        generate_text(i, 40 + i) if i % 3 else "BUY NOW!!! $$$ " * (5 + i)
        for i in range(150)
    ]
    docs_df = make_corpus(spark, list(enumerate(texts)))
    train_labels = [(i, int(i % 3 > 0)) for i in range(150) if not is_held_out(i)]
    flipped_labels = [(i, int(i % 3 == 0)) for i in range(150) if is_held_out(i)]
    dirty_labels = [(None, 1), (1, None), (2, 7), (999, 0), *train_labels[:5]]
    clean_model, noisy_model = (
        classifier.fit_quality_model(
            classifier.extract_features(docs_df),
            create_small_dataframe(spark, labels, LABEL_SCHEMA),
            100,
        )
        for labels in (train_labels, train_labels + flipped_labels + dirty_labels)
    )
    assert np.array_equal(clean_model.leaves, noisy_model.leaves)
    filtered_df = classifier.filter_by_quality_score(docs_df, noisy_model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        i for i in range(150) if i % 3
    ]


def test_scores_default_to_half_without_labels(spark, rows):
    features_df = classifier.extract_features(make_corpus(spark, rows))
    model = classifier.fit_quality_model(
        features_df, create_small_dataframe(spark, [], LABEL_SCHEMA)
    )
    scores = [
        row.score for row in classifier.score_features(features_df, model).collect()
    ]
    assert scores == [0.5] * len(rows)


def test_report_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(medium_dir, "labels")
    }
    scored_rows = collect_rows(queries.quality_scores(spark, medium_dir))
    assert len(scored_rows) == len(read_stored_rows(medium_dir, "documents"))
    for row in scored_rows:
        assert row["held_out"] == is_held_out(row["doc_id"])
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    eval_rows = [
        row for row in scored_rows if row["held_out"] and row["doc_id"] in labels
    ]
    n_errors = sum(row["predicted"] != labels[row["doc_id"]] for row in eval_rows)
    assert n_errors <= sum(labels[row["doc_id"]] == 0 for row in eval_rows) / 2
