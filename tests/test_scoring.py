"""Tests for batch scoring of user-item pairs with a model too large to broadcast."""

import numpy as np
import pytest

from ludorank import plans
from ludorank.operators import scoring
from ludorank.operators.model import FactorModel
from ludorank.operators.scoring import predict_ratings
from ludorank.sources.tables import create_small_dataframe
from tests.tables import write_tables
from tests.traffic import measure_shuffle_traffic

RANK = 50
USERS, ITEMS = np.split(
    np.random.default_rng(5).random((10_100, RANK), np.float32), [10_000]
)


@pytest.fixture
def model(spark, as_if_large):
    user_factors, item_factors = (
        create_small_dataframe(
            spark,
            list(enumerate(vectors.tolist())),
            f"{id_col} long, features array<float>",
        )
        for id_col, vectors in (("user_id", USERS), ("item_id", ITEMS))
    )
    return FactorModel(user_factors, item_factors, RANK)


def test_pairs_are_shuffled_without_factor_vectors(spark, model):
    pairs_df = spark.range(70_000).selectExpr(
        "id", "id DIV 7 user_id", "id % 100 item_id"
    )
    with measure_shuffle_traffic(spark) as traffic:
        assert (
            len(predict_ratings(model, pairs_df, ["id"], drop_cold=True).toArrow())
            == 70_000
        )
    assert traffic.written < 70_000 * RANK * 4 / 2


@pytest.mark.parametrize("drop_cold", [False, True])
def test_skewed_cold_start_and_duplicate_pairs_are_each_scored_once(
    spark, model, drop_cold
):
    pairs = [(3, 7)] * 300 + [(None, 1)] * 100 + [(1, None), (-1, 1), (1, -1)]
    pairs += [(i, i % 100) for i in range(200)]
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    pairs_df = create_small_dataframe(spark, rows, "id long, user_id int, item_id int")
    scored = predict_ratings(model, pairs_df, ["id"], drop_cold=drop_cold).collect()
    expected = {} if drop_cold else dict.fromkeys(range(len(rows)))
    for row_id, user_id, item_id in rows:
        if not {user_id, item_id} & {None, -1}:
            expected[row_id] = pytest.approx(
                USERS[user_id].astype(float) @ ITEMS[item_id], rel=1e-12
            )
    assert (
        len(scored) == len(expected)
        and {row.id: row.prediction for row in scored} == expected
    )


def test_error_by_activity_avoids_extra_ratings_shuffle(spark, as_if_large, tmp_path):
    ratings = np.random.default_rng(6).integers(0, [400, 100, 10], (60_000, 3)).tolist()
    data_dir = write_tables(
        tmp_path,
        item_ratings=[(i, "", *triple, "") for i, triple in enumerate(ratings)],
        user_factors=list(enumerate(USERS[:350].tolist())),
        item_factors=list(enumerate(ITEMS[:90].tolist())),
    )
    with measure_shuffle_traffic(spark) as baseline_traffic:
        summary = plans.evaluate_saved_model(spark, data_dir).first()
    with measure_shuffle_traffic(spark) as by_activity_traffic:
        (row,) = plans.model_error_by_activity(spark, data_dir).collect()
    assert row[:5] == (100, 100, 60_000, summary.n_scored, pytest.approx(summary.mse))
    assert by_activity_traffic.written < 1.3 * baseline_traffic.written


@pytest.fixture
def many_items(as_if_large, monkeypatch, tmp_path):
    """Tables whose block count is set by the memory limit, plus each rating's expected error."""
    monkeypatch.setattr(scoring, "MAX_BLOCK_BYTES", 1 << 20)
    monkeypatch.setattr(scoring, "cores", lambda _: 2)
    user_factors, item_factors = np.split(USERS[:2_400], [400])
    ratings = np.random.default_rng(7).integers(0, [400, 2_000, 10], (60_000, 3))
    data_dir = write_tables(
        tmp_path,
        item_ratings=[
            (i, "", *triple, "") for i, triple in enumerate(ratings.tolist())
        ],
        user_factors=list(enumerate(user_factors.tolist())),
        item_factors=list(enumerate(item_factors.tolist())),
    )
    return data_dir, ratings[:, 2] - (
        user_factors[ratings[:, 0]].astype(float) * item_factors[ratings[:, 1]]
    ).sum(axis=1)


def test_evaluation_limits_item_vector_replication(spark, many_items):
    data_dir, errors = many_items
    with measure_shuffle_traffic(spark) as traffic:
        summary = plans.evaluate_saved_model(spark, data_dir).first()
    assert (summary.n_scored, summary.mse) == (
        len(errors),
        pytest.approx(np.mean(errors**2)),
    )
    assert traffic.written < len(errors) * RANK * 4 / 3


def test_error_quantiles_limit_item_vector_replication(spark, many_items):
    data_dir, errors = many_items
    with measure_shuffle_traffic(spark) as traffic:
        rows = plans.approx_error_quantiles(spark, data_dir).collect()
    quantile_ranks = [np.mean(np.abs(errors) <= row.abs_error) for row in rows]
    assert quantile_ranks == pytest.approx([0.25, 0.5, 0.75, 0.9, 0.99], abs=0.001)
    assert traffic.written < len(errors) * RANK * 4 / 3
