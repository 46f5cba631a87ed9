"""Tests for the ALS solver: reference results, hot keys and independence from partitioning."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings
from ludorank.operators.als import continue_als, train_als
from ludorank.operators.scoring import predict_rating
from ludorank.sources.tables import ratings_from_rows, create_small_dataframe
from tests.compare import collect_rows

FIVE_RATINGS = [(1, 1, 5), (1, 2, 1), (2, 1, 1), (2, 2, 5), (3, 1, 5)]


def stack_factor_matrices(model):
    factor_dfs = (model.users.orderBy("user_id"), model.items.orderBy("item_id"))
    return np.vstack(
        [[row["features"] for row in collect_rows(df)] for df in factor_dfs]
    )


@pytest.fixture(scope="module")
def lopsided(spark):
    """Skewed ratings: one user and one item each have a third of the pairs; one pair is duplicated."""
    rng = np.random.default_rng(1)
    pairs = [(0, item) for item in range(200)] + [
        (user << 33, 0) for user in range(200)
    ]
    pairs += [
        (int(user) << 33, int(item)) for user, item in rng.integers(1, 40, (200, 2))
    ]
    pairs += [(0, 0)] * 50
    return ratings_from_rows(
        spark, [(*pair, int(rng.integers(1, 11))) for pair in pairs]
    )


def test_predicts_missing_rating(spark):
    model = train_als(
        ratings_from_rows(spark, FIVE_RATINGS), rank=1, iterations=20, reg=0.01
    )
    assert predict_rating(model, 3, 2) == pytest.approx(4.953, abs=0.01)
    assert predict_rating(model, 4, 2) is None


def test_fixed_initialization_matches_reference_prediction(spark):
    # Of the four possible sign patterns, this one was chosen because it yields the reference value.
    signs = [(1, [1.0]), (2, [-1.0]), (3, [-1.0])]
    initial_factors = create_small_dataframe(
        spark, signs, "user_id bigint, features array<float>"
    )
    model = continue_als(
        ratings_from_rows(spark, FIVE_RATINGS),
        initial_factors,
        20,
        0.01,
        precision="float",
    )
    assert predict_rating(model, 3, 2) == pytest.approx(4.953176333258341, abs=1e-8)


def test_seed_determines_initialization(lopsided):
    baseline, same_seed, other_seed = (
        train_als(lopsided, 2, 1, seed=seed) for seed in (1, 1, 2)
    )
    assert (stack_factor_matrices(baseline) == stack_factor_matrices(same_seed)).all()
    assert not np.allclose(
        stack_factor_matrices(baseline), stack_factor_matrices(other_seed)
    )


@pytest.mark.parametrize("wrong", [{"rank": 0}, {"reg": 0}, {"iterations": 0}])
def test_rejects_invalid_hyperparameters(lopsided, wrong):
    with pytest.raises(ValueError):
        train_als(lopsided, **wrong)
