"""Test tiled fitting, used when there are many users and product weights can be broadcast."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest

from aislerank.execution import BLOCK_BYTES_KEY, configured
from aislerank.model import blocked, fitting, tiled
from aislerank.model.fitting import fit_with_warm_start, fit_factors, fold_in
from aislerank.model.ranking import top_k_unseen
from aislerank.model.training_set import TrainingSet
from aislerank.plans.stages import SavedStages
from aislerank.settings import ModelSettings
from tests import brute_force
from tests.brute_force import build_model, collect_weights
from tests.support import (
    assert_rows,
    frame,
    rows,
    list_checkpoint_and_scratch_files,
    poll_remaining_shuffle_bytes,
    measure_shuffle_bytes,
    get_shuffle_disk_usage,
)

SCHEMA = "user_id bigint, product_id bigint, rating double"
USERS, PRODUCTS = 600, 12
WIDE_MODEL_SETTINGS = ModelSettings(factor_count=40, max_passes=6, tolerance=None)
VECTOR_BYTES = 8 * (WIDE_MODEL_SETTINGS.factor_count + 1)
# This limit is low enough to split the test ratings across several blocks.
SMALL_BLOCKS_CONF = {BLOCK_BYTES_KEY: 200_000}
SHUFFLE_JOIN_CONF = SMALL_BLOCKS_CONF | {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture(scope="module")
def ratings():
    """Generate skewed ratings: user 0 rates every product and every user rates product 0."""
    rng = np.random.default_rng(5)
    pairs = {(0, product) for product in range(PRODUCTS)} | {
        (user, 0) for user in range(USERS)
    }
    pairs |= {
        tuple(pair) for pair in rng.integers(0, [USERS, PRODUCTS], (1500, 2)).tolist()
    }
    return [(user, product, rng.normal(2, 3)) for user, product in sorted(pairs)]


@pytest.fixture(scope="module")
def training(spark, ratings):
    return TrainingSet(frame(spark, ratings, SCHEMA))


@pytest.fixture(scope="module")
def fit_in_one_block(training):
    return fit_factors(training, WIDE_MODEL_SETTINGS)


def compute_predictions(model):
    users = collect_weights(model.subjects, "user_id")
    products = collect_weights(model.products, "product_id")
    pairs = np.ndindex(USERS, PRODUCTS)
    return [
        brute_force.predict(0, users[user], products[product])
        for user, product in pairs
    ]


@pytest.mark.parametrize("layout", [(16, 1), (1, 3), (3, 2)])
def test_tiled_fit_matches_blocked_fit(
    spark, training, fit_in_one_block, layout, monkeypatch
):
    monkeypatch.setattr(tiled, "_layout", lambda *_: layout)
    monkeypatch.setattr(tiled, "WORKING_CELLS", 60)
    with configured(spark, SMALL_BLOCKS_CONF):
        assert tiled.should_use_tiling(training, WIDE_MODEL_SETTINGS.factor_count)
        fit = fit_factors(training, WIDE_MODEL_SETTINGS)
        expected = fit_in_one_block
    np.testing.assert_allclose(fit.history, expected.history, rtol=1e-6)
    np.testing.assert_allclose(
        compute_predictions(fit.model), compute_predictions(expected.model), atol=1e-6
    )
    assert_rows(
        rows(fit.product_biases()), rows(expected.product_biases()), tolerance=1e-6
    )
    for side in ("subjects", "products"):
        actual_df = getattr(fit.model, side)
        expected_df = getattr(expected.model, side)
        assert actual_df.dtypes == expected_df.dtypes
        assert rows(actual_df.drop("bias", "features")) == rows(
            expected_df.drop("bias", "features")
        )


def test_full_fit_shuffles_less_than_one_vector_per_rating(spark, training):
    with configured(spark, SMALL_BLOCKS_CONF):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: fit_factors(training, WIDE_MODEL_SETTINGS)
        )
    assert 0 < shuffle_bytes < training.rows * VECTOR_BYTES


def test_fold_in_solves_users_in_batches_without_blocked_solver(
    spark, training, ratings, monkeypatch
):
    monkeypatch.delattr(fitting, "HalfStep")
    monkeypatch.setattr(tiled, "WORKING_CELLS", 20)
    products = dict(enumerate(np.random.default_rng(0).normal(size=(PRODUCTS, 4))))
    new_users_df = fold_in(
        build_model(spark, 1.5, {}, products), training.ratings, 0.01
    )
    users = collect_weights(new_users_df, "user_id")
    assert new_users_df.count() == USERS
    for user, expected in brute_force.solve_side(ratings, 1.5, products, 0.01).items():
        np.testing.assert_allclose(users[user], expected, atol=1e-9)


def test_warm_start_is_exact_without_blocked_solver(spark, training, monkeypatch):
    saved_weights = dict(
        enumerate(np.random.default_rng(0).normal(size=(PRODUCTS - 2, 41)))
    )
    products_df = build_model(spark, 0, {}, saved_weights).products
    config = replace(WIDE_MODEL_SETTINGS, max_passes=2)
    expected = fit_with_warm_start(training, products_df, config)
    monkeypatch.delattr(blocked, "HalfStep")
    with configured(spark, SMALL_BLOCKS_CONF):
        fit = fit_with_warm_start(training, products_df, config)
    np.testing.assert_allclose(fit.history, expected.history, rtol=1e-6)
    np.testing.assert_allclose(
        compute_predictions(fit.model), compute_predictions(expected.model), atol=1e-6
    )


def test_shuffled_partial_sums_are_bounded_by_default_parallelism():
    fake_spark = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(defaultParallelism=12)
    )
    sides = {"product_id": SimpleNamespace(rows=8000)}
    for row_count in (20_000_000, 200_000_000):
        fake_training = SimpleNamespace(spark=fake_spark, sides=sides, rows=row_count)
        assert tiled._layout(fake_training, factor_count=30) == (1, 12)


def test_fitted_model_does_not_materialize_user_vectors_on_disk(spark, training):
    existing_files = list_checkpoint_and_scratch_files(spark)
    with configured(spark, SMALL_BLOCKS_CONF):
        model = fit_factors(
            training, replace(WIDE_MODEL_SETTINGS, factor_count=150, max_passes=1)
        ).model
    stored_bytes = sum(
        file.stat().st_size
        for file in list_checkpoint_and_scratch_files(spark) - existing_files
    )
    assert 0 < stored_bytes < USERS * 8 * 150 / 3
    assert [len(vector) for (vector,) in rows(model.subjects, "features")] == [
        150
    ] * USERS


@pytest.mark.parametrize("with_biases", [False, True])
def test_filtering_and_ranking_do_not_shuffle_user_vectors(
    spark, training, with_biases
):
    target_users_df = spark.range(0, USERS, 2).toDF("user_id")
    actual = []

    def recommend(model):
        return rows(
            top_k_unseen(
                model.for_subjects(target_users_df), training.ratings, 3, with_biases
            )
        )

    with configured(spark, SHUFFLE_JOIN_CONF):
        model = fit_factors(
            training, replace(WIDE_MODEL_SETTINGS, factor_count=150, max_passes=1)
        ).model
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: actual.extend(recommend(model))
        )
    assert len(actual) == USERS / 2 and 0 < shuffle_bytes < len(actual) * 8 * 150 / 2
    assert_rows(actual, recommend(replace(model, subjects=model.subjects.checkpoint())))


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_saved_stage_does_not_store_or_shuffle_user_vectors(
    spark, ratings, tmp_path, id_type
):
    id_exprs = (
        f"cast({name} AS {id_type}) AS {name}" for name in ("user_id", "product_id")
    )
    training = TrainingSet(
        frame(spark, ratings, SCHEMA).selectExpr(*id_exprs, "rating")
    )
    actual = []

    def recommend(model):
        return rows(
            top_k_unseen(model.for_subjects(training.ratings), training.ratings, 3)
        )

    with configured(spark, SHUFFLE_JOIN_CONF):
        fitted = fit_factors(
            training, replace(WIDE_MODEL_SETTINGS, factor_count=150, max_passes=2)
        ).model
        SavedStages(spark, str(tmp_path)).model("users", lambda: fitted)
        loaded = SavedStages(spark, str(tmp_path)).model(
            "users", lambda: pytest.fail("refitted")
        )
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: actual.extend(recommend(loaded))
        )
    stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert (
        0 < stored_bytes < USERS * 8 * 150 / 3
        and 0 < shuffle_bytes < USERS * 8 * 150 / 3
    )
    assert_rows(actual, recommend(fitted))
    saved, expected = (
        collect_weights(model.subjects, "user_id") for model in (loaded, fitted)
    )
    assert saved.keys() == expected.keys() and len(saved) == USERS
    for user, weights in expected.items():
        np.testing.assert_allclose(saved[user], weights, rtol=0, atol=1e-12)


def test_partial_sum_shuffle_files_are_removed_after_each_pass(
    spark, training, monkeypatch
):
    original_solve = tiled.TiledPasses._solved_products
    passes = []
    disk_usage = []

    def record_disk_usage(*args):
        disk_usage.append(get_shuffle_disk_usage(spark))
        # Hold a reference so garbage collection cannot clean up this pass's shuffle files.
        passes.append(original_solve(*args))
        return passes[-1]

    monkeypatch.setattr(tiled.TiledPasses, "_solved_products", record_disk_usage)
    monkeypatch.setattr(tiled, "_layout", lambda *_: (1, 3))
    with configured(spark, SMALL_BLOCKS_CONF):
        fit_factors(training, replace(WIDE_MODEL_SETTINGS, max_passes=3))
    assert len(passes) == 3 and poll_remaining_shuffle_bytes(spark, disk_usage[1]) == 0


def test_rating_shuffle_files_are_removed_after_fit(spark, training, monkeypatch):
    original_class, instances = tiled.TiledPasses, []

    def capture_instance(*args):
        # Hold a reference so garbage collection cannot clean up the tiles' shuffle files.
        instances.append(original_class(*args))
        return instances[-1]

    monkeypatch.setattr(tiled, "TiledPasses", capture_instance)
    baseline_usage = get_shuffle_disk_usage(spark)
    with configured(spark, SMALL_BLOCKS_CONF):
        model = fit_factors(training, replace(WIDE_MODEL_SETTINGS, max_passes=1)).model
    assert (
        poll_remaining_shuffle_bytes(spark, baseline_usage, 8 * training.rows)
        <= 8 * training.rows
    )
    assert len(rows(model.subjects)) == USERS
