import re
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislerank.execution import BLOCK_BYTES_KEY, configured, run_in_parallel
from aislerank.functions import balance, ridge
from aislerank.model import blocked
from aislerank.model.biases import fit_biases
from aislerank.model.blocked import RatingBlocks, HalfStep, FactorState
from aislerank.model.fitting import fit_factors, fold_in
from aislerank.model.ranking import predict_all, top_k_unseen
from aislerank.model.training_set import TrainingSet
from aislerank.queries import ratings_sql
from aislerank.settings import COHORT_MODEL, USER_MODEL, ModelSettings
from aislerank.sources.models import load_model, save_model
from tests import brute_force
from tests.brute_force import build_model, collect_weights
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows,
    frame,
    get_job_ids,
    rows,
    run_sql,
)

SCHEMA = "user_id bigint, product_id bigint, rating double"
SMALL_MODEL_SETTINGS = ModelSettings(factor_count=3, max_passes=3, tolerance=None)


def make_skewed_ratings(scale: float = 1.0):
    """Generate ratings where user 0 and product 0 each account for about a third of the rows."""
    rng = np.random.default_rng(3)
    pairs = {(0, i) for i in range(40)} | {(i, 0) for i in range(40)}
    pairs |= {tuple(pair) for pair in rng.integers(1, 40, (40, 2)).tolist()}
    return [
        (user, product, scale * rng.normal(2, 3)) for user, product in sorted(pairs)
    ]


def sides(model):
    return collect_weights(model.subjects, "user_id"), collect_weights(
        model.products, "product_id"
    )


def test_skewed_user_is_split_across_blocks_and_solved_exactly(spark, monkeypatch):
    monkeypatch.setattr(blocked, "_FAN_IN", 2)
    ratings = make_skewed_ratings()
    products = dict(enumerate(np.random.default_rng(0).normal(size=(40, 4))))
    with configured(spark, NO_BROADCAST_CONF):
        training = TrainingSet(frame(spark, ratings, SCHEMA))
        with HalfStep(RatingBlocks(training, factor_count=15), "user_id") as step:
            assert step.cells.where("id = 0").select("block").distinct().count() > 2
            fixed_df = step.addressed(build_model(spark, 0, {}, products).products)
            solved_df = step.solve(FactorState(fixed_df), 0.01).factors()
            users = collect_weights(solved_df, "user_id")
            assert solved_df.count() == len(users) == 40
    for user, expected in brute_force.solve_side(
        ratings, training.mean, products, 0.01
    ).items():
        np.testing.assert_allclose(users[user], expected, atol=1e-9)


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_objective_decreases_and_history_matches_model(
    spark, any_size, scale, monkeypatch
):
    monkeypatch.setattr(blocked, "_FAN_IN", 2)
    monkeypatch.setattr(blocked, "_SMALLEST_BLOCK", 40)
    ratings = make_skewed_ratings(scale)
    fit = fit_factors(TrainingSet(frame(spark, ratings, SCHEMA)), SMALL_MODEL_SETTINGS)
    mean, (users, products) = fit.model.global_mean, sides(fit.model)
    objectives = [progress.objective for progress in fit.history]

    assert mean == pytest.approx(np.mean([rating for _, _, rating in ratings]))
    assert len(objectives) == 3 and objectives == sorted(objectives, reverse=True)
    expected = brute_force.objective(
        ratings, mean, users, products, SMALL_MODEL_SETTINGS.penalty
    )
    assert objectives[-1] == pytest.approx(expected, rel=1e-4)
    expected_rmse = brute_force.rmse(ratings, mean, users, products)
    assert fit.history[-1].train_rmse == pytest.approx(expected_rmse, abs=1e-6 * scale)
    last_biases = dict(
        rows(fit.product_biases().where("epoch = 3"), "product_id", "bias")
    )
    assert last_biases == pytest.approx(
        {product: vector[0] for product, vector in products.items()}
    )


def test_extreme_ratings_produce_finite_weights(spark, any_size):
    ratings = [*make_skewed_ratings(), (0, 99, 1e80), (1, 99, 1e80)]
    fit = fit_factors(TrainingSet(frame(spark, ratings, SCHEMA)), SMALL_MODEL_SETTINGS)
    assert all(
        np.isfinite(list(weights.values())).all() for weights in sides(fit.model)
    )
    assert np.isfinite(fit.history).all()


def test_recommends_held_out_products_for_opposite_preferences(spark, any_size):
    """Check that recommendations are based on each user's own factors, using string IDs."""
    ratings, held_out = [], {}
    for user in range(20):
        held_out[f"u{user}"] = f"p{user % 10}"
        unrated = (user % 10, (user + 1) % 10, (user + 3) % 10)
        ratings += [
            (f"u{user}", f"p{product}", 5.0 if product % 2 == user % 2 else 1.0)
            for product in range(10)
            if product not in unrated
        ]
    training = TrainingSet(frame(spark, ratings, SCHEMA.replace("bigint", "string")))
    model = fit_factors(
        training, ModelSettings(factor_count=2, max_passes=4, penalty=0.05)
    ).model
    for with_biases in (False, True):
        recs_df = top_k_unseen(
            model, training.ratings, length=1, with_biases=with_biases
        )
        assert {
            user: top for user, [top] in rows(recs_df, "user_id", "recommendation")
        } == held_out


def test_fit_is_independent_of_row_order(spark):
    first, second = (
        sides(
            fit_factors(
                TrainingSet(frame(spark, ratings, SCHEMA)), SMALL_MODEL_SETTINGS
            ).model
        )
        for ratings in (make_skewed_ratings(), make_skewed_ratings()[::-1])
    )
    for user, product in [(1, 2), (7, 30), (39, 5)]:
        predictions = [
            brute_force.predict(0, u[user], p[product]) for u, p in (first, second)
        ]
        assert predictions[0] == pytest.approx(predictions[1], abs=1e-6)


def test_results_are_independent_of_size_limits_and_partitioning(spark, sample):
    ratings_df = spark.createDataFrame(
        run_sql(sample, ratings_sql.COHORT_PURCHASE_RATINGS)
    )

    def fit_and_predict(conf, partitions):
        with configured(spark, conf | {"spark.sql.shuffle.partitions": partitions}):
            fit = fit_factors(
                TrainingSet(ratings_df.repartition(partitions), "cohort"), COHORT_MODEL
            )
        recs_df = top_k_unseen(fit.model, ratings_df).drop("scores")
        return rows(predict_all(fit.model)), rows(recs_df), len(fit.history)

    expected_predictions, *expected = fit_and_predict({}, 1)
    for conf, partitions in [
        ({}, 5),
        (NO_BROADCAST_CONF | {BLOCK_BYTES_KEY: 20_000}, 3),
    ]:
        actual_predictions, *actual = fit_and_predict(conf, partitions)
        assert_rows(actual_predictions, expected_predictions, tolerance=1e-6)
        assert actual == expected


def test_default_fit_objective_is_within_half_percent_of_long_fit(spark, sample):
    training = TrainingSet(
        spark.createDataFrame(run_sql(sample, ratings_sql.PURCHASE_RATINGS))
    )
    configs = USER_MODEL, replace(USER_MODEL, max_passes=40, tolerance=None)
    fits = run_in_parallel(
        spark, *(partial(fit_factors, training, config) for config in configs)
    )
    default_objective, long_fit_objective = (fit.history[-1].objective for fit in fits)
    assert long_fit_objective <= default_objective <= 1.005 * long_fit_objective


def test_pass_shuffles_weights_but_not_ratings(spark, capsys):
    training = TrainingSet(frame(spark, make_skewed_ratings(), SCHEMA))
    with configured(spark, {BLOCK_BYTES_KEY: 10_240}), HalfStep(
        RatingBlocks(training, 3), "user_id"
    ) as step:
        fixed_df = step.addressed(
            blocked.initialize_product_factors(training, SMALL_MODEL_SETTINGS)
        ).checkpoint()
        step.solve(FactorState(fixed_df), 0.01).rows.explain()
    plan_above_cache, _ = capsys.readouterr().out.split("InMemoryTableScan", 1)
    assert "Exchange" not in plan_above_cache and "Sort" not in plan_above_cache


def test_pass_runs_two_jobs_and_leaves_aqe_enabled(spark, any_size):
    training = TrainingSet(frame(spark, make_skewed_ratings(), SCHEMA))
    fits = []

    def count_jobs(passes):
        config = replace(SMALL_MODEL_SETTINGS, max_passes=passes, tolerance=None)
        return len(
            get_job_ids(spark, lambda: fits.append(fit_factors(training, config)))
        )

    assert count_jobs(7) - count_jobs(2) == 2 * 5
    assert (
        fits[0].model.subjects.sparkSession.conf.get("spark.sql.adaptive.enabled")
        == "true"
    )


def test_shuffle_files_do_not_accumulate_across_passes(spark, any_size, monkeypatch):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    original_method = blocked.SolvedFactors.kept
    passes = []
    shuffle_ids = []

    def record_shuffle_ids(solved):
        # Hold a reference so garbage collection cannot clean up this pass's shuffle files.
        passes.append(solved)
        result = original_method(solved)
        shuffle_ids.append(
            set(re.findall(r"shuffle_(\d+)_", disk_manager.getAllFiles().mkString(" ")))
        )
        return result

    monkeypatch.setattr(blocked.SolvedFactors, "kept", record_shuffle_ids)
    fit_factors(
        TrainingSet(frame(spark, make_skewed_ratings(), SCHEMA)), SMALL_MODEL_SETTINGS
    )
    first, second, third = shuffle_ids
    assert not (second - first) & third


def test_skewed_products_share_one_copy_of_each_user_vector(spark):
    pairs_df = spark.range(6000).selectExpr(
        "id div 3 AS user_id", "id % 3 AS product_id"
    )
    ratings_df = pairs_df.selectExpr("*", "1D AS rating")
    with configured(spark, {BLOCK_BYTES_KEY: 32_000}):
        blocks = RatingBlocks(TrainingSet(ratings_df), factor_count=3)
    copies_df = blocks.ratings.select("user_id", "product_id_block").distinct()
    assert (
        copies_df.count() == 2000 and copies_df.drop("user_id").distinct().count() == 6
    )


def test_factors_lower_objective_even_when_biases_explain_most_variance(spark):
    ratings = [(i, i, float(i % 7)) for i in range(20)]
    training = TrainingSet(frame(spark, ratings, SCHEMA))
    factor_objective, bias_objective = (
        brute_force.objective(
            ratings, training.mean, *sides(model), SMALL_MODEL_SETTINGS.penalty
        )
        for model in (
            fit_factors(training, SMALL_MODEL_SETTINGS).model,
            fit_biases(training)[0],
        )
    )
    assert factor_objective < bias_objective


def test_fold_in_scales_regularization_by_rating_count(spark):
    """The product rows [1, 1] and [1, -1] are orthogonal, so each weight solves independently."""
    model = build_model(
        spark, 1.0, {}, {1: np.array([0.0, 1.0]), 2: np.array([0.5, -1.0])}
    )
    new_user_df = fold_in(
        model, frame(spark, [(7, 1, 4.0), (7, 2, 2.5), (7, 3, 9.0)], SCHEMA)
    )
    assert_rows(rows(new_user_df), [(7, 2, (3 + 1) / 2.004, [(3 - 1) / 2.004])])


def test_constant_ratings_are_predicted_exactly(spark, any_size):
    ratings = [(1, 1, 2.5), (1, 2, 2.5), (2, 1, 2.5)]
    model = fit_factors(
        TrainingSet(frame(spark, ratings, SCHEMA)), ModelSettings(4, 100)
    ).model
    assert brute_force.rmse(ratings, model.global_mean, *sides(model)) == 0


def test_latest_model_version_is_loaded_and_previous_is_retained(spark, tmp_path):
    weights = {2**53 + 1: np.array([0.1, 0.2, -1 / 3])}
    save_model(build_model(spark, 1.0, {}, {}), str(tmp_path))
    save_model(build_model(spark, 1 / 7, weights, weights), str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert loaded.global_mean == 1 / 7
    assert (
        rows(loaded.subjects)
        == rows(loaded.products)
        == [(2**53 + 1, 0.1, [0.2, -1 / 3])]
    )
    assert len(list(tmp_path.iterdir())) == 2


def test_fit_stops_at_max_passes_or_on_convergence():
    config = ModelSettings(factor_count=1, max_passes=3, tolerance=0.1)
    assert not config.is_finished([100, 80])
    assert config.is_finished([100, 95])
    assert config.is_finished([100, 50, 10])
    with pytest.raises(ValueError):
        ModelSettings(factor_count=0, max_passes=1)


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(1, 9), min_size=1, max_size=8), st.integers(0, 1000))
def test_ridge_solutions_from_rows_and_moments_match(sizes, seed):
    rng = np.random.default_rng(seed)
    sizes = np.array(sizes)
    fixed_indices = rng.integers(0, 6, sizes.sum())
    residuals = rng.normal(size=sizes.sum())
    regressions = ridge.build_regressions(
        rng.normal(size=(6, 5)), fixed_indices, residuals, sizes
    )
    from_rows = ridge.solve(regressions, 0.01 * sizes)
    from_moments = ridge.solve_moments(ridge.compute_moments(regressions), 0.01 * sizes)
    for first, second in zip(from_rows, from_moments):
        np.testing.assert_allclose(first, second, atol=1e-8)


@settings(deadline=None, max_examples=50)
@given(st.integers(1, 12), st.integers(1, 12), st.integers(0, 1000))
def test_half_step_after_rebalancing_never_increases_objective(
    n_users, n_products, seed
):
    rng = np.random.default_rng(seed)
    ratings = [
        (u, p, rng.normal(0, 5)) for u in range(n_users) for p in range(n_products)
    ]
    products = rng.normal(0, 9, (n_products, 5))
    users = rng.normal(0, 0.1, (n_users, 5))
    initial_objective = brute_force.objective(
        ratings, 0, dict(enumerate(users)), dict(enumerate(products)), 0.01
    )
    grams = balance.compute_gram_matrix(
        products, [n_users] * n_products
    ), balance.compute_gram_matrix(users, [n_products] * n_users)
    rebalanced = dict(enumerate(balance.find_optimal_transform(*grams).apply(products)))
    solved = brute_force.solve_side(ratings, 0, rebalanced, 0.01)
    assert (
        brute_force.objective(ratings, 0, solved, rebalanced, 0.01) <= initial_objective
    )
