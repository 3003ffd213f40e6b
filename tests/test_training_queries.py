"""Tests for the model training queries, validated against NumPy on ratings from DuckDB."""

import hashlib
from dataclasses import replace

import numpy as np
import pytest
from aislerank.model.biases import fit_biases
from aislerank.queries import ratings_sql, training, training_sql
from tests import brute_force, shops
from tests.brute_force import collect_weights
from tests.support import assert_rows, frame, rows, run_sql

SAVED_TABLES = shops.make_dirty_shop()
SAVED_PRODUCT_FACTORS = {
    product: np.array([bias, *features])
    for product, tier, bias, features in SAVED_TABLES["product_factors"]
    if tier == "user"
}


def query_ratings(data_dir, sql=ratings_sql.PURCHASE_RATINGS, subject="user_id"):
    return rows(run_sql(data_dir, sql), subject, "product_id", "rating")


def mean_rating(ratings):
    return np.mean([rating for _, _, rating in ratings])


def digest(*ids):
    return hashlib.md5(":".join(map(str, (2021, *ids))).encode()).hexdigest()


def split_by_subject(ratings):
    subjects = sorted({subject for subject, _, _ in ratings}, key=digest)
    train_ids = set(subjects[: len(subjects) * 4 // 5])
    return [r for r in ratings if r[0] in train_ids], [
        r for r in ratings if r[0] not in train_ids
    ]


def expected_split_stats(ratings):
    train, holdout = split_by_subject(ratings)
    subject_counts = [len({row[0] for row in split}) for split in (train, holdout)]
    return (
        *subject_counts,
        len(train),
        len(brute_force.with_unrated(holdout, ratings)),
        mean_rating(train),
    )


def test_fit_factors_covers_all_entities_and_outperforms_bias_baseline(spark, messy):
    ratings = query_ratings(messy)
    factors_df = training.fit_factors(spark, messy)
    baseline = run_sql(messy, training_sql.BIASES)
    common_columns = ("side", "entity_id", "rating_count", "global_mean")
    assert_rows(rows(factors_df, *common_columns), rows(baseline, *common_columns))

    factors, biases = [], []
    for side in ("user", "product"):
        factors.append(
            collect_weights(factors_df.where(f"side = '{side}'"), "entity_id")
        )
        bias_rows = rows(baseline, "side", "entity_id", "bias")
        biases.append(
            {entity: np.array([bias]) for s, entity, bias in bias_rows if s == side}
        )
        assert all(len(w) == 151 and np.isfinite(w).all() for w in factors[-1].values())
    errors = [
        brute_force.rmse(ratings, mean_rating(ratings), *model)
        for model in (factors, biases)
    ]
    assert errors[0] < errors[1]


def test_train_model_reports_split_stats_and_rmse(spark, sample):
    [report] = rows(training.train_model(spark, sample))
    assert_rows([report[:5]], [expected_split_stats(query_ratings(sample))])
    bias_rmse, train_rmse, *holdout_metrics = report[5:]
    assert train_rmse < bias_rmse and np.isfinite(holdout_metrics).all()


def test_train_cohort_models_reports_split_stats_and_rmse(spark, messy):
    statements = [ratings_sql.COHORT_CLICK_RATINGS, ratings_sql.COHORT_PURCHASE_RATINGS]
    reports = rows(training.train_cohort_models(spark, messy))
    assert [report[0] for report in reports] == ["cohort_click", "cohort_purchase"]
    for report, sql in zip(reports, statements):
        assert_rows(
            [report[1:6]], [expected_split_stats(query_ratings(messy, sql, "cohort"))]
        )
        bias_rmse, train_rmse, *holdout_metrics = report[6:]
        assert train_rmse <= bias_rmse and np.isfinite(holdout_metrics).all()


def test_learning_curve_covers_all_epochs_and_reduces_train_rmse(spark, messy):
    ratings = query_ratings(messy, ratings_sql.COHORT_PURCHASE_RATINGS, "cohort")
    curve = rows(training.learning_curve(spark, messy))
    assert [row[:3] for row in curve] == [
        (e, *expected_split_stats(ratings)[2:4]) for e in range(1, 101)
    ]
    assert np.isfinite([row[3:] for row in curve]).all()
    train_std = np.std([rating for _, _, rating in split_by_subject(ratings)[0]])
    assert curve[-1][3] <= min(curve[0][3], train_std)


def test_tune_model_flags_trial_with_lowest_holdout_rmse(spark, sample):
    ratings = query_ratings(sample)
    train = [row for row in ratings if digest(*row[:2]) < "cccc"]
    holdout = [row for row in ratings if digest(*row[:2]) >= "cccc"]
    expected_stats = (
        len(train),
        len(holdout),
        brute_force.rmse(holdout, mean_rating(train), {}, {}),
    )
    trials = training.tune_model(spark, sample).collect()

    assert sorted(row[:2] for row in trials) == [
        (30, 0.002),
        (30, 0.2),
        (150, 0.002),
        (150, 0.2),
    ]
    assert_rows([row[2:5] for row in trials], [expected_stats] * 4)
    assert all(
        row.train_rmse <= np.std([rating for _, _, rating in train]) for row in trials
    )
    [best] = [row for row in trials if row.is_best]
    assert (
        best.holdout_rmse
        == min(row.holdout_rmse for row in trials)
        < best.baseline_rmse
    )


def test_backtest_trains_only_on_events_before_cutoff(spark, messy, tmp_path):
    cutoff = training.BACKTEST_CUTOFF
    train_logs = {
        name: [
            event for event in SAVED_TABLES[name] if event[-1] and event[-1] < cutoff
        ]
        for name in ("click_log", "purchase_log")
    }
    train = query_ratings(shops.write_parquet(tmp_path, SAVED_TABLES | train_logs))
    candidates = {
        user: {p for _, p, _ in train} - {p for u, p, _ in train if u == user}
        for user, _, _ in train
    }
    purchases = {}
    for _, user, product, measure, day in SAVED_TABLES["purchase_log"]:
        is_valid_measure = measure is not None and measure < 10
        if (
            is_valid_measure
            and day
            and day >= cutoff
            and product in candidates.get(user, ())
        ):
            purchases.setdefault(user, set()).add(product)

    result = rows(training.backtest_recommendations(spark, messy))
    assert [row[0] for row in result] == sorted(purchases) != []
    for user, bought_count, list_size, recommended, hit_count in result:
        assert (
            len(set(recommended) & candidates[user])
            == list_size
            == min(5, len(candidates[user]))
        )
        assert (bought_count, hit_count) == (
            len(purchases[user]),
            len(purchases[user] & set(recommended)),
        )


def test_backtest_tiers_counts_hits_on_holdout_purchases(spark, tmp_path):
    """The model recommends [12] to users 1 and 5 and [10] to user 3; best_scored has all four products."""
    tables = shops.make_clean_shop()
    cutoff = training.BACKTEST_CUTOFF
    holdout_purchases = [(1, 12), (1, 13), (1, 10), (3, 11), (5, 12), (7, 14)]
    tables["purchase_log"] += [
        (90 + i, *pair, 1, cutoff) for i, pair in enumerate(holdout_purchases)
    ]
    expected = [
        ("user", "model", 2, 0.5, 0.1, 0.25),
        ("user", "best_scored", 2, 1.0, 0.3, 1.0),
        ("cohort_purchase", "model", 1, 1.0, 0.2, 1.0),
        ("cohort_purchase", "best_scored", 1, 1.0, 0.2, 1.0),
        ("none", "model", 1, 0.0, 0.0, 0.0),
        ("none", "best_scored", 1, 0.0, 0.0, 0.0),
    ]
    data_dir = shops.write_parquet(tmp_path, tables)
    assert_rows(rows(training.backtest_tiers(spark, data_dir)), expected)


def test_publish_models_returns_summary_per_tier(spark, tidy):
    expected = [
        ("user", 5.335295, 150, 3, 2),
        ("cohort_purchase", 4.447748, 30, 2, 2),
        ("cohort_click", 4.729102, 30, 3, 4),
    ]
    assert_rows(rows(training.publish_models(spark, tidy)), expected, tolerance=1e-6)


def test_fold_in_users_matches_exact_ridge_solution(spark, messy, any_size):
    saved_users = {user for user, _, _ in SAVED_TABLES["user_factors"]}
    ratings = [
        row
        for row in query_ratings(messy)
        if row[0] not in saved_users and row[1] in SAVED_PRODUCT_FACTORS
    ]
    user_weights = brute_force.solve_side(ratings, 3.0, SAVED_PRODUCT_FACTORS, 0.002)
    expected = [
        (user, sum(row[0] == user for row in ratings), weights[0], list(weights[1:]))
        for user, weights in user_weights.items()
    ]
    assert expected
    assert_rows(rows(training.fold_in_users(spark, messy)), expected)


def test_refresh_saved_model_matches_three_exact_als_iterations(spark, messy, any_size):
    ratings = query_ratings(messy)
    mean = mean_rating(ratings)
    transposed = [(product, user, r) for user, product, r in ratings]
    product_weights = {
        product: SAVED_PRODUCT_FACTORS.get(product, np.zeros(4))
        for _, product, _ in ratings
    }
    expected = []
    for iteration in (1, 2, 3):
        user_weights = brute_force.solve_side(ratings, mean, product_weights, 0.002)
        product_weights = brute_force.solve_side(transposed, mean, user_weights, 0.002)
        model = ratings, mean, user_weights, product_weights
        expected.append(
            (iteration, brute_force.objective(*model, 0.002), brute_force.rmse(*model))
        )
    assert_rows(
        rows(training.refresh_saved_model(spark, messy)), expected, tolerance=1e-7
    )


@pytest.mark.parametrize(
    "query",
    [
        training.fit_factors,
        training.tune_model,
        training.backtest_recommendations,
        training.fold_in_users,
        training.refresh_saved_model,
    ],
)
def test_empty_ratings_return_no_rows(spark, empty, query):
    assert rows(query(spark, empty)) == []
