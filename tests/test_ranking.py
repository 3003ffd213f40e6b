from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislerank.execution import configured
from aislerank.functions.arrays import from_matrix
from aislerank.functions.inner_products import ProductIndex, best_unseen
from aislerank.model import ranking, shortlist
from aislerank.model.similarity import similar_products
from aislerank.queries import serving
from tests import brute_force
from tests.brute_force import build_model
from tests.support import assert_rows, frame, rows, get_sample_folder

PAIRS_SCHEMA = "user_id bigint, product_id bigint"


def make_random_weights():
    """Generate random weights, including an all-zero user vector and duplicate product vectors."""
    rng = np.random.default_rng(5)
    users = dict(enumerate(rng.normal(size=(13, 21))))
    users[3] = np.zeros(21)
    distinct_vectors = rng.normal(size=(11, 21))
    return users, {int(p): distinct_vectors[p % 11] for p in rng.permutation(37)}


@pytest.mark.parametrize("with_biases", [False, True])
def test_top_k_matches_full_sort(spark, any_size, with_biases):
    users, products = make_random_weights()
    seen = {
        0: set(products),
        1: set(products) - {4, 30},
        2: {0, 11, 999},
        3: {1},
        77: {5},
    }
    seen_df = frame(
        spark, [(u, p) for u, ids in seen.items() for p in ids] * 2, PAIRS_SCHEMA
    )
    recs_df = ranking.top_k_unseen(
        build_model(spark, 3.0, users, products), seen_df, 5, with_biases
    )
    assert dict(rows(recs_df, "user_id", "recommendation")) == {
        user: brute_force.top_k_products(
            weights, products, seen.get(user, set()), 5, with_biases
        )
        for user, weights in users.items()
    }


def test_model_without_products_returns_empty_recommendations_and_predictions(spark):
    model = build_model(spark, 3.0, {1: np.ones(3)}, {})
    assert rows(ranking.top_k_unseen(model)) == [(1, [], [])]
    assert (
        rows(ranking.summarize_predictions(model))
        == rows(ranking.predict_all(model))
        == []
    )


def test_predictions_and_summary_match_brute_force(spark, any_size):
    users, products = make_random_weights()
    model = build_model(spark, -3.0, users, products)
    predictions, summary = [], []
    for user, weights in users.items():
        row = {
            p: brute_force.predict(-3.0, weights, products[p]) for p in sorted(products)
        }
        values = list(row.values())
        predictions += [(user, product, value) for product, value in row.items()]
        summary.append(
            (user, 37, min(values), np.mean(values), max(values), max(row, key=row.get))
        )
    assert_rows(rows(ranking.predict_all(model)), predictions)
    assert_rows(rows(ranking.summarize_predictions(model)), summary)


@settings(deadline=None, max_examples=40)
@given(st.integers(1, 300), st.integers(1, 4), st.integers(0, 1000))
def test_ties_break_by_lowest_id_for_any_seen_set(product_count, factor_count, seed):
    """Small integers in few dimensions produce many ties, parallel vectors and zero vectors."""
    rng = np.random.default_rng(seed)
    vectors, subjects = (
        rng.integers(-3, 4, (n, factor_count)) * 1.0 for n in (product_count, 30)
    )
    ids = np.arange(product_count)
    seen = [ids[rng.random(product_count) < rng.random()].tolist() for _ in subjects]
    index = ProductIndex.of(
        pa.table({"product_id": ids, "features": from_matrix(vectors)})
    )
    top_ids, scores = best_unseen(
        index, subjects, pa.array(seen, pa.list_(pa.int64())), 5
    )
    for row, subject in enumerate(subjects):
        ranked = np.argsort(-(vectors @ subject), kind="stable")
        expected = ranked[~np.isin(ranked, seen[row])][:5]
        assert top_ids[row, scores[row] > -np.inf].tolist() == expected.tolist()


def test_scores_are_bitwise_identical_across_index_sizes():
    rng = np.random.default_rng(2)
    subjects = rng.normal(size=(37, 150))
    vectors = rng.normal(size=(40, 150))
    distinct_scores = set()
    for size in range(1, 41):
        products = {
            "product_id": np.arange(size),
            "features": from_matrix(vectors[-size:]),
        }
        seen = pa.array([list(range(size - 1))] * len(subjects), pa.list_(pa.int64()))
        _, scores = best_unseen(ProductIndex.of(pa.table(products)), subjects, seen, 1)
        distinct_scores.add(scores.tobytes())
    assert len(distinct_scores) == 1


@pytest.mark.parametrize("spread, most_listed", [(0.0, 399), (1.0, 100)])
def test_approximate_top_k_maintains_recall_across_batch_sizes(
    spark, spread, most_listed
):
    rng = np.random.default_rng(1)
    products = rng.normal(size=(400, 17)) * rng.lognormal(0, spread, (400, 1))
    users = rng.normal(size=(1500, 17))
    users[1] = 0
    ids_by_norm = np.argsort(-np.linalg.norm(products[:, 1:], axis=1)).tolist()
    pairs = [
        (user, p) for user in range(1500) for p in ids_by_norm[: 2 if user else 397]
    ]
    model = build_model(spark, 0.0, dict(enumerate(users)), dict(enumerate(products)))
    seen_df = frame(spark, pairs, PAIRS_SCHEMA)
    results = []
    for batch_rows, partitions in [(100, 7), (10_000, 1)]:
        with configured(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
        ):
            repartitioned = replace(
                model, subjects=model.subjects.repartition(partitions)
            )
            results.append(
                rows(
                    shortlist.approximate_top_k_unseen(
                        repartitioned, seen_df, recall=0.97
                    )
                )
            )
    assert results[0] == results[1]
    assert (
        shortlist.select_candidates(model, seen_df, recall=0.97).count() <= most_listed
    )

    (approx_user0, *approx), (exact_user0, *exact) = results[0], rows(
        ranking.top_k_unseen(model, seen_df)
    )
    (_, top_ids, scores), (_, _, exact_scores) = (
        map(np.array, zip(*recs)) for recs in (approx, exact)
    )
    assert approx_user0 == exact_user0 and len(exact_user0[1]) == 3
    assert 0.93 < np.mean(scores >= exact_scores[:, -1:]) < 1
    assert not np.isin(top_ids, ids_by_norm[:2]).any()
    np.testing.assert_allclose(
        scores, np.einsum("uk,upk->up", users[1:, 1:], products[top_ids, 1:])
    )


def test_approximate_top_k_is_exact_for_zero_user_vector(spark):
    model = build_model(spark, 0.0, {1: np.zeros(3)}, {8: np.ones(3), 7: np.ones(3)})
    recs_df = shortlist.approximate_top_k_unseen(
        model, frame(spark, [], PAIRS_SCHEMA), recall=0.9
    )
    assert rows(recs_df) == [(1, [7, 8], [0.0, 0.0])]


def test_similarity_is_scale_invariant_and_excludes_zero_vectors(spark, any_size):
    scales = {1: 0.3, 2: 1e-200, 3: 7e200, 4: 0.0, 5: -1 / 3}
    weights = {
        product: scale * np.array([0, 0.1, 0.7]) for product, scale in scales.items()
    }
    similar_df = similar_products(
        build_model(spark, 0.0, {}, weights).products, length=2
    )
    neighbours = {1: (2, 3), 2: (1, 3), 3: (1, 2), 5: (1, 2)}
    expected = [
        (product, rank, neighbour_id, np.sign(scales[product]))
        for product, neighbour_ids in neighbours.items()
        for rank, neighbour_id in enumerate(neighbour_ids, start=1)
    ]
    assert_rows(rows(similar_df), expected)


def test_approximate_top_k_has_high_recall_on_sample_data(spark):
    folder = get_sample_folder("sf0.1")
    exact = rows(
        serving.top_k_unseen(spark, folder), "user_id", "list_rank", "pred_score"
    )
    approx = rows(
        serving.approx_top_k_unseen(spark, folder), "user_id", "list_rank", "pred_score"
    )
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    min_exact_scores = {user: score for user, _, score in exact}
    assert (
        np.mean([score >= min_exact_scores[user] for user, _, score in approx]) >= 0.9
    )
