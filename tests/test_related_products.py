import random
from collections import Counter
from itertools import permutations

import pytest

from aislerank.model.similarity import explain_lists
from aislerank.operators.baskets import bought_together
from tests.support import assert_rows, frame, rows, measure_shuffle_bytes

PAIRS_SCHEMA = "user_id bigint, product_id bigint"


def brute_force_related_products(purchases: list[tuple], k: int) -> list[tuple]:
    pairs = {pair for pair in purchases if None not in pair}
    users = {user for user, _ in pairs}
    buyer_counts = Counter(product for _, product in pairs)
    baskets = ([product for buyer, product in pairs if buyer == user] for user in users)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    related = []
    for product, buyer_count in buyer_counts.items():
        ranked = sorted(
            (-n, other) for (first, other), n in pair_counts.items() if first == product
        )
        for rank, (neg_count, other) in enumerate(ranked[:k], start=1):
            lift = -neg_count * len(users) / (buyer_count * buyer_counts[other])
            related.append(
                (
                    product,
                    rank,
                    other,
                    -neg_count,
                    buyer_count,
                    buyer_counts[other],
                    lift,
                )
            )
    return related


@pytest.mark.parametrize("shelf_size", [7, 1024])
def test_bought_together_matches_brute_force(spark, any_size, shelf_size):
    rng = random.Random(0)
    purchases = [
        (rng.randrange(80), int(rng.paretovariate(0.5)) % 30) for _ in range(400)
    ]
    purchases += [(0, product) for product in range(30)] + [
        (99, 2**40),
        (None, 1),
        (1, None),
    ]
    related_df = bought_together(frame(spark, purchases, PAIRS_SCHEMA), 3, shelf_size)
    assert_rows(rows(related_df), brute_force_related_products(purchases, 3))


def test_large_basket_does_not_cause_quadratic_shuffle(spark):
    purchases_df = spark.range(3000).selectExpr("0L AS user_id", "id AS product_id")
    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: actual.extend(rows(bought_together(purchases_df, 1)))
    )
    assert actual == [(n, 1, int(n == 0), 1, 1, 1, 1.0) for n in range(3000)]
    assert shuffle_bytes < 3000 * 3000


def test_explanation_is_most_similar_seen_product_with_nonzero_vector(spark, any_size):
    vectors = {
        1: [1.0, 0.0],
        2: [3.0, 4.0],
        3: [6.0, 8.0],
        4: [-1.0, 0.0],
        5: [0.0, 0.0],
    }
    recs = [(7, 1, 1), (7, 2, 5), (8, 1, 1), (9, 1, 1), (10, 1, 1)]
    seen = [(7, 3), (7, 2), (7, 2), (7, 4), (8, 4), (9, 5), (9, 404)]
    explained_df = explain_lists(
        frame(spark, recs, "user_id bigint, list_rank int, product_id bigint"),
        frame(spark, seen, PAIRS_SCHEMA),
        frame(spark, vectors.items(), "product_id bigint, features array<double>"),
    )
    reasons = [
        (3, 2, 0.6),
        (3, None, None),
        (1, 4, -1.0),
        (0, None, None),
        (0, None, None),
    ]
    assert_rows(
        rows(explained_df), [(*row, *reason) for row, reason in zip(recs, reasons)]
    )
