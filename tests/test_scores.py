import math
import statistics

import pytest

from aislerank.execution import configured
from aislerank.operators.events import union_logs, drop_outliers
from aislerank.operators.popularity import Popularity, product_activity
from aislerank.operators.prices import price_scores, relative_price
from aislerank.plans.features import ShopDataset
from aislerank.queries import products, ratings
from aislerank.settings import OutlierLimits
from tests.shops import march, write_parquet
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows,
    frame,
    rows,
    count_shuffled_rows,
)


def events(spark, clicks, purchases):
    """Build an events DataFrame from (user, product, measure) tuples."""
    logs = (
        [(i, *row, march(1)) for i, row in enumerate(log)]
        for log in (clicks, purchases)
    )
    return union_logs(*(frame(spark, log, "click_log") for log in logs))


def build_popularity(spark, clicks, purchases):
    return Popularity(product_activity(events(spark, clicks, purchases)))


def test_scores_match_hand_computed_values(spark, tidy):
    expected = [
        (10, 2.109362, 1.001026, 3.110388),
        (11, 1.026613, -0.657587, 0.369026),
        (12, 1.442695, -0.657587, 0.785108),
        (13, 1.442695, -1.415811, 0.026884),
    ]
    assert_rows(rows(products.product_scores(spark, tidy)), expected, tolerance=1e-6)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            ratings.purchase_ratings,
            [(1, 10, 6.360388), (2, 10, 7.110388), (3, 12, 2.535108)],
        ),
        (
            ratings.cohort_purchase_ratings,
            [("1_1", 10, 6.110388), ("2_2", 12, 2.785108)],
        ),
        (
            ratings.click_ratings,
            [
                ("1_1", 10, 13.485388),
                ("1_1", 11, 1.494026),
                ("2_2", 12, 2.035108),
                ("3_2", 13, 1.901884),
            ],
        ),
    ],
)
def test_ratings_match_hand_computed_values(spark, tidy, query, expected):
    ratings_df = query(spark, tidy).drop("total_measure", "product_share")
    assert_rows(rows(ratings_df), expected, tolerance=1e-6)


def test_outlier_limits_are_exclusive_and_keep_negative_measures(spark):
    log = [(1, 1, measure) for measure in (-3, 0, 4, 5, 7, None)]
    filtered_df = drop_outliers(
        events(spark, log, log), OutlierLimits(click=7, purchase=4)
    )
    assert rows(filtered_df, "log_kind", "measure") == [
        *(("click", measure) for measure in (-3, 0, 4, 5)),
        *(("purchase", measure) for measure in (-3, 0)),
    ]


def test_rates_are_normalized_by_distinct_non_null_product_count(spark):
    clicks = [(1, 1, 4), (None, 1, 2), (1, 2, 1), (1, None, 9)]
    purchases = [(1, 1, 5), (2, 1, 5), (None, 3, 1), (1, None, 1)]
    popularity = build_popularity(spark, clicks, purchases)
    assert rows(popularity.clicks()) == [(1, 6, 2, 3000.0), (2, 1, 2, 500.0)]
    assert rows(popularity.purchases()) == [(1, 2, 2, 10.0), (3, 0, 2, 0.0)]


def test_popularity_is_zero_when_clicks_sum_to_zero(spark):
    popularity = build_popularity(spark, [(1, 1, 2), (1, 1, -2)], [(1, 1, 1)])
    assert rows(popularity.blended()) == [(1, 0, 1, 0.0)]


def test_low_popularity_is_clamped_to_avoid_undefined_log(spark):
    popularity = build_popularity(
        spark, [(1, p, 1) for p in range(5)], [(1, p, 1) for p in range(1, 5)]
    )
    least_popular = rows(popularity.scaled(), "product_id", "z", "pop_rate")[:1]
    assert_rows(least_popular, [(0, -2.0, math.log(1e-6))])


@pytest.mark.parametrize("partitions", [1, 2, 3, 4, 5])
def test_equal_purchase_counts_give_equal_popularity_regardless_of_clicks(
    spark, partitions
):
    activity_df = spark.range(49 * partitions, numPartitions=partitions).selectExpr(
        "id AS product_id",
        "true AS clicked",
        "true AS bought",
        "3 * id + 1 AS click_total",
        "1L AS purchase_cnt",
    )
    assert set(rows(Popularity(activity_df).scaled(), "z", "pop_rate")) == {(0.0, 0.0)}


def test_extreme_prices_neither_overflow_nor_divide_by_zero(spark):
    records = [
        (1, "wide", 1001.0),
        (2, "wide", -999.0),
        (3, "free", 0.0),
        (4, "wide", math.nan),
    ]
    products_df = frame(spark, records, "products")
    relative_prices = rows(relative_price(products_df), "product_id", "relative_price")
    assert_rows(relative_prices, [(1, 0.001), (2, None), (3, None), (4, None)])
    assert_rows(
        rows(price_scores(products_df).frame),
        [(1, 0.001), (2, 0.0), (3, 0.0), (4, 0.0)],
    )


def test_cohort_scores_shuffle_logs_once_without_broadcast(spark, tmp_path):
    clicks = [(n, n % 7, n // 30, 1, march(1 + n % 30)) for n in range(6000)]
    tables = {
        "click_log": clicks,
        "purchase_log": clicks[:45],
        "user_profiles": [(user, "20-24", "F") for user in range(7)],
        "products": [(product, "tea", 2.0) for product in range(3)],
    }
    folder = write_parquet(tmp_path, tables)
    scores = []
    with configured(spark, NO_BROADCAST_CONF):
        shuffled_row_count = count_shuffled_rows(
            spark,
            lambda: scores.extend(rows(products.cohort_product_scores(spark, folder))),
        )
    assert len(clicks) < shuffled_row_count < 1.5 * len(clicks)
    assert_rows(scores, rows(products.product_scores(spark, folder)))


def test_cohort_scores_count_dirty_events_once_per_profile_row(spark, any_size):
    clicks = [
        (1, 10, 1),
        (2, 11, 2),
        (2, 12, 3),
        (1, 12, -6),
        (None, 13, 1),
        (9, 13, 1),
    ]
    purchases = [
        (1, 10, 1),
        (2, 11, 1),
        (2, 11, 1),
        (2, 12, 1),
        (1, None, 1),
        (1, 10, None),
    ]
    profiles = [
        (1, None, None),
        (2, "20-24", "F"),
        (2, "20-24", "F"),
        (None, "20-24", "M"),
    ]

    def compute_pop_rates(profiles):
        tables = {
            "click_log": [(seq, *row, None) for seq, row in enumerate(clicks)],
            "purchase_log": [
                (seq, *row, march(1)) for seq, row in enumerate(purchases)
            ],
            "user_profiles": profiles,
            "products": [(product, "tea", 2.0) for product in range(10, 14)],
        }
        dataset = ShopDataset(
            {name: frame(spark, records, name) for name, records in tables.items()}
        )
        return rows(dataset.cohort_scores().frame, "product_id", "pop_rate")

    weights = {10: 1, 11: 16, 12: 0}
    mean = statistics.mean(weights.values())
    stddev = statistics.pstdev(weights.values())
    expected = [
        (product, math.log(1 + (w - mean) / stddev)) for product, w in weights.items()
    ]
    assert_rows(compute_pop_rates(profiles), expected)
    assert compute_pop_rates([]) == []
