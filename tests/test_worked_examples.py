"""Tests for reports and routing on a small shop dataset, with hand-calculated expected rows.

The cohorts are 0_0 (age and gender unknown), 1_1 (women in their twenties) and 2_2 (men in their
thirties). User 1 converts on products 10 and 11, user 2 on product 10, and user 3 never converts.
"""

import math

import pytest

from aislerank.model.biases import fit_biases
from aislerank.model.training_set import TrainingSet
from aislerank.queries import cohorts, conversions
from aislerank.queries.common import model_to_rows
from tests import shops
from tests.shops import march
from tests.support import assert_rows, frame, rows

SHOP_TABLES = {
    "user_profiles": [
        (1, "20-24", "F"),
        (1, "20-24", "F"),
        (2, "25-29", "F"),
        (3, "30-34", "M"),
        (None, "25~29", None),
    ],
    "target_users": [
        (1, "20-24", "F", None),
        (1, "30-34", "M", None),
        (2, "25-29", "F", None),
        (4, "25-29", "F", None),
        (4, "25-29", "F", None),
        (5, "35-39", "M", None),
        (6, "unknown", "X", None),
        (None, "20-24", "F", None),
    ],
    "products": [
        (10, "A", 5.0),
        (11, "A", 5.0),
        (12, "A", math.nan),
        (13, "", 1.0),
        (13, None, 0.0),
        (None, "A", 5.0),
    ],
    "click_log": [
        (1, 1, 10, 2, march(1)),
        (2, 1, 10, 7, march(1)),
        (3, 1, 10, 1, march(3)),
        (4, 1, 11, 1, march(4)),
        (5, 2, 10, 2, march(2)),
        (6, 3, 12, 1, march(5)),
        (7, 3, 10, 100, march(1)),
        (8, None, 10, 1, march(1)),
        (9, 9, 99, None, None),
    ],
    "purchase_log": [
        (1, 1, 10, 1, march(3)),
        (2, 1, 11, 2, march(4)),
        (3, 2, 10, 1, march(4)),
        (4, 2, 10, 1, march(4)),
        (5, 3, 12, 0, march(4)),
        (6, 1, 14, 1, march(9)),
        (7, 2, None, 10, march(9)),
    ],
    "user_factors": [(1, 0.0, [1.0]), (3, 0.0, [-1.0]), (8, 0.0, [1.0])],
    "cohort_factors": [
        ("cohort_purchase", "20-29", "F", 0.0, [1.0]),
        ("cohort_click", "20-29", "F", 0.0, [1.0]),
        ("cohort_click", "30-39", "M", 0.0, [-1.0]),
    ],
    "product_factors": [
        *((n, "user", 9.0 * (n == 10), [float(min(n, 15))]) for n in range(10, 17)),
        *((n, "cohort_purchase", 0.0, [float(n)]) for n in (10, 11, 12)),
        *((n, "cohort_click", 0.0, [float(n)]) for n in (10, 11, 12)),
    ],
}

EXPECTED_CHECK_COUNTS = {
    ("user_profiles", 5): {"missing_id": 1, "repeated_id": 2, "bad_age": 1},
    ("target_users", 8): {"missing_id": 1, "repeated_id": 4, "bad_age": 0},
    ("products", 6): {
        "missing_id": 1,
        "repeated_id": 2,
        "missing_category": 2,
        "bad_price": 2,
    },
    ("click_log", 9): {
        "missing_id": 1,
        "missing_date": 1,
        "bad_measure": 2,
        "unknown_user": 1,
        "unknown_product": 1,
    },
    ("purchase_log", 7): {
        "missing_id": 1,
        "missing_date": 0,
        "bad_measure": 2,
        "unknown_user": 0,
        "unknown_product": 1,
    },
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return shops.write_parquet(tmp_path_factory.mktemp("worked"), SHOP_TABLES)


def test_fit_biases_after_two_iterations(spark):
    """The global mean is 2, and a regularization penalty of 1 halves each mean residual.

    The first iteration yields product biases of 1/2 and -1, then user biases of 3/8 and -3/4.
    """
    ratings = [(1, 10, 5.0), (1, 11, 0.0), (2, 10, 1.0)]
    ratings_df = frame(
        spark, ratings, "user_id bigint, product_id bigint, rating double"
    )
    model, _ = fit_biases(TrainingSet(ratings_df), penalty=1.0)
    expected = [
        ("product", 10, 2, 2.0, 19 / 32),
        ("product", 11, 1, 2.0, -19 / 16),
        ("user", 1, 2, 2.0, 51 / 128),
        ("user", 2, 1, 2.0, -51 / 64),
    ]
    assert_rows(rows(model_to_rows(model).drop("features")), expected)
