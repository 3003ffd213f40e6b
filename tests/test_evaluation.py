import numpy as np
from aislerank.model.fitting import fit_factors
from tests.brute_force import build_model
from tests.support import frame, rows

SCHEMA = "user_id bigint, product_id bigint, rating double"
USER_FACTORS = {1: np.array([0.5, 1, 0]), 2: np.array([-0.5, 0.5, 2])}
PRODUCT_FACTORS = {
    10: np.array([1.0, 2, 1]),
    11: np.array([-1, 1, 0.5]),
    12: np.array([0.0, 1, -1]),
    13: np.array([2, 0.5, 0]),
}


def test_predict_uses_zero_bias_and_factors_for_unknown_ids(spark):
    pairs = frame(
        spark, [(1, 99), (99, 13), (99, 99)], "user_id bigint, product_id bigint"
    )
    assert rows(
        build_model(spark, 3.0, USER_FACTORS, PRODUCT_FACTORS).predict(pairs)
    ) == [
        (1, 99, True, False, 3.5),
        (99, 13, False, True, 5.0),
        (99, 99, False, False, 3.0),
    ]
