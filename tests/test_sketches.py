import numpy as np
import pytest

from aislerank.queries import products, products_sql
from tests.support import rows, run_sql, get_sample_folder


@pytest.fixture(params=["larger", "messy", "empty"])
def folder(request):
    if request.param == "larger":
        return get_sample_folder("sf0.1")
    return request.getfixturevalue(request.param)


def test_paid_price_quartiles_count_each_purchase_once(spark, folder):
    paid_prices_sql = f"""
        SELECT category, list(price)
        FROM purchase_log JOIN ({products_sql.CATEGORIZED_PRODUCTS}) USING (product_id)
        WHERE measure < 10 AND price IS NOT NULL GROUP BY category
    """
    assert rows(products.approx_paid_price_quartiles(spark, folder)) == [
        (
            category,
            len(prices),
            *np.quantile(prices, [0.25, 0.5, 0.75], method="inverted_cdf"),
        )
        for category, prices in rows(run_sql(folder, paid_prices_sql))
    ]
