"""Column expressions for product scores, with guards against undefined results."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, lit, ln, log1p, try_divide, when

# Lower bound on the logarithm's argument; ln(1 + z) is undefined for z <= -1.
POPULARITY_FLOOR = 1e-6


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def softplus(value: Column) -> Column:
    """Compute ln(1 + exp(value)) without overflow."""
    return when(value > 0, value).otherwise(0.0) + log1p(exp(-F.abs(value)))


def low_price_score(price: Column, mean_price: Column) -> Column:
    """Return a score that is 1 / ln 2 at the mean price and increases as the price falls."""
    markup = try_divide(price - mean_price, mean_price)
    return finite_or_null(try_divide(lit(1.0), softplus(markup)))


def log_scale(z_score: Column) -> Column:
    """Compute ln(1 + z), so that a few best sellers do not dominate every other signal."""
    return ln(greatest(z_score + 1, lit(POPULARITY_FLOOR)))
