"""Relative price scores and price statistics per category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from aislerank.execution import MeasuredFrame, materialize
from aislerank.functions.scoring import low_price_score, finite_or_null
from aislerank.operators.ordering import (
    QUARTILES,
    interpolated_quantile,
    observed_quantile,
    with_running_total,
)


def filter_categorized(products: DataFrame) -> DataFrame:
    """Keep catalogue rows that have a category, replacing non-finite prices with null."""
    return products.where("category != ''").select(
        "product_id", "category", finite_or_null(col("price")).alias("price")
    )


def relative_price(products: DataFrame) -> DataFrame:
    """Return each categorized row with its category's `mean_price` and its `relative_price`."""
    categorized = filter_categorized(products)
    mean_prices = materialize(
        categorized.groupBy("category").agg(expr("avg(price) AS mean_price"))
    )
    score = low_price_score(col("price"), col("mean_price"))
    return categorized.join(mean_prices.lookup, "category").select(
        *categorized.columns, "mean_price", score.alias("relative_price")
    )


def price_scores(products: DataFrame) -> MeasuredFrame:
    """Average `relative_price` per product, treating nulls as 0."""
    return materialize(
        relative_price(products)
        .where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(expr("avg(coalesce(relative_price, 0)) AS relative_price"))
    )


def category_price_stats(products: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of price per category."""
    categorized = filter_categorized(products)
    summary = categorized.groupBy("category").agg(
        expr("count(price) AS price_count"),
        expr("avg(price) AS mean_price"),
        expr("stddev_samp(price) AS std_price"),
        expr("min(price) AS min_price"),
        expr("max(price) AS max_price"),
    )
    quartiles = (
        _ranked_prices(categorized, weight="1")
        .groupBy("category")
        .agg(
            *(
                interpolated_quantile("price", q).alias(name)
                for name, q in QUARTILES.items()
            )
        )
    )
    return summary.join(quartiles, "category", "left").select(
        "category",
        "price_count",
        "mean_price",
        "std_price",
        "min_price",
        *QUARTILES,
        "max_price",
    )


def paid_price_quartiles(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Compute list price quartiles per category, weighting products by their purchase row count.

    Purchases are pre-aggregated per product. That leaves so little data that exact quartiles are
    cheaper than an approximate quantile sketch over the raw purchase rows.
    """
    purchase_counts = (
        purchases.where("product_id IS NOT NULL").groupBy("product_id").count()
    )
    sold_products = filter_categorized(products).join(
        materialize(purchase_counts).lookup, "product_id"
    )
    return (
        _ranked_prices(sold_products, weight="count")
        .groupBy("category")
        .agg(
            expr("sum(weight) AS price_count"),
            *(
                observed_quantile("price", q).alias(name)
                for name, q in QUARTILES.items()
            ),
        )
    )


def _ranked_prices(df: DataFrame, weight: str) -> DataFrame:
    histogram = (
        df.where("price IS NOT NULL")
        .groupBy("category", "price")
        .agg(expr(f"sum({weight}) AS weight"))
    )
    return with_running_total(histogram, ["price"], "weight", within=["category"])
