"""Queries for prices, popularity, combined product scores and baseline recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislerank.operators import baseline, baskets, prices
from aislerank.operators.attribution import converted_pairs
from aislerank.operators.popularity import Popularity, product_activity
from aislerank.plans.features import ShopDataset


def category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of list prices per category."""
    return prices.category_price_stats(
        ShopDataset.from_folder(spark, data_dir).products
    )


def approx_paid_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase-weighted price quartiles per category, to compare with list prices."""
    shop = ShopDataset.from_folder(spark, data_dir)
    return prices.paid_price_quartiles(shop.purchases, shop.products)


def relative_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each catalogue row by price relative to its category mean; cheaper scores higher."""
    return prices.relative_price(ShopDataset.from_folder(spark, data_dir).products)


def purchase_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase count and purchase rate of each purchased product."""
    return Popularity(
        product_activity(ShopDataset.from_folder(spark, data_dir).purchases)
    ).purchases()


def click_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click count and click rate of each clicked product."""
    return Popularity(
        product_activity(ShopDataset.from_folder(spark, data_dir).clicks)
    ).clicks()


def blend_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each clicked product's click and purchase rates into a raw popularity score."""
    return Popularity(
        product_activity(ShopDataset.from_folder(spark, data_dir).events)
    ).blended()


def scale_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each clicked product's popularity so that it can be added to its price score."""
    scaled = Popularity(
        product_activity(ShopDataset.from_folder(spark, data_dir).events)
    ).scaled()
    return scaled.select("product_id", "z", "pop_rate")


def product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price score plus popularity for each clicked catalogue product.

    All of a product's ratings are based on this score.
    """
    return ShopDataset.from_folder(spark, data_dir).user_features.scores().frame


def cohort_product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product scores for the cohort tiers, which include only users with a profile."""
    return ShopDataset.from_folder(spark, data_dir).cohort_scores().frame


def best_scored_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring products each target user has not converted on. Needs no model."""
    shop = ShopDataset.from_folder(spark, data_dir)
    scores = shop.user_features.scores().frame
    return baseline.top_scored_unseen(
        shop.targets, scores, converted_pairs(shop.events)
    )


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five co-purchased products by shared buyers, for cross-selling."""
    return baskets.bought_together(ShopDataset.from_folder(spark, data_dir).purchases)
