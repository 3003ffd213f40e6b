"""Queries for click-to-purchase attribution and the persisted features derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislerank.execution import new_scratch_path
from aislerank.operators import attribution
from aislerank.plans.features import ShopDataset, product_report


def attribute_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each user's first daily click on a product to their next purchase of it."""
    return attribution.attribute_clicks(ShopDataset.from_folder(spark, data_dir).events)


def collapse_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per attributed purchase, with the sum of its clicks."""
    return attribution.aggregate_conversions(attribute_clicks(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clickers, buyers, converters and unattributed buyers per product."""
    return attribution.conversion_funnel(
        ShopDataset.from_folder(spark, data_dir).events
    )


def conversion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attributed clicks by days to purchase, to show the impact of an attribution window."""
    return attribution.conversion_lag(attribute_clicks(spark, data_dir))


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write user conversions and product scores, and return a per-product summary of both."""
    features = ShopDataset.from_folder(spark, data_dir).user_features
    return product_report(features.store(new_scratch_path(spark, "features")))


def prepare_cohort_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cohort conversions and product scores, and return each conversion with its score."""
    features = ShopDataset.from_folder(spark, data_dir).cohort_features
    conversions, scores = features.store(new_scratch_path(spark, "cohort-features"))
    scored_conversions = conversions.join(scores, "product_id", "left")
    return scored_conversions.select(*conversions.columns, "product_score")
