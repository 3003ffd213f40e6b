"""Recommendations from models trained on demand. See `plans.recommend` for the CSV job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislerank.plans.features import ShopDataset
from aislerank.plans.recommend import Recommender


def recommend_warm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user model's top five unseen products for each target with conversions."""
    return Recommender(ShopDataset.from_folder(spark, data_dir)).recommend_warm()


def recommend_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's top five products for each target row the user model cannot serve."""
    return (
        Recommender(ShopDataset.from_folder(spark, data_dir))
        .recommend_cold()
        .drop("note")
    )


def recommend_from_own_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per cold-start target, using their clicks rather than cohort."""
    return Recommender(
        ShopDataset.from_folder(spark, data_dir)
    ).recommend_from_own_clicks()
