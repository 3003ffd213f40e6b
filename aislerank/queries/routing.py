"""Queries showing how targets are routed to recommendation tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislerank.execution import run_in_parallel
from aislerank.operators import routing
from aislerank.plans import recommend
from aislerank.plans.features import ShopDataset


def warm_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return targets who converted on a catalogue product and so qualify for the user tier."""
    shop = ShopDataset.from_folder(spark, data_dir)
    return routing.warm_targets(shop.targets, shop.warm_users)


def cold_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cold-start target rows, which fall back to cohort recommendations."""
    return ShopDataset.from_folder(spark, data_dir).cold_targets()


def cohorts_without_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohorts that the cohort purchase model cannot serve."""
    shop = ShopDataset.from_folder(spark, data_dir)
    ratings = shop.cohort_features.purchase_ratings()
    return routing.cohorts_without_ratings(shop.encoder.assign(shop.users), ratings)


def converting_target_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cold-start target rows served by the cohort purchase model, per cohort."""
    shop = ShopDataset.from_folder(spark, data_dir)
    cold_start_targets, ratings = run_in_parallel(
        spark, shop.cold_targets, lambda: shop.cohort_features.purchase_ratings()
    )
    return routing.rated_target_cohorts(
        shop.encoder.assign(cold_start_targets), ratings
    )


def route_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the job, returning each target row's tier and expected recommendation count."""
    shop = ShopDataset.from_folder(spark, data_dir)
    return recommend.route_targets(shop, shop.targets).drop("note")
