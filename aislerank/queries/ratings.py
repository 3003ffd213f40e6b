"""Queries for the three rating tables, their inputs and their dense representations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislerank.execution import map_in_parallel
from aislerank.operators import attribution, matrix, ratings
from aislerank.plans.features import ShopDataset
from aislerank.queries.common import union_with_label


def _load_interactions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    events = ShopDataset.from_folder(spark, data_dir).events
    return {
        "conversion": ratings.conversion_interactions(
            attribution.converted_purchases(events)
        ),
        "click": ratings.click_interactions(events),
    }


def product_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's share of conversions and of click rows, used to weight its ratings."""
    shares = map_in_parallel(
        spark, ratings.product_share, _load_interactions(spark, data_dir)
    )
    return union_with_label("basis", shares)


def interaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total converted units and total clicks per user-product pair."""
    interactions = _load_interactions(spark, data_dir)
    totals = {
        basis: ratings.interaction_totals(df) for basis, df in interactions.items()
    }
    valid_totals = union_with_label("basis", totals).where(
        "user_id IS NOT NULL AND product_id IS NOT NULL"
    )
    return valid_totals.drop("row_count")


def purchase_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user model's training ratings, one per converted user-product pair."""
    return ShopDataset.from_folder(spark, data_dir).user_features.purchase_ratings()


def cohort_purchase_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort purchase model's training ratings, one per converted cohort-product pair."""
    return ShopDataset.from_folder(spark, data_dir).cohort_features.purchase_ratings()


def click_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort click model's training ratings, one per clicked cohort-product pair."""
    return ShopDataset.from_folder(spark, data_dir).cohort_features.click_ratings()


def pivot_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot cohort click ratings into one dense array per cohort, in ascending product order."""
    return matrix.pivot_ratings(click_ratings(spark, data_dir), "cohort").rows


def pivot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from array index to product for `pivot_ratings`."""
    return matrix.pivot_ratings(click_ratings(spark, data_dir), "cohort").columns


def unpivot_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort purchase matrix in long format, filling missing ratings with 0."""
    return matrix.all_cells(cohort_purchase_ratings(spark, data_dir), "cohort")


def unseen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unseen candidate products for each cohort in each cohort tier."""
    ratings_by_tier = ShopDataset.from_folder(spark, data_dir).cohort_ratings()
    candidates = map_in_parallel(
        spark, lambda df: matrix.unseen_candidates(df, "cohort"), ratings_by_tier
    )
    return union_with_label("tier", candidates)
