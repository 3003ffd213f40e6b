"""Queries that group users and target users into cohorts by age and gender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislerank.functions.demographics import age_band, normalize_gender
from aislerank.operators import cohorts
from aislerank.operators.attribution import pair_outcomes
from aislerank.plans.features import ShopDataset
from aislerank.queries.common import union_with_label
from aislerank.sources.schemas import TARGET_USERS, USER_PROFILES


def _union_users_and_targets(shop: ShopDataset) -> DataFrame:
    tables = {
        USER_PROFILES: shop.users,
        TARGET_USERS: shop.targets.select(shop.users.columns),
    }
    return union_with_label("input_name", tables)


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the five-year age range of each user and target row to a broader age band."""
    profiles = _union_users_and_targets(ShopDataset.from_folder(spark, data_dir))
    return profiles.drop("gender").withColumn("age_band", age_band())


def fill_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user and target rows, mapping missing or unknown genders to a single label."""
    profiles = _union_users_and_targets(ShopDataset.from_folder(spark, data_dir))
    return profiles.drop("age_range").withColumn("gender_label", normalize_gender())


def clean_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user and target rows with the age band and gender label that define cohorts."""
    return cohorts.with_labels(
        _union_users_and_targets(ShopDataset.from_folder(spark, data_dir))
    )


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's code with its user and target row counts."""
    shop = ShopDataset.from_folder(spark, data_dir)
    return cohorts.label_usage(shop.users, shop.targets)


def assign_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a cohort key to each user and target row."""
    shop = ShopDataset.from_folder(spark, data_dir)
    return shop.encoder.assign(_union_users_and_targets(shop)).drop(
        "age_range", "gender"
    )


def cohort_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier-filtered events keyed by cohort, once per matching user profile row."""
    shop = ShopDataset.from_folder(spark, data_dir)
    weighted_events = cohorts.cohort_events(shop.events, shop.members)
    return cohorts.repeat_rows(weighted_events, "row_count").drop(
        "row_count", "total_measure"
    )


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members, targets and active members per cohort to show where data is sparse."""
    shop = ShopDataset.from_folder(spark, data_dir)
    users = shop.encoder.assign(shop.users)
    targets = shop.encoder.assign(shop.targets)
    return cohorts.cohort_summary(users, targets, pair_outcomes(shop.events))
