"""Queries that load stored tables from the March export and apply April's incremental updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislerank.execution import new_scratch_path
from aislerank.operators.events import drop_outliers
from aislerank.operators.log_lines import delivered_events, parse_lines
from aislerank.plans.features import ShopDataset
from aislerank.plans.updates import ConversionStore, RecommendationStore, ProfileStore
from aislerank.settings import USER_TIER
from aislerank.sources.models import load_tier_ranking_model
from aislerank.sources.tables import TableFolder


def _read_new_events(tables: TableFolder) -> DataFrame:
    return drop_outliers(delivered_events(parse_lines(tables["log_lines"])))


def upsert_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the targets' newer profiles and return all users with their merge status."""
    shop = ShopDataset.from_folder(spark, data_dir)
    store = ProfileStore(spark, new_scratch_path(spark, "profiles"))
    store.merge(shop.users)
    store.merge(shop.targets)
    return store.table.read_with_status()


def merge_new_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge events from the new log files and return all conversions with their merge status."""
    tables = TableFolder(spark, data_dir)
    store = ConversionStore(spark, new_scratch_path(spark, "conversions"))
    store.merge(ShopDataset(tables).events)
    store.merge(_read_new_events(tables))
    return store.table.read_with_status()


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh user recommendations to exclude products converted on in the new log files."""
    tables = TableFolder(spark, data_dir)
    shop = ShopDataset(tables)
    store = RecommendationStore(
        load_tier_ranking_model(tables, USER_TIER), new_scratch_path(spark, "lists")
    )
    store.rank(shop.targets, shop.events)
    store.refresh(_read_new_events(tables))
    return store.table.read_with_status().selectExpr(
        "user_id", "recommendation", "merge_status = 'updated' AS is_changed"
    )
