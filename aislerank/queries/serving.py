"""Recommendations served from the saved model tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislerank.execution import checkpoint, map_in_parallel, new_scratch_path
from aislerank.model import ranking, shortlist, similarity
from aislerank.model.factor_model import FactorModel
from aislerank.operators.attribution import converted_pairs
from aislerank.plans.features import ShopDataset
from aislerank.plans.serving import ModelServer
from aislerank.queries.common import union_with_label
from aislerank.settings import COHORT_TIERS, TIERS, USER_TIER
from aislerank.sources import csv_files
from aislerank.sources.models import (
    load_tier_model,
    load_tier_products,
    load_tier_ranking_model,
)
from aislerank.sources.tables import TableFolder

# Target recall of the approximate ranking, relative to the exact top-k.
SHORTLIST_RECALL = 0.98


def _rank_targets(tables: TableFolder, model: FactorModel, **options) -> DataFrame:
    shop = ShopDataset(tables)
    target_model = model.for_subjects(shop.targets)
    seen = converted_pairs(shop.events)
    return ranking.explode_recommendations(
        ranking.top_k_unseen(target_model, seen, **options)
    )


def top_k_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five unconverted products by dot product per target in the user model."""
    tables = TableFolder(spark, data_dir)
    return _rank_targets(tables, load_tier_ranking_model(tables, USER_TIER))


def top_k_with_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank like `top_k_unseen` but include bias terms, which favours highly rated products."""
    tables = TableFolder(spark, data_dir)
    return _rank_targets(tables, load_tier_model(tables, USER_TIER), with_biases=True)


def approx_top_k_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `top_k_unseen` by scoring only a high-recall shortlist of candidates."""
    tables = TableFolder(spark, data_dir)
    shop = ShopDataset(tables)
    target_model = load_tier_ranking_model(tables, USER_TIER).for_subjects(shop.targets)
    recommendations = shortlist.approximate_top_k_unseen(
        target_model, converted_pairs(shop.events), SHORTLIST_RECALL
    )
    return ranking.explode_recommendations(recommendations)


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's five nearest neighbours per saved model, for anonymous visitors."""
    products_by_tier = {
        tier: load_tier_products(TableFolder(spark, data_dir), tier) for tier in TIERS
    }
    return union_with_label(
        "tier", map_in_parallel(spark, similarity.similar_products, products_by_tier)
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's most similar converted product for each row of `top_k_unseen`."""
    tables = TableFolder(spark, data_dir)
    shop = ShopDataset(tables)
    model = load_tier_ranking_model(tables, USER_TIER)
    seen = checkpoint(converted_pairs(shop.events))
    ranked = ranking.explode_recommendations(
        ranking.top_k_unseen(model.for_subjects(shop.targets), seen)
    )
    return similarity.explain_lists(ranked, seen, model.products)


def collect_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendations for every cohort in the two saved cohort models."""
    tables = TableFolder(spark, data_dir)
    models = {tier: load_tier_ranking_model(tables, tier) for tier in COHORT_TIERS}
    recommendations = ModelServer(ShopDataset(tables), models).cohort_lists
    return union_with_label(
        "tier", {tier: table.frame for tier, table in recommendations.items()}
    )


def fan_out_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort recommendations for each target row missing from the saved user model."""
    server = ModelServer.from_tables(TableFolder(spark, data_dir))
    return server.fan_out(server.shop.targets)


def merge_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine user and cohort recommendations into a lookup table for serving targets."""
    server = ModelServer.from_tables(TableFolder(spark, data_dir))
    return server.serving_table(server.shop.targets)


def attach_to_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a tier and a possibly empty recommendation list to each unmodified target row."""
    server = ModelServer.from_tables(TableFolder(spark, data_dir))
    return server.serve(server.shop.targets)


def write_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the output of `attach_to_targets` to CSV and read it back."""
    path = new_scratch_path(spark, "result")
    csv_files.write_recommendations(attach_to_targets(spark, data_dir), path)
    return csv_files.read_recommendations(spark, path)
