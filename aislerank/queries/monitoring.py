"""Queries for the saved user model's predictions and their accuracy on this month's data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislerank.execution import checkpoint, map_in_parallel, new_scratch_path
from aislerank.model import evaluation, ranking
from aislerank.operators.audit import audit_recommendations
from aislerank.operators.events import distinct_pairs
from aislerank.operators.splits import hold_out_subjects
from aislerank.plans.features import ShopDataset
from aislerank.plans.recommend import route_targets
from aislerank.plans.serving import ModelServer
from aislerank.queries.common import union_with_label
from aislerank.queries.ratings import purchase_ratings
from aislerank.queries.serving import top_k_unseen
from aislerank.settings import USER_TIER
from aislerank.sources.models import (
    load_tier_model,
    load_tier_products,
    load_tier_ranking_model,
)
from aislerank.sources.stored import SnapshotTable
from aislerank.sources.tables import TableFolder


def predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each clicked user-product pair."""
    tables = TableFolder(spark, data_dir)
    predictions = load_tier_model(tables, USER_TIER).predict(
        distinct_pairs(ShopDataset(tables).clicks)
    )
    return predictions.withColumnRenamed("known_subject", "known_user")


def predict_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's predictions across all products.

    Use `ranking.predict_all` for the individual predictions.
    """
    return ranking.summarize_predictions(
        load_tier_model(TableFolder(spark, data_dir), USER_TIER)
    )


def train_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-rating errors for the training users to a table and compute RMSE from it."""
    model = load_tier_model(TableFolder(spark, data_dir), USER_TIER)
    split = hold_out_subjects(purchase_ratings(spark, data_dir))
    errors_table = SnapshotTable(spark, new_scratch_path(spark, "cell-errors"))
    errors_table.write(evaluation.cell_errors(model, split.train))
    return evaluation.rmse(errors_table.read())


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE for holdout users, on observed ratings only and with unrated products as 0."""
    model = load_tier_model(TableFolder(spark, data_dir), USER_TIER)
    ratings = purchase_ratings(spark, data_dir)
    errors = evaluation.holdout_errors(
        model, hold_out_subjects(ratings).holdout, ratings
    )
    return errors.selectExpr(
        "stack(2, false, rated_cells, rated_rmse, true, all_cells, all_rmse) "
        "AS (include_unrated, cell_count, rmse)"
    )


def saved_model_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rates against subsequent purchases, ranking with and without biases."""
    tables = TableFolder(spark, data_dir)
    purchased_pairs = checkpoint(distinct_pairs(ShopDataset(tables).purchases))
    buyer_model = load_tier_ranking_model(tables, USER_TIER).for_subjects(
        purchased_pairs
    )

    def compute_hit_rates(with_biases: bool) -> DataFrame:
        recommendations = checkpoint(
            ranking.top_k_unseen(buyer_model, with_biases=with_biases)
        )
        return evaluation.hit_rates(
            evaluation.list_hits(recommendations, purchased_pairs)
        )

    return union_with_label(
        "ranking",
        map_in_parallel(spark, compute_hit_rates, {"dot": False, "biased": True}),
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product exposure to show how concentrated the target users' recommendations are."""
    products = load_tier_products(TableFolder(spark, data_dir), USER_TIER)
    return evaluation.exposure(top_k_unseen(spark, data_dir), products)


def audit_served_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stale recommendations and targets that retraining would reroute, per model tier."""
    server = ModelServer.from_tables(TableFolder(spark, data_dir))
    shop = server.shop
    routed_targets = route_targets(
        shop, shop.targets.select("user_id", "age_range", "gender")
    )
    recommendations = server.serve(
        checkpoint(routed_targets.withColumnRenamed("tier", "fresh_tier"))
    )
    return audit_recommendations(recommendations, shop.products, shop.purchases)
