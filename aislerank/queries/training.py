"""Queries that train and evaluate models on the current month's ratings."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from aislerank.execution import map_in_parallel, new_scratch_path
from aislerank.model import biases, fitting
from aislerank.model.evaluation import history_table
from aislerank.model.training_set import TrainingSet
from aislerank.operators import splits
from aislerank.operators.ordering import dense_index
from aislerank.plans import experiments
from aislerank.plans.features import ShopDataset
from aislerank.plans.recommend import Recommender
from aislerank.queries.common import model_to_rows, union_with_label
from aislerank.queries.ratings import cohort_purchase_ratings, purchase_ratings
from aislerank.settings import COHORT_MODEL, USER_MODEL, USER_TIER
from aislerank.sources.models import (
    save_model,
    load_tier_model,
    load_tier_products,
    write_model_tables,
)
from aislerank.sources.tables import TableFolder

# Hyperparameter grid searched by `tune_model`.
TUNING_GRID = [
    replace(USER_MODEL, factor_count=factor_count, penalty=penalty)
    for factor_count in (30, 150)
    for penalty in (0.002, 0.2)
]
# First day of the final week of history, which the backtest holds out for evaluation.
BACKTEST_CUTOFF = date(2023, 3, 25)
# A saved model is already close to convergence, so a refresh runs a fixed three epochs.
REFRESH_SETTINGS = replace(USER_MODEL, max_passes=3, tolerance=None)


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based dense indexes to rated users and products, for matrix-based tools."""
    pairs = purchase_ratings(spark, data_dir).selectExpr(
        "user_id AS user", "product_id AS product"
    )
    ids = pairs.unpivot([], None, "side", "entity_id")
    return dense_index(ids, "entity_id", within=["side"])


def split_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split users with ratings 80/20 into train and holdout using a deterministic shuffle."""
    return splits.split_subjects(purchase_ratings(spark, data_dir))


def mask_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rating with its user's split, train or holdout."""
    ratings = purchase_ratings(spark, data_dir).select(
        "user_id", "product_id", "rating"
    )
    return splits.hold_out_subjects(ratings).ratings


def fit_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline to the user ratings: the global mean plus user and product biases."""
    training_set = TrainingSet(purchase_ratings(spark, data_dir))
    model, _ = biases.fit_biases(training_set)
    return model_to_rows(model).drop("features")


def fit_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the user model on all ratings, with a bias and 150 factors per user and product."""
    training_set = TrainingSet(purchase_ratings(spark, data_dir))
    return model_to_rows(fitting.fit_factors(training_set, USER_MODEL).model)


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the user model with 20% of users held out, and return error metrics."""
    ratings = purchase_ratings(spark, data_dir)
    return experiments.train_model(
        ratings, "user_id", USER_MODEL, new_scratch_path(spark, "model")
    )


def train_cohort_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each cohort model with 20% of cohorts held out, and return error metrics."""

    def train(ratings: DataFrame) -> DataFrame:
        path = new_scratch_path(spark, "cohort-model")
        return experiments.train_model(ratings, "cohort", COHORT_MODEL, path)

    ratings_by_tier = ShopDataset.from_folder(spark, data_dir).cohort_ratings()
    return union_with_label("tier", map_in_parallel(spark, train, ratings_by_tier))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort purchase model's training and holdout error for each of 100 epochs."""
    ratings = cohort_purchase_ratings(spark, data_dir)
    return experiments.learning_curve(ratings, "cohort", COHORT_MODEL)


def tune_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user model's holdout error for each `TUNING_GRID` entry, flagging the best."""
    return experiments.tune_model(
        purchase_ratings(spark, data_dir), "user_id", TUNING_GRID
    )


def backtest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user recommendations as of one week before month end, along with their hits."""
    return experiments.backtest(
        ShopDataset.from_folder(spark, data_dir), BACKTEST_CUTOFF
    )


def backtest_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tier against a baseline of top-scoring products over the final week."""
    return experiments.backtest_tiers(
        ShopDataset.from_folder(spark, data_dir), BACKTEST_CUTOFF
    )


def publish_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all tiers, write next month's model tables, and summarise the written data by tier."""
    models = Recommender(ShopDataset.from_folder(spark, data_dir)).train_for_serving()
    tables = write_model_tables(models, new_scratch_path(spark, "model-tables"))
    entities = {
        "user": tables["user_factors"].selectExpr(f"'{USER_TIER}' AS tier"),
        "cohort": tables["cohort_factors"].select("tier"),
        "product": tables["product_factors"].select("tier"),
    }
    return (
        tables["model_tiers"]
        .join(
            union_with_label("side", entities).groupBy("tier", "side").count(),
            "tier",
            "left",
        )
        .groupBy("tier", "global_mean", "factor_count")
        .agg(
            expr("sum(if(side != 'product', count, 0)) AS subjects"),
            expr("sum(if(side = 'product', count, 0)) AS products"),
        )
    )


def fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in new users with ratings, save the extended model, and return their weights."""
    model = load_tier_model(TableFolder(spark, data_dir), USER_TIER)
    new_user_factors = fitting.fold_in(model, purchase_ratings(spark, data_dir))
    save_model(model.with_subjects(new_user_factors), new_scratch_path(spark, "model"))
    return new_user_factors


def refresh_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from saved product factors, save the new model, and return per-epoch metrics."""
    training_set = TrainingSet(purchase_ratings(spark, data_dir))
    saved_products = load_tier_products(TableFolder(spark, data_dir), USER_TIER)
    fit_result = fitting.fit_with_warm_start(
        training_set, saved_products, REFRESH_SETTINGS
    )
    save_model(fit_result.model, new_scratch_path(spark, "model"))
    return history_table(spark, fit_result.history).withColumnRenamed("epoch", "sweep")
