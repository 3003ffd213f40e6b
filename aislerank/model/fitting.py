"""Fit the biased matrix factorisation from scratch or warm-start it from a saved model.

The objective follows Koren, Bell and Volinsky, "Matrix Factorization Techniques for Recommender
Systems" (2009): the sum, over observed ratings, of the squared error plus an L2 penalty on both
biases and both factor vectors.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from aislerank.execution import checkpoint, measure
from aislerank.model import tiled
from aislerank.model.blocked import RatingBlocks, HalfStep, FactorState, fit_in_blocks
from aislerank.model.factor_model import FactorModel, FitResult
from aislerank.model.training_set import TrainingSet
from aislerank.settings import USER_MODEL, ModelSettings


def fit_factors(
    training: TrainingSet, settings: ModelSettings = USER_MODEL
) -> FitResult:
    """Minimise the objective. Return an empty model and history if there are no ratings."""
    return fit_in_blocks(training, settings) if training.rows else _empty_fit(training)


def fit_with_warm_start(
    training: TrainingSet, products: DataFrame, settings: ModelSettings
) -> FitResult:
    """Fit from saved product factors, keeping their dimension. New products start at zero."""
    if not training.rows:
        return _empty_fit(training)
    settings = replace(
        settings, factor_count=_factor_count(products) or settings.factor_count
    )
    initial_factors = (
        training.ratings.select("product_id")
        .distinct()
        .join(products, "product_id", "left")
        .selectExpr(
            "product_id",
            "coalesce(bias, 0) AS bias",
            f"coalesce(features, array_repeat(0D, {settings.factor_count})) AS features",
        )
    )
    return fit_in_blocks(training, settings, initial_factors)


def fold_in(
    model: FactorModel, ratings: DataFrame, penalty: float = USER_MODEL.penalty
) -> DataFrame:
    """Compute weights for the new subjects in `ratings` without modifying the model.

    Ratings of unknown products are ignored. The penalty scales with the number of ratings used.
    """
    (subject_col,) = model.keys
    known_products = measure(model.products.select("product_id"))
    valid_ratings = ratings.join(known_products.lookup, "product_id", "left_semi")
    training = TrainingSet(
        valid_ratings.join(model.subjects, subject_col, "left_anti"),
        subject_col,
        model.global_mean,
    )
    factor_count = _factor_count(model.products)
    if tiled.can_broadcast(training, factor_count):
        return checkpoint(
            tiled.solve_subjects(training, model.products, factor_count, penalty)
        )
    with HalfStep(RatingBlocks(training, factor_count), subject_col) as step:
        return checkpoint(
            step.solve(FactorState(step.addressed(model.products)), penalty).factors()
        )


def _factor_count(products: DataFrame) -> int:
    first_row = products.selectExpr("size(features) AS length").first()
    return first_row.length if first_row else 0


def _empty_fit(training: TrainingSet) -> FitResult:
    weight_exprs = ("0L AS rating_count", "0D AS bias", "array(0D) AS features")
    subjects = training.ratings.selectExpr(training.subject, *weight_exprs)
    products = training.ratings.selectExpr("product_id", *weight_exprs)
    biases = products.selectExpr("0 AS epoch", "product_id", "bias")
    return FitResult(FactorModel(training.mean, subjects, products), [], lambda: biases)
