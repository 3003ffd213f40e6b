"""Brute-force reference implementation of the model. Weights map each id to [bias, *factors]."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from aislerank.model.factor_model import FactorModel
from tests.support import frame, rows

Weights = dict[object, np.ndarray]
Ratings = list[tuple[object, object, float]]


def collect_weights(df: DataFrame, id_col: str) -> Weights:
    records = rows(df, id_col, "bias", "features")
    return {
        entity_id: np.array([bias, *features]) for entity_id, bias, features in records
    }


def build_model(
    spark: SparkSession, mean: float, users: Weights, products: Weights
) -> FactorModel:
    def to_df(weights: Weights, id_col: str) -> DataFrame:
        records = [
            (entity_id, vector[0], list(vector[1:]))
            for entity_id, vector in weights.items()
        ]
        return frame(
            spark, records, f"{id_col} bigint, bias double, features array<double>"
        )

    return FactorModel(mean, to_df(users, "user_id"), to_df(products, "product_id"))


def predict(
    mean: float, subject: np.ndarray | None, product: np.ndarray | None
) -> float:
    known_vectors = [vector for vector in (subject, product) if vector is not None]
    dot_product = (
        math.fsum(subject[1:] * product[1:]) if len(known_vectors) == 2 else 0.0
    )
    return mean + sum(vector[0] for vector in known_vectors) + dot_product


def rmse(ratings: Ratings, mean: float, subjects: Weights, products: Weights) -> float:
    errors = [
        r - predict(mean, subjects.get(s), products.get(p)) for s, p, r in ratings
    ]
    return math.sqrt(np.mean(np.square(errors)))


def objective(
    ratings: Ratings,
    mean: float,
    subjects: Weights,
    products: Weights,
    reg_param: float,
) -> float:
    l2_term = sum(
        subjects[s] @ subjects[s] + products[p] @ products[p] for s, p, _ in ratings
    )
    return (
        len(ratings) * rmse(ratings, mean, subjects, products) ** 2
        + reg_param * l2_term
    )


def solve_side(
    ratings: Ratings, mean: float, fixed_weights: Weights, reg_param: float
) -> Weights:
    """Run an ALS half-step: solve for each rating's first id, holding its second id's weights fixed."""
    solved_weights = {}
    for entity in {entity for entity, _, _ in ratings}:
        observed = [
            (fixed_weights[other], rating)
            for e, other, rating in ratings
            if e == entity
        ]
        x = np.array([[1.0, *weights[1:]] for weights, _ in observed])
        y = np.array([rating - mean - weights[0] for weights, rating in observed])
        ridge = reg_param * len(observed)
        solved_weights[entity] = np.linalg.solve(
            x.T @ x + ridge * np.eye(x.shape[1]), x.T @ y
        )
    return solved_weights


def with_unrated(holdout: Ratings, all_ratings: Ratings) -> Ratings:
    """Return dense rating matrix rows for held-out subjects, with 0 for pairs not in `holdout`."""
    observed = {(subject, product): rating for subject, product, rating in holdout}
    subjects = {s for s, _, _ in holdout}
    products = {p for _, p, _ in all_ratings}
    return [(s, p, observed.get((s, p), 0.0)) for s in subjects for p in products]


def top_k_products(
    subject: np.ndarray,
    products: Weights,
    seen: set,
    k: int = 5,
    with_biases: bool = False,
) -> list:
    def sort_key(product: object) -> tuple:
        vector = products[product]
        return (
            -math.fsum([*(subject[1:] * vector[1:]), vector[0] * with_biases]),
            product,
        )

    return sorted(products.keys() - seen, key=sort_key)[:k]
