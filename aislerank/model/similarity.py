"""Item-item cosine similarity for product page recommendations and recommendation explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from aislerank.execution import checkpoint, materialize
from aislerank.model.factor_model import FactorModel
from aislerank.model.ranking import Ranker, explode_recommendations
from aislerank.operators.skew import salted_join
from aislerank.settings import LIST_LENGTH

# Compare similarities at this precision so that parallel vectors tie despite floating-point error.
_DECIMALS = 9


def similar_products(products: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
    """Return each product's nearest neighbours by cosine similarity, ranked by `list_rank`.

    Ties go to the lower id. Similarity is undefined for products with all-zero `features`, so they
    neither have neighbours nor appear as one.
    """
    normalized = checkpoint(_normalize_features(products))
    model = FactorModel(0.0, normalized.toDF("viewed", "bias", "features"), normalized)
    self_pairs = normalized.selectExpr("product_id AS viewed", "product_id")
    recs = Ranker(model).top_k_unseen(model.subjects, self_pairs, length, _DECIMALS)
    return model.predict(explode_recommendations(recs, model.keys)).selectExpr(
        "viewed AS product_id",
        "list_rank",
        "product_id AS similar_product_id",
        "prediction AS similarity",
    )


def explain_lists(ranked: DataFrame, seen: DataFrame, products: DataFrame) -> DataFrame:
    """Add the user's most similar `seen` product to each `user_id`, `list_rank` and `product_id`.

    A user's history is their distinct seen products with non-zero vectors; `history_count` is its
    size. `because_product_id` is the one with the highest cosine `similarity`; ties go to the lower
    id. Both are null if the history is empty or the recommended product has no non-zero vector.
    Many users share a product pair, so similarity is computed once per pair and vectors are never
    shuffled with user rows.
    """
    normalized = materialize(_normalize_features(products).drop("bias"))
    recs = checkpoint(ranked.select("user_id", "list_rank", "product_id"))
    history_vectors = normalized.narrowed(
        normalized.frame.toDF("because_product_id", "because")
    )
    history = seen.selectExpr("user_id", "product_id AS because_product_id").distinct()
    candidates = checkpoint(recs.join(history, "user_id"))

    pair_keys = ["product_id", "because_product_id"]
    dot = "aggregate(zip_with(features, because, (p, q) -> p * q), 0D, (sum, term) -> sum + term)"
    similarities = materialize(
        candidates.select(pair_keys)
        .distinct()
        .join(history_vectors.lookup, "because_product_id")
        .join(normalized.lookup, "product_id", "left")
        .selectExpr(*pair_keys, f"{dot} AS similarity")
    )
    sort_key = (
        f"struct(-round(similarity, {_DECIMALS}) + 0D, because_product_id, similarity)"
    )
    best_matches = (
        salted_join(candidates, similarities, pair_keys, "inner")
        .groupBy("user_id", "list_rank")
        .agg(
            expr("count(1) AS history_count"),
            expr(f"min({sort_key}) FILTER (WHERE similarity IS NOT NULL) AS best"),
        )
    )
    return recs.join(best_matches, ["user_id", "list_rank"], "left").selectExpr(
        *recs.columns,
        "coalesce(history_count, 0) AS history_count",
        "best.because_product_id",
        "best.similarity",
    )


def _normalize_features(products: DataFrame) -> DataFrame:
    """Scale `features` to unit L2 norm and set `bias` to 0, dropping all-zero vectors."""
    return (
        products.selectExpr("*", "array_max(transform(features, x -> abs(x))) AS peak")
        .where("peak > 0")
        .selectExpr("product_id", "transform(features, x -> x / peak) AS scaled")
        .selectExpr(
            "*", "sqrt(aggregate(scaled, 0D, (total, x) -> total + x * x)) AS norm"
        )
        .selectExpr(
            "product_id", "0D AS bias", "transform(scaled, x -> x / norm) AS features"
        )
    )
