"""Approximate top-k ranking that scores subjects against a reduced set of candidate products."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exists,
    explode,
    size,
    xxhash64,
)

from aislerank.execution import checkpoint
from aislerank.functions.arrays import to_matrix
from aislerank.model.factor_model import FactorModel
from aislerank.model.ranking import Ranker, top_k_unseen
from aislerank.settings import LIST_LENGTH

# Number of subjects ranked exactly to calibrate candidate selection.
_PILOT_SAMPLE_SIZE = 256
# A product's estimated upper bound is its mean sample score plus this many standard deviations.
_UPPER_BOUND_STDDEVS = 2.5


def select_candidates(
    model: FactorModel, seen: DataFrame | None, recall: float, length: int = LIST_LENGTH
) -> DataFrame:
    """Select enough products, by score upper bound, to reach `recall` on a sample's exact top-k.

    The sample is the subjects with the lowest id hashes among those with a non-zero vector, so the
    result does not depend on partitioning. An empty sample yields no candidates.
    """
    nonzero_df = model.subjects.where(exists("features", lambda factor: factor != 0))
    sample = checkpoint(
        nonzero_df.orderBy(xxhash64(*model.keys)).limit(_PILOT_SAMPLE_SIZE)
    )
    vectors = sample.select("features").toArrow()["features"]
    if not len(vectors):
        return model.products.limit(0)
    products = checkpoint(
        model.products.withColumn("promise", _score_upper_bound(to_matrix(vectors)))
    )
    recs = top_k_unseen(replace(model, subjects=sample), seen, length)
    top_ids = recs.select(explode("recommendation").alias("product_id"))
    cutoff_expr = f"percentile_disc({1 - recall}) WITHIN GROUP (ORDER BY promise)"
    (cutoff,) = (
        products.join(broadcast(top_ids), "product_id").selectExpr(cutoff_expr).first()
    )
    return products.where(col("promise") >= cutoff).drop("promise")


def approximate_top_k_unseen(
    model: FactorModel, seen: DataFrame, recall: float, length: int = LIST_LENGTH
) -> DataFrame:
    """Run `top_k_unseen` over the products from `select_candidates`.

    Subjects with fewer than `length` results fall back to exact ranking.
    """
    seen = checkpoint(seen)
    pruned_model = replace(
        model, products=select_candidates(model, seen, recall, length)
    )
    complete = checkpoint(
        top_k_unseen(pruned_model, seen, length).where(size("scores") == length)
    )
    fallback_subjects = model.subjects.join(complete, model.keys, "left_anti")
    return complete.unionByName(
        Ranker(model).top_k_unseen(fallback_subjects, seen, length)
    )


def _score_upper_bound(subject_vectors: np.ndarray) -> Column:
    unit_vectors = subject_vectors / np.linalg.norm(
        subject_vectors, axis=1, keepdims=True
    )

    @arrow_udf("double")
    def estimate_upper_bound(features: pa.Array) -> pa.Array:
        scores = (unit_vectors @ vector for vector in to_matrix(features))
        return pa.array(
            [row.mean() + _UPPER_BOUND_STDDEVS * row.std() for row in scores]
        )

    return estimate_upper_bound("features")
