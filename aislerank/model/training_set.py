"""Ratings prepared for fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from aislerank.execution import MeasuredFrame, run_in_parallel, materialize


class TrainingSet:
    """Ratings, one per subject-product pair, checkpointed for repeated reads during training.

    `residuals` holds each rating minus `mean`, which defaults to the mean rating.
    `sides` maps the subject column and `product_id` to per-entity statistics: `rating_count`,
    mean residual (`level`) and standard deviation (`spread`).
    """

    def __init__(
        self, ratings: DataFrame, subject: str = "user_id", mean: float | None = None
    ) -> None:
        materialized = materialize(
            ratings.select(subject, "product_id", "rating"),
            mean="coalesce(avg(rating), 0)",
        )
        self.spark = ratings.sparkSession
        self.subject = subject
        self.ratings = materialized.frame
        self.rows = materialized.rows
        self.mean = materialized.metrics["mean"] if mean is None else mean
        self.residuals = materialized.frame.select(
            subject, "product_id", (col("rating") - self.mean).alias("residual")
        )
        subject_stats, product_stats = run_in_parallel(
            self.spark,
            lambda: self._describe(subject),
            lambda: self._describe("product_id"),
        )
        self.sides = {subject: subject_stats, "product_id": product_stats}

    def _describe(self, key_col: str) -> MeasuredFrame:
        return materialize(
            self.residuals.groupBy(key_col).agg(
                expr("count(1) AS rating_count"),
                expr("avg(residual) AS level"),
                expr("stddev_pop(residual) AS spread"),
            ),
            most_ratings="coalesce(max(rating_count), 0)",
            typical_level="sqrt(sum(rating_count * level * level) / sum(rating_count))",
            typical_spread="sqrt(sum(rating_count * spread * spread) / sum(rating_count))",
        )
