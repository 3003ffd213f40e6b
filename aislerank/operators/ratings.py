"""Implicit feedback ratings: a product's score plus the subject's interest in it.

Clicks and conversions are first normalized to a common interaction schema: a subject, `product_id`,
`total_measure` and the `row_count` it aggregates. The same rating formula then serves every tier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from aislerank.execution import MeasuredFrame, materialize
from aislerank.operators.events import IS_CLICK, with_weights


def click_interactions(events: DataFrame, subject: str = "user_id") -> DataFrame:
    """Map all click events, attributed or not, to interactions measured by click count."""
    clicks = with_weights(events).where(IS_CLICK)
    return clicks.select(subject, "product_id", "total_measure", "row_count")


def conversion_interactions(
    conversions: DataFrame, subject: str = "user_id"
) -> DataFrame:
    """Map conversions to interactions measured by units purchased."""
    return conversions.selectExpr(
        subject, "product_id", "measure_purchase AS total_measure", "1L AS row_count"
    )


def interaction_totals(interactions: DataFrame, subject: str = "user_id") -> DataFrame:
    """Sum interactions per subject and product, keeping null ids for the share denominator."""
    return interactions.groupBy(subject, "product_id").agg(
        expr("sum(total_measure) AS total_measure"), expr("sum(row_count) AS row_count")
    )


def product_share(interactions: DataFrame, subject: str = "user_id") -> DataFrame:
    """Return each product's `row_count` for non-null subjects, and its share of all rows."""
    return _with_product_share(_count_rows_per_product(interactions, subject)).frame


def compute_ratings(
    totals: DataFrame, scores: MeasuredFrame, subject: str = "user_id"
) -> DataFrame:
    """Rate each subject's scored products: product score + 1 + total measure * product share.

    `totals`, the result of `interaction_totals`, is read twice and should be checkpointed.
    """
    # Keep unscored products until shares are computed, as their rows count towards the denominator.
    counts = _count_rows_per_product(totals, subject).join(
        scores.lookup, "product_id", "left"
    )
    return (
        totals.join(_with_product_share(counts).lookup, "product_id")
        .where(f"{subject} IS NOT NULL AND product_score IS NOT NULL")
        .selectExpr(
            subject,
            "product_id",
            "total_measure",
            "product_share",
            "product_score + 1 + total_measure * product_share AS rating",
        )
    )


def _count_rows_per_product(interactions: DataFrame, subject: str) -> DataFrame:
    return interactions.groupBy("product_id").agg(
        expr("sum(row_count) AS all_rows"),
        expr(f"sum(if({subject} IS NULL, 0, row_count)) AS row_count"),
    )


def _with_product_share(counts: DataFrame) -> MeasuredFrame:
    materialized = materialize(counts, all_rows="sum(all_rows)")
    share = col("row_count") / lit(materialized.metrics["all_rows"])
    valid_counts = materialized.frame.where("product_id IS NOT NULL")
    return materialized.narrowed(
        valid_counts.drop("all_rows").withColumn("product_share", share)
    )
