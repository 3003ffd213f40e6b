"""Data quality checks on recommendation lists before release."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from aislerank.execution import checkpoint
from aislerank.operators.events import distinct_pairs
from aislerank.settings import LIST_LENGTH, NO_TIER, TIERS


def audit_recommendations(
    recommendations: DataFrame,
    products: DataFrame,
    purchases: DataFrame,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Count short lists, rows with a different `fresh_tier`, and invalid entries per tier.

    An entry is invalid if its product is no longer in the catalogue or the user already bought it.
    Duplicate target rows are pre-aggregated, so they are joined once and weighted by their count.
    """
    list_counts = checkpoint(
        recommendations.groupBy(
            "tier", "fresh_tier", "user_id", "recommendation"
        ).count()
    )
    row_metrics = list_counts.groupBy("tier").agg(
        expr("sum(count) AS target_rows"),
        expr(
            f"sum(count) FILTER (WHERE size(recommendation) < {length}) AS short_lists"
        ),
        expr("sum(count) FILTER (WHERE tier != fresh_tier) AS rerouted_rows"),
    )
    entries = list_counts.selectExpr(
        "tier", "user_id", "count", "explode(recommendation) AS product_id"
    )
    purchased_pairs = distinct_pairs(purchases).withColumn("is_bought", lit(True))
    catalogue = products.selectExpr("product_id", "true AS is_listed").distinct()
    entry_metrics = (
        entries.join(purchased_pairs, ["user_id", "product_id"], "left")
        .groupBy("tier", "product_id")
        .agg(
            expr("sum(count) AS shown"), expr("sum(if(is_bought, count, 0)) AS bought")
        )
        .join(catalogue, "product_id", "left")
        .groupBy("tier")
        .agg(
            expr("sum(shown) AS entries"),
            expr("count(1) AS listed_products"),
            expr("sum(shown) FILTER (WHERE is_listed IS NULL) AS delisted_entries"),
            expr("sum(bought) AS bought_entries"),
        )
    )
    tiers = recommendations.sparkSession.range(1).select(
        explode(lit([*TIERS, NO_TIER])).alias("tier")
    )
    return (
        tiers.join(row_metrics, "tier", "left")
        .join(entry_metrics, "tier", "left")
        .fillna(0)
    )
