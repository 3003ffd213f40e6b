"""Route each target to a tier: the user model if possible, falling back to a cohort model."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, when

from aislerank.execution import MeasuredFrame, materialize
from aislerank.functions.text import quoted
from aislerank.operators.attribution import converted_pairs
from aislerank.operators.cohorts import LABELS
from aislerank.operators.prices import filter_categorized
from aislerank.operators.skew import salted_join
from aislerank.settings import NO_TIER


def warm_users(events: DataFrame, products: DataFrame) -> MeasuredFrame:
    """Return users who converted on a categorized product, i.e. those with purchase ratings."""
    rated_pairs = converted_pairs(events).join(
        filter_categorized(products), "product_id", "left_semi"
    )
    return materialize(rated_pairs.select("user_id").distinct())


def warm_targets(targets: DataFrame, warm_user_ids: MeasuredFrame) -> DataFrame:
    """Return the distinct ids of targets eligible for personalized recommendations."""
    return (
        targets.select("user_id")
        .distinct()
        .join(warm_user_ids.lookup, "user_id", "left_semi")
    )


def cold_targets(targets: DataFrame, warm_user_ids: MeasuredFrame) -> DataFrame:
    """Return target rows that match no warm user, including duplicates and null ids."""
    return salted_join(targets, warm_user_ids, ["user_id"], "left_anti")


def cohorts_without_ratings(assigned_users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the users' cohorts that have no rows in `ratings`."""
    cohorts = assigned_users.select("cohort", *LABELS).distinct()
    return cohorts.join(ratings.select("cohort").distinct(), "cohort", "left_anti")


def rated_target_cohorts(assigned_targets: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count target rows with a non-null id for each cohort that appears in `ratings`."""
    return (
        assigned_targets.where("user_id IS NOT NULL")
        .groupBy("cohort")
        .agg(expr("count(1) AS target_rows"))
        .join(ratings.select("cohort").distinct(), "cohort", "left_semi")
    )


def candidate_counts(ratings: DataFrame, subject: str) -> DataFrame:
    """Count each subject's unrated products as the tier's product count minus its rated count."""
    product_count = ratings.selectExpr("count(DISTINCT product_id)").scalar()
    rated_counts = ratings.groupBy(subject).count()
    return rated_counts.select(
        subject, (product_count - col("count")).alias("candidate_count")
    )


def join_first_matching_tier(
    targets: DataFrame,
    tier_tables: Mapping[str, MeasuredFrame],
    value_col: str,
    otherwise: Column,
) -> DataFrame:
    """Add `tier` and `value_col` from the first tier that has a row for each target.

    Each tier's table has one `value_col` value per subject; its other columns are the join keys.
    All target rows are preserved. Rows with a null id or no match get the tier 'none'.
    """
    joined = targets
    for tier, table in tier_tables.items():
        join_keys = [name for name in table.frame.columns if name != value_col]
        renamed = table.narrowed(table.frame.withColumnRenamed(value_col, f"_{tier}"))
        joined = salted_join(joined, renamed, join_keys, "left")
    when_clauses = " ".join(
        f"WHEN _{tier} IS NOT NULL THEN '{tier}'" for tier in tier_tables
    )
    tier_expr = f"CASE WHEN user_id IS NULL THEN '{NO_TIER}' {when_clauses} ELSE '{NO_TIER}' END AS tier"
    first_match = coalesce(*(f"_{tier}" for tier in tier_tables), otherwise)
    return joined.select(
        *map(quoted, targets.columns),
        expr(tier_expr),
        when(col("user_id").isNull(), otherwise)
        .otherwise(first_match)
        .alias(value_col),
    )


def attach_recommendations(
    targets: DataFrame, recs_by_tier: Mapping[str, MeasuredFrame]
) -> DataFrame:
    """Add `tier` and `recommendation` to every target row from its first matching tier."""
    return join_first_matching_tier(
        targets, recs_by_tier, "recommendation", otherwise=array()
    )


def with_list_size(recommendations: DataFrame) -> DataFrame:
    """Append `list_size` and move `recommendation` to the last column."""
    return recommendations.selectExpr(
        "* EXCEPT (recommendation)",
        "size(recommendation) AS list_size",
        "recommendation",
    )
