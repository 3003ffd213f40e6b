"""A unified event table for the click and purchase logs, with outlier filtering.

An event has `log_kind`, `seq`, a subject (`user_id` or `cohort`), `product_id`, `measure` and `dt`.
It may aggregate several log rows: `row_count` counts them and `total_measure` sums their
measures, while `seq` and `measure` come from the first row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from aislerank.operators.ordering import with_running_total
from aislerank.settings import CLICK, LIMITS, PURCHASE, OutlierLimits

IS_CLICK = f"log_kind = '{CLICK}'"
IS_PURCHASE = f"log_kind = '{PURCHASE}'"


def log_to_events(log: DataFrame, log_kind: str) -> DataFrame:
    """Convert a log to the event schema, using `measure` as the sort key if `seq` is missing."""
    seq_expr = "coalesce(seq, measure)" if "seq" in log.columns else "measure"
    return log.selectExpr(
        f"'{log_kind}' AS log_kind",
        f"{seq_expr} AS seq",
        "user_id",
        "product_id",
        "measure",
        "dt",
    )


def union_logs(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Union the click and purchase logs, batch or streaming, into one event table."""
    return log_to_events(clicks, CLICK).unionByName(log_to_events(purchases, PURCHASE))


def is_within_limits(limits: OutlierLimits = LIMITS) -> Column:
    """Return whether `measure` is below its log's outlier limit, or null if `measure` is null."""
    return expr(f"measure < if({IS_CLICK}, {limits.click}, {limits.purchase})")


def drop_outliers(events: DataFrame, limits: OutlierLimits = LIMITS) -> DataFrame:
    """Keep events whose measure is below their log's limit, including product returns and zeros."""
    return events.where(is_within_limits(limits))


def distinct_pairs(events: DataFrame) -> DataFrame:
    """Return the distinct user-product pairs, excluding null ids."""
    valid_events = events.where("user_id IS NOT NULL AND product_id IS NOT NULL")
    return valid_events.select("user_id", "product_id").distinct()


def with_weights(events: DataFrame) -> DataFrame:
    """Add single-row defaults for `row_count` and `total_measure` to unweighted events."""
    if "row_count" in events.columns:
        return events
    return events.selectExpr("*", "1L AS row_count", "measure AS total_measure")


def aggregate_daily_events(events: DataFrame, subject: str) -> DataFrame:
    """Aggregate to one event per log, subject, product and day, preserving scores and ratings."""
    return (
        with_weights(events)
        .groupBy("log_kind", subject, "product_id", "dt")
        .agg(
            expr("min(seq) AS seq"),
            expr("min_by(measure, seq) AS measure"),
            expr("sum(row_count) AS row_count"),
            expr("sum(total_measure) AS total_measure"),
        )
    )


def measure_distribution(
    events: DataFrame, limits: OutlierLimits = LIMITS
) -> DataFrame:
    """Count rows and distinct users per log and measure, with the cumulative share of rows."""
    counts = (
        events.where("measure IS NOT NULL")
        .groupBy("log_kind", "measure")
        .agg(
            expr("count(1) AS row_count"), expr("count(DISTINCT user_id) AS user_count")
        )
    )
    return with_running_total(
        counts, ["measure"], "row_count", within=["log_kind"]
    ).select(
        *counts.columns,
        expr("running_total / group_total AS cumulative_share"),
        is_within_limits(limits).alias("is_kept"),
    )
