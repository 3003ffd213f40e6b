"""Attribution of clicks to subsequent purchases.

A conversion is a purchase with at least one attributed click. Raw clicks are never joined to raw
purchases: both are first aggregated by day. Even for a hot (subject, product) key, the row count
in later steps is therefore bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, expr, lag, last

from aislerank.operators.events import IS_CLICK, IS_PURCHASE
from aislerank.operators.ordering import with_running_total


def filter_attributable(events: DataFrame, subject: str = "user_id") -> DataFrame:
    """Keep events with a non-null subject, product and date."""
    return events.where(
        f"{subject} IS NOT NULL AND product_id IS NOT NULL AND dt IS NOT NULL"
    )


def attribute_clicks(
    events: DataFrame,
    subject: str = "user_id",
    order: str | None = "seq",
    within: Sequence[str] = (),
) -> DataFrame:
    """Match each click with the subject's first purchase of that product on or after its day.

    Clicks and purchases are each deduplicated per day, keeping the first by `order`. If `order` is
    None, the events must already be deduplicated per log and day. Unmatched clicks are dropped.

    Events already partitioned by the `within` columns are not shuffled. These columns must be
    functionally dependent on the subject and product, and are included in the result.
    """
    valid_events = filter_attributable(events, subject)
    keys = [subject, "product_id", *within]
    if order is None:
        daily_events = valid_events.selectExpr(
            "*",
            f"if({IS_CLICK}, measure, NULL) AS clicks",
            f"if({IS_PURCHASE}, measure, NULL) AS units",
        )
    else:
        daily_events = valid_events.groupBy(*keys, "dt").agg(
            expr(f"min_by(measure, if({IS_CLICK}, {order}, NULL)) AS clicks"),
            expr(f"min_by(measure, if({IS_PURCHASE}, {order}, NULL)) AS units"),
        )
    # Sort descending so the frame is updated incrementally; an unbounded following frame would be
    # recomputed for every row. Within a day, the purchase sorts before the click.
    latest_first_window = (
        Window.partitionBy(keys)
        .orderBy(desc("dt"), desc_nulls_last("units"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    purchase_day = expr("if(units IS NULL, NULL, dt)")
    return daily_events.select(
        *keys,
        col("dt").alias("dt_click"),
        last(purchase_day, ignorenulls=True)
        .over(latest_first_window)
        .alias("dt_purchase"),
        col("clicks").alias("measure_click"),
        last("units", ignorenulls=True)
        .over(latest_first_window)
        .alias("measure_purchase"),
    ).where("measure_click IS NOT NULL AND dt_purchase IS NOT NULL")


def aggregate_conversions(
    attributed_clicks: DataFrame, subject: str = "user_id", within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per converted purchase, summing its clicks and counting its units once."""
    return attributed_clicks.groupBy(subject, "product_id", *within, "dt_purchase").agg(
        expr("sum(measure_click) AS measure_click"),
        expr("max(measure_purchase) AS measure_purchase"),
    )


def conversions(
    events: DataFrame,
    subject: str = "user_id",
    order: str | None = "seq",
    within: Sequence[str] = (),
) -> DataFrame:
    """Attribute clicks and aggregate them into conversions. The aggregation adds no shuffle."""
    return aggregate_conversions(
        attribute_clicks(events, subject, order, within), subject, within
    )


def converted_purchases(events: DataFrame, subject: str = "user_id") -> DataFrame:
    """Compute `conversions` more cheaply by omitting `measure_click`, which ratings do not need.

    A purchase is a conversion if a click falls after the previous purchase date and on or before
    its own. Only purchases are sorted; the far more numerous clicks are reduced to one bit per day.
    """
    if dict(events.dtypes)["dt"] != "date":
        return conversions(events, subject).drop("measure_click")
    valid_events = filter_attributable(events, subject)
    purchase_window = Window.partitionBy(subject, "product_id").orderBy("dt_purchase")
    purchases = (
        valid_events.where(IS_PURCHASE)
        .groupBy(subject, "product_id", expr("dt AS dt_purchase"))
        .agg(expr("min_by(measure, seq) AS measure_purchase"))
        .withColumn("dt_previous", lag("dt_purchase").over(purchase_window))
    )
    # `clicked_days` is a bitmask over a 64-day period: bit n represents day `first_day` + n.
    clicks = (
        valid_events.where(IS_CLICK)
        .selectExpr(
            f"{subject} AS clicker", "product_id AS clicked", "unix_date(dt) AS day"
        )
        .groupBy("clicker", "clicked", expr("day - pmod(day, 64) AS first_day"))
        .agg(expr("bit_or(shiftleft(1L, pmod(day, 64))) AS clicked_days"))
    )
    clicks_in_range = f"clicked_days & {_day_bitmask_through('dt_purchase')} & ~{_day_bitmask_through('dt_previous')}"
    join_condition = expr(
        f"clicker = {subject} AND clicked = product_id AND ({clicks_in_range}) != 0"
    )
    return purchases.join(clicks, join_condition, "left_semi").drop("dt_previous")


def _day_bitmask_through(date_col: str) -> str:
    """Build SQL for a bitmask of the period's days up to and including a date (0 if it is null)."""
    day_offset = f"unix_date({date_col}) - first_day"
    return f"if({day_offset} >= 0, ~shiftleft(-2L, least({day_offset}, 63)), 0L)"


def pair_outcomes(events: DataFrame) -> DataFrame:
    """Compute the `clicked`, `bought` and `converted` flags for each user-product pair.

    A pair converted if and only if its first click is no later than its last purchase, so this
    needs a single aggregation and no window.
    """
    has_conversion = (
        f"min(if({IS_CLICK}, dt, NULL)) <= max(if({IS_PURCHASE}, dt, NULL))"
    )
    return (
        events.where("user_id IS NOT NULL")
        .groupBy("user_id", "product_id")
        .agg(
            expr(f"any({IS_CLICK}) AS clicked"),
            expr(f"any({IS_PURCHASE}) AS bought"),
            expr(
                f"product_id IS NOT NULL AND coalesce({has_conversion}, false) AS converted"
            ),
        )
    )


def converted_pairs(events: DataFrame) -> DataFrame:
    """Return the distinct user-product pairs that have a conversion."""
    return (
        pair_outcomes(filter_attributable(events))
        .where("converted")
        .select("user_id", "product_id")
    )


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Count the users who clicked, bought, and bought after a click, per product."""
    return (
        pair_outcomes(filter_attributable(events))
        .groupBy("product_id")
        .agg(
            expr("count_if(clicked) AS clickers"),
            expr("count_if(bought) AS buyers"),
            expr("count_if(converted) AS converters"),
        )
        .selectExpr(
            "*",
            "buyers - converters AS unattributed_buyers",
            "try_divide(converters, clickers) AS conversion_rate",
        )
    )


def conversion_lag(attributed_clicks: DataFrame, subject: str = "user_id") -> DataFrame:
    """Compute the distribution of days between an attributed click and its purchase."""
    conversion_window = Window.partitionBy(subject, "product_id", "dt_purchase")
    lags = (
        attributed_clicks.withColumn(
            "first_click", F.min("dt_click").over(conversion_window)
        )
        .groupBy(expr("datediff(dt_purchase, dt_click) AS lag_days"))
        .agg(
            expr("count(1) AS attributed_clicks"),
            expr("sum(measure_click) AS measure_click"),
            expr("count_if(dt_click = first_click) AS first_clicks"),
        )
    )
    return with_running_total(lags, ["lag_days"], "attributed_clicks").selectExpr(
        *lags.columns, "running_total / group_total AS cumulative_share"
    )
