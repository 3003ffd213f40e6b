"""Product popularity metrics and the product score derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from aislerank.execution import MeasuredFrame, materialize
from aislerank.functions.scoring import log_scale
from aislerank.operators.events import IS_CLICK, IS_PURCHASE, with_weights

# Scale factors that bring the purchase and click rates into a readable range.
PURCHASE_RATE_SCALE = 10
CLICK_RATE_SCALE = 1000

# Popularity is purchases per click times both rates. Click volume cancels out, leaving this weight
# times a constant; using it directly stops floating-point error from breaking exact ties.
_WEIGHT = "if(click_total = 0, 0D, double(purchase_cnt) * purchase_cnt)"


def product_activity(events: DataFrame, subject: str = "user_id") -> DataFrame:
    """Compute each product's activity flags, total clicks, and purchases with a non-null buyer."""
    has_buyer = f"{IS_PURCHASE} AND {subject} IS NOT NULL"
    return (
        with_weights(events)
        .where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            expr(f"any({IS_CLICK}) AS clicked"),
            expr(f"any({IS_PURCHASE}) AS bought"),
            expr(f"sum(if({IS_CLICK}, total_measure, 0)) AS click_total"),
            expr(f"sum(if({has_buyer}, row_count, 0)) AS purchase_cnt"),
        )
    )


class Popularity:
    """Popularity metrics derived from a `product_activity` table.

    The table is checkpointed, and the global statistics are collected in the same job.
    """

    def __init__(self, activity: DataFrame) -> None:
        materialized = materialize(
            activity.selectExpr("*", f"if(clicked, {_WEIGHT}, NULL) AS weight"),
            clicked="count(if(clicked, 1, NULL))",
            bought="count(if(bought, 1, NULL))",
            mean="avg(weight)",
            # Merging partial moments can give a slightly non-zero stddev for identical weights.
            deviation="if(min(weight) = max(weight), 0D, stddev_pop(weight))",
        )
        self.activity = materialized.frame
        self.overall = materialized.metrics

    def purchases(self) -> DataFrame:
        """Return purchases per purchased product, normalized by the number of such products."""
        return (
            self.activity.where("bought")
            .selectExpr(
                "product_id", "purchase_cnt", f"{self.overall['bought']}L AS tot_pur"
            )
            .selectExpr(
                "*", f"purchase_cnt / tot_pur * {PURCHASE_RATE_SCALE} AS pur_rate"
            )
        )

    def clicks(self) -> DataFrame:
        """Return clicks per clicked product, normalized by the number of such products."""
        return (
            self.activity.where("clicked")
            .selectExpr(
                "product_id", "click_total", f"{self.overall['clicked']}L AS tot_click"
            )
            .selectExpr(
                "*", f"click_total / tot_click * {CLICK_RATE_SCALE} AS click_rate"
            )
        )

    def blended(self) -> DataFrame:
        """Compute `raw_popularity` per clicked product: purchases per click times both rates."""
        divisor = max(1, self.overall["clicked"] * self.overall["bought"])
        raw_popularity = (
            col("weight") * (PURCHASE_RATE_SCALE * CLICK_RATE_SCALE) / divisor
        )
        return self._clicked_with(raw_popularity.alias("raw_popularity"))

    def scaled(self) -> DataFrame:
        """Compute popularity's population z-score (0 if constant), log-scaled as `pop_rate`."""
        mean = self.overall["mean"]
        stddev = self.overall["deviation"]
        z_score = (col("weight") - mean) / stddev if stddev else lit(0.0)
        return self._clicked_with(
            z_score.alias("z"), log_scale(z_score).alias("pop_rate")
        )

    def product_scores(self, price_scores: MeasuredFrame) -> DataFrame:
        """Compute `product_score` (price score plus popularity) per clicked catalogue product."""
        return (
            self.scaled()
            .join(price_scores.lookup, "product_id")
            .selectExpr(
                "product_id",
                "click_total",
                "purchase_cnt",
                "relative_price",
                "pop_rate",
                "relative_price + pop_rate AS product_score",
            )
        )

    def _clicked_with(self, *columns: Column) -> DataFrame:
        clicked_products = self.activity.where("clicked")
        return clicked_products.select(
            "product_id", "click_total", "purchase_cnt", *columns
        )
