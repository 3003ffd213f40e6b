"""Traffic reports that use bounded-size sketches to avoid shuffling the whole log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from aislerank.execution import checkpoint
from aislerank.operators.events import IS_CLICK, IS_PURCHASE

_ENTITY_KEYS = {"user": "user_id", "product": "product_id"}


def estimate_product_audience(events: DataFrame, precision: int = 13) -> DataFrame:
    """Return exact row counts and approximate distinct user counts per product for each log.

    A HyperLogLog sketch with 2 ** `precision` registers has a relative error of about
    1.04 / sqrt(registers), or 1.1% by default. Each task shuffles one sketch per product,
    regardless of the number of users.
    """

    def approx_users_sql(condition: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg(if({condition}, user_id, NULL), {precision}))"

    return (
        events.where("user_id IS NOT NULL AND product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            expr(f"count_if({IS_CLICK}) AS click_rows"),
            expr(f"count_if({IS_PURCHASE}) AS purchase_rows"),
            expr(f"{approx_users_sql(IS_CLICK)} AS clickers"),
            expr(f"{approx_users_sql(IS_PURCHASE)} AS buyers"),
        )
    )


def heavy_hitters(log: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the users and products that account for at least `min_share` of a log's rows.

    A frequent-items sketch finds about 1 / `min_share` candidates per entity type, with no false
    negatives. A second pass counts the candidates exactly and groups other rows under a null id.
    """
    candidates = log.freqItems(list(_ENTITY_KEYS.values()), min_share).first()
    entity_structs = [
        struct(
            lit(side).alias("side"),
            when(col(column).isin(ids), col(column)).alias("entity_id"),
        )
        for (side, column), ids in zip(_ENTITY_KEYS.items(), candidates)
    ]
    counts = checkpoint(
        log.select(inline(array(*entity_structs)))
        .groupBy("side", "entity_id")
        .agg(expr("count(1) AS estimated_rows"))
    )
    total_rows = (
        counts.where("side = 'user'").selectExpr("sum(estimated_rows)").scalar()
    )
    return counts.withColumn("total_rows", total_rows).where(
        f"entity_id IS NOT NULL AND estimated_rows >= {min_share}BD * total_rows"
    )
