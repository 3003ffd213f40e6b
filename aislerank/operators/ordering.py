"""Running totals, indices and exact quantiles over tables too large for one window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from aislerank.execution import get_block_bytes, checkpoint, materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Sorting costs more per byte than most operations, so a range partition is a fraction of a block.
_RANGES_PER_BLOCK = 16


def with_running_total(
    df: DataFrame,
    order_by: Sequence[str],
    weight: str = "1",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `running_total`, the cumulative weight including the current row, and `group_total`.

    Rows are sorted by `order_by` within each group. The `within` grouping keys must not be null.
    With the default weight, the running total is the 1-based row number.

    The table is split into range partitions of bounded size. Each is summed by its own task and
    offset by the totals of the preceding partitions, so no group has to fit into one task.
    """
    source = materialize(df)
    num_partitions = source.pieces(get_block_bytes(df.sparkSession) / _RANGES_PER_BLOCK)
    partition_keys = [*within, "_range"]
    running_sum = _sum_over(weight, partition_keys, order_by)
    if num_partitions == 1:
        single_partition = source.frame.coalesce(1).withColumn(
            "_range", spark_partition_id()
        )
        return single_partition.selectExpr(
            *df.columns,
            f"{running_sum} AS running_total",
            f"{_sum_over(weight, partition_keys)} AS group_total",
        )

    # Range boundaries are sampled, so checkpoint to ensure both reads see the same partitions.
    partitioned = checkpoint(
        source.frame.repartitionByRange(num_partitions, *within, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    offsets = materialize(
        partitioned.groupBy(partition_keys)
        .agg(expr(f"sum({weight}) AS subtotal"))
        .selectExpr(
            *partition_keys,
            f"{_sum_over('subtotal', within, ['_range'])} - subtotal AS _before",
            f"{_sum_over('subtotal', within)} AS group_total",
        )
    )
    return partitioned.join(offsets.lookup, partition_keys).selectExpr(
        *df.columns, f"_before + {running_sum} AS running_total", "group_total"
    )


def _sum_over(
    value: str, partition_by: Sequence[str], order_by: Sequence[str] = ()
) -> str:
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    order_clause = (
        f"ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING" if order_by else ""
    )
    return f"sum({value}) OVER ({partition_clause} {order_clause})"


def dense_index(df: DataFrame, column: str, within: Sequence[str] = ()) -> DataFrame:
    """Return a column's distinct values with a 0-based `dense_index` in ascending order."""
    distinct_values = df.select(*within, column).distinct()
    return with_running_total(distinct_values, [column], within=within).selectExpr(
        *within, column, "running_total - 1 AS dense_index"
    )


def value_at(value: str, position: str) -> Column:
    """Aggregate `with_running_total` rows to the value at a 0-based sorted position."""
    return expr(f"min({value}) FILTER (WHERE running_total > {position})")


def interpolated_quantile(value: str, quantile: float) -> Column:
    """Aggregate `with_running_total` rows to a linearly interpolated quantile."""
    position = f"{quantile}D * (group_total - 1)"
    lower = value_at(value, f"floor({position})")
    upper = value_at(value, f"ceil({position})")
    return lower + (upper - lower) * expr(f"max({position} % 1)")


def observed_quantile(value: str, quantile: float) -> Column:
    """Aggregate `with_running_total` rows to a nearest-rank quantile, without interpolation."""
    return value_at(value, f"ceil({quantile}D * group_total) - 1")
