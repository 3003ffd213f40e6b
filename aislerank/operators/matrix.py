"""Dense views of a rating table, for exports and reports on a few subjects such as cohorts.

These views always have subjects x products cells. Training, ranking and evaluation use the
long-format table and never build them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    get,
    lit,
    size,
    transform,
)

from aislerank.execution import get_block_bytes, materialize
from aislerank.operators.ordering import dense_index

# Limits each stripe (bucket of product ids) to a few thousand ids at the default block size.
_STRIPES_PER_BLOCK = 1024


class RatingMatrix(NamedTuple):
    """`rows` holds an array of `ratings` per subject; `columns` gives each product's `position`."""

    rows: DataFrame
    columns: DataFrame


def pivot_ratings(
    ratings: DataFrame, subject: str, fill_value: float | None = 0.0
) -> RatingMatrix:
    """Pivot ratings by ascending product id, averaging duplicates and filling missing cells.

    Each row is sorted and filled in chunks of bounded width, which are concatenated at the end.
    """
    columns = materialize(
        dense_index(ratings, "product_id").selectExpr(
            "product_id", "int(dense_index) AS position"
        )
    )
    chunk_width = max(1, get_block_bytes(ratings.sparkSession) // _STRIPES_PER_BLOCK)
    cells = (
        ratings.groupBy(subject, "product_id")
        .agg(expr("array(avg(rating)) AS ratings"), expr("1L AS rated_count"))
        .join(columns.lookup, "product_id")
        .withColumn("stretch", expr(f"position div {chunk_width}"))
    )
    rows = _concat_runs(
        _concat_runs(cells, [subject, "stretch"], fill_value), [subject], fill_value
    )
    left_pad = col("position")
    right_pad = columns.rows - col("position") - size("ratings")
    padded = concat(
        _repeat_fill_value(fill_value, left_pad),
        "ratings",
        _repeat_fill_value(fill_value, right_pad),
    ).alias("ratings")
    return RatingMatrix(rows.select(subject, "rated_count", padded), columns.frame)


def _concat_runs(
    runs: DataFrame, keys: list[str], fill_value: float | None
) -> DataFrame:
    """Concatenate each key's `ratings` arrays by `position`, filling the gaps between them."""

    def pad_to_next_run(run: Column, index: Column) -> Column:
        end = run["position"] + size(run["ratings"])
        next_start = coalesce(get("runs", index + 1)["position"], end)
        return concat(run["ratings"], _repeat_fill_value(fill_value, next_start - end))

    return (
        runs.groupBy(keys)
        .agg(
            expr("min(position) AS position"),
            expr("sum(rated_count) AS rated_count"),
            expr("sort_array(collect_list(struct(position, ratings))) AS runs"),
        )
        .withColumn("ratings", flatten(transform("runs", pad_to_next_run)))
        .drop("runs")
    )


def _repeat_fill_value(fill_value: float | None, count: Column) -> Column:
    return array_repeat(lit(fill_value).cast("double"), count)


def unpivot_ratings(matrix: RatingMatrix, subject: str) -> DataFrame:
    """Unpivot a matrix to one row per cell. Null cells get a rating of 0 with `is_rated` false."""
    return (
        matrix.rows.selectExpr(subject, "posexplode(ratings) AS (position, cell)")
        .join(matrix.columns, "position")
        .selectExpr(
            subject,
            "product_id",
            "coalesce(cell, 0) AS rating",
            "cell IS NOT NULL AS is_rated",
        )
    )


def unseen_candidates(ratings: DataFrame, subject: str) -> DataFrame:
    """For each subject in `ratings`, return the products rated only by other subjects.

    Products are hashed into buckets (`stripe`) of bounded size, and a subject's rated products are
    removed from each bucket before exploding, so only result rows are generated. The few
    subject-bucket pairs would land in one task, so they are repartitioned based on output size.
    """
    spark = ratings.sparkSession
    products = materialize(ratings.select("product_id").distinct())
    subjects = materialize(ratings.select(subject).distinct())
    num_buckets = products.pieces(get_block_bytes(spark) / _STRIPES_PER_BLOCK)
    num_blocks = subjects.rows * products.size // get_block_bytes(spark)
    num_partitions = max(num_blocks, 2 * spark.sparkContext.defaultParallelism)
    bucket = expr(f"pmod(hash(product_id), {num_buckets}) AS stripe")
    candidates = products.frame.groupBy(bucket).agg(
        expr("collect_list(product_id) AS offered")
    )
    seen = ratings.groupBy(subject, bucket).agg(expr("collect_set(product_id) AS seen"))
    unseen_expr = (
        "explode(array_except(offered, coalesce(seen, array()))) AS product_id"
    )
    return (
        subjects.frame.selectExpr(
            subject, f"explode(sequence(0, {num_buckets - 1})) AS stripe"
        )
        .join(seen, [subject, "stripe"], "left")
        .repartition(
            num_partitions, *([subject, "stripe"] if products.is_small else ["stripe"])
        )
        .join(products.narrowed(candidates).lookup, "stripe")
        .selectExpr(subject, unseen_expr)
    )


def all_cells(ratings: DataFrame, subject: str) -> DataFrame:
    """Return every cell, as pivoting and then unpivoting would, without building wide rows."""
    rated = ratings.selectExpr(subject, "product_id", "rating", "true AS is_rated")
    unrated = unseen_candidates(ratings, subject).selectExpr(
        "*", "0D AS rating", "false AS is_rated"
    )
    return rated.unionByName(unrated)
