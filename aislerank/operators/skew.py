"""Skew mitigation for joins where a hot key, possibly null, accounts for much of a table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from aislerank.execution import (
    MeasuredFrame,
    checkpoint,
    materialize,
    estimate_num_partitions,
)

# Hot keys are detected in a sample of the rows, where they must exceed the minimum count.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 20
# Approximate memory per value in a task that sorts and then groups its rows.
_VALUE_BYTES = 32

# Buffer size that triggers a partial aggregation. Aggregating needs several times more memory.
_PARTIAL_SUM_BYTES = 2 << 20


def salted_join(
    left: DataFrame, right: MeasuredFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a skew-aware inner, left, semi or anti join, where `right` has few rows per key.

    If `right` is small, it is broadcast. Otherwise, hot keys that would fill a whole partition are
    salted across all partitions, and their rows in `right` are replicated for each salt. There are
    fewer hot keys than partitions. The partition count scales with the size of both sides, so that
    each task processes about one block.
    """
    if right.is_small:
        return left.join(right.lookup, list(keys), how)
    key_hash = xxhash64(*keys)
    sample = (
        left.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash.alias("_hot_key"))
        .count()
    )
    key_counts = materialize(sample, total="coalesce(sum(count), 0)")
    left_bytes = (
        key_counts.metrics["total"]
        / _SAMPLE_FRACTION
        * len(left.columns)
        * _VALUE_BYTES
    )
    num_salts = estimate_num_partitions(left.sparkSession, left_bytes + right.size)
    is_hot = col("count") > max(
        _MIN_SAMPLE_COUNT, key_counts.metrics["total"] / num_salts
    )
    hot_keys = broadcast(checkpoint(key_counts.frame.where(is_hot).select("_hot_key")))
    salts_per_key = when(col("_hot_key").isNull(), 1).otherwise(num_salts)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        flagged = df.join(hot_keys, key_hash == col("_hot_key"), "left")
        return (
            flagged.withColumn("_salt", salt)
            .drop("_hot_key")
            .repartition(num_salts, *keys, "_salt")
        )

    salted_right = add_salt(right.frame, explode(sequence(lit(0), salts_per_key - 1)))
    salted_left = add_salt(left, spark_partition_id() % salts_per_key)
    return salted_left.join(salted_right.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def sum_within_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute partial sums of all non-key columns by key, without a shuffle or streaming state."""
    columns = df.columns
    aggs = [(name, "sum") for name in columns if name not in keys]

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches):
            summed = (
                pa.Table.from_batches(chunk)
                .group_by(keys, use_threads=False)
                .aggregate(aggs)
            )
            renamed = summed.rename_columns({f"{name}_sum": name for name, _ in aggs})
            yield from renamed.select(columns).to_batches()

    return df.mapInArrow(sum_batches, df.schema.toNullable())


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    chunk, chunk_bytes = [], 0
    for batch in batches:
        chunk.append(batch)
        chunk_bytes += batch.nbytes
        if chunk_bytes >= _PARTIAL_SUM_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk
