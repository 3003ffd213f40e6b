"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only built-in expressions.

A row's shard depends only on its key and the shard count, so there is no hash ring to store. Going
from n to n + 1 shards moves 1 / (n + 1) of the rows, all of them into the new shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    lit,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from aislerank.execution import MeasuredFrame, checkpoint_columnar, materialize
from aislerank.llm.frames import unwrap_struct, wrap_in_struct

# The algorithm's multiplier 2862933555777941757 as high * 2^32 + low. With a negative low half,
# its products with 32-bit numbers fit a signed long, so ANSI arithmetic never overflows.
_MULTIPLIER_HIGH = 666_578_663
_MULTIPLIER_LOW = -2_018_463_491
_LOW_BITS_MASK = 0xFFFFFFFF

# A key takes about ln(shards) jumps. For any shard count, P(exceeding this limit) < 1e-50.
_MAX_JUMPS = 128

_MIN_RANGE_BITS = 6
_SKEW_FACTOR = 4


def jump_hash(key_hash: Column, shard_count: int) -> Column:
    """Map a 64-bit hash to a bucket from 0 to `shard_count` - 1."""
    if not 1 <= shard_count < 2**31:
        raise ValueError(f"shard_count must be a positive 32-bit number: {shard_count}")

    def build_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "target": target}
        return struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    def get_low_bits(value: Column) -> Column:
        return value.bitwiseAND(_LOW_BITS_MASK)

    def jump(acc: Column, _: Column) -> Column:
        low = acc["low"] * _MULTIPLIER_LOW + 1
        cross_terms = get_low_bits(acc["high"] * _MULTIPLIER_LOW) + get_low_bits(
            acc["low"] * _MULTIPLIER_HIGH
        )
        high = get_low_bits(shiftright(low, 32) + cross_terms)
        target = floor((acc["target"] + 1) * (float(2**31) / (shiftright(high, 1) + 1)))
        next_state = build_state(high, get_low_bits(low), acc["target"], target)
        return when(acc["target"] < shard_count, next_state).otherwise(acc)

    initial_state = build_state(
        shiftrightunsigned(key_hash, 32), get_low_bits(key_hash), lit(0), lit(0)
    )
    jumps = sequence(lit(1), lit(min(shard_count, _MAX_JUMPS)))
    return aggregate(jumps, initial_state, jump, lambda acc: acc["shard"].cast("int"))


def shard_for_key(key: Column | str, shard_count: int) -> Column:
    """Return the shard for a key of any type. Null is treated as a regular key."""
    return jump_hash(xxhash64(key), shard_count)


def assign_shards(
    df: DataFrame,
    shard_count: int,
    key: str = "doc_id",
    order_cols: Sequence[str] = ("doc_id",),
    range_rows: int = 100_000,
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by the hash of `order_cols`, which shuffles each shard reproducibly. Rows are
    numbered per hash range of at most about `range_rows` rows, rather than in one task per shard.
    `df` is evaluated several times, so it must be deterministic.

    Rows with equal or null keys share a shard. Duplicate rows each get a slot, and ties on
    `order_cols` are broken arbitrarily. Ranges skewed by ties are salted by input partition.
    Empty input gives an empty result, and no other columns are inspected.
    """
    range_bits = max(
        _MIN_RANGE_BITS, (df.count() // max(1, shard_count * range_rows)).bit_length()
    )
    hashed_df = wrap_in_struct(
        df,
        shard=shard_for_key(key, shard_count),
        draw=xxhash64(*order_cols),
        salt=lit(0),
    )
    hashed_df = hashed_df.withColumn("range", shiftright("draw", 64 - range_bits))
    offsets = _compute_range_offsets(hashed_df)
    skew_threshold = _SKEW_FACTOR * range_rows
    if (offsets.metrics["largest"] or 0) > skew_threshold:
        skewed_ranges_df = offsets.frame.where(col("count") > skew_threshold).select(
            "shard", "range"
        )
        hashed_df = _salt_skewed_ranges(hashed_df, materialize(skewed_ranges_df))
        offsets = _compute_range_offsets(hashed_df)

    partition_cols = ["shard", "range", "salt"]
    position = row_number().over(Window.partitionBy(partition_cols).orderBy("draw")) - 1
    numbered_df = hashed_df.withColumn("position", position).join(
        offsets.lookup, partition_cols, "left"
    )
    numbered_df = numbered_df.withColumn("slot", col("start") + col("position"))
    return unwrap_struct(numbered_df, "shard", "slot")


def _compute_range_offsets(df: DataFrame) -> MeasuredFrame:
    running_total = F.sum("count").over(
        Window.partitionBy("shard").orderBy("range", "salt")
    )
    counts_df = df.groupBy("shard", "range", "salt").count()
    return materialize(
        counts_df.withColumn("start", running_total - col("count")),
        largest="max(count)",
    )


def _salt_skewed_ranges(df: DataFrame, skewed_ranges: MeasuredFrame) -> DataFrame:
    """Salt the skewed ranges. The salt is checkpointed so counting and numbering agree on it."""
    skewed_df = df.join(skewed_ranges.lookup, ["shard", "range"], "left_semi")
    unskewed_df = df.join(skewed_ranges.lookup, ["shard", "range"], "left_anti")
    salted_df = checkpoint_columnar(skewed_df.withColumn("salt", spark_partition_id()))
    return unskewed_df.unionByName(salted_df)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` partitioned by shard, with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
