"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, pmod, struct, xxhash64

from aislerank.execution import (
    MeasuredFrame,
    get_broadcast_bytes,
    checkpoint,
    checkpoint_columnar,
    materialize,
    measure,
    new_scratch_path,
)

# A key is hot if it has more than 1 / _MAX_HOT_KEYS of the rows, which bounds the hot key count.
_MAX_HOT_KEYS = 50_000

_MIN_PASS_BYTES = 1 << 18


def wrap_in_struct(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `columns`."""
    return df.select(
        struct("*").alias("row"), *(c.alias(n) for n, c in columns.items())
    )


def unwrap_struct(df: DataFrame, *output_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `output_cols`, replacing fields of the same name."""
    replaced = {name.lower() for name in output_cols}
    fields = [
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    ]
    return df.select(*(col("row")[name].alias(name) for name in fields), *output_cols)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a top-level column."""
    expanded = wrap_in_struct(df, record=struct_col).select("row", "record.*")
    return unwrap_struct(expanded, *expanded.columns[1:])


def skew_aware_join(df: DataFrame, table: MeasuredFrame, key: str) -> DataFrame:
    """Left-join `df`, which should be cheap to rescan, to a narrow table with one row per key.

    A small table is broadcast in full. For a large table, only the hot keys' entries are broadcast,
    so rows with those keys avoid the shuffle and the remaining rows are partitioned evenly.
    """
    if table.is_small:
        return df.join(table.lookup, key, "left")
    hot_counts = (
        df.groupBy(key).count().where(col("count") > df.count() / _MAX_HOT_KEYS)
    )
    hot_keys = broadcast(checkpoint(hot_counts.select(key)))
    hot_lookup = broadcast(table.frame.join(hot_keys, key, "left_semi"))
    hot_df = df.join(hot_keys, key, "left_semi").join(hot_lookup, key, "left")
    return hot_df.unionByName(
        df.join(hot_keys, key, "left_anti").join(table.lookup, key, "left")
    )


def multipass_broadcast_join(
    df: DataFrame, table: MeasuredFrame, key: str, how: str
) -> DataFrame:
    """Left- or anti-join wide rows to a narrow table with unique keys, without shuffling them.

    A table over the broadcast limit is joined in multiple passes. Each pass reads a subset of the
    input files and broadcasts only the entries for their keys, so each file is read in full only
    once. If a single file's entries exceed the limit, its pass falls back to a regular join.
    """
    spark = df.sparkSession
    pass_bytes = max(get_broadcast_bytes(spark), _MIN_PASS_BYTES)

    def join_entries(left_df: DataFrame, entries: MeasuredFrame) -> DataFrame:
        can_broadcast = entries.size <= pass_bytes
        return left_df.join(
            broadcast(entries.frame) if can_broadcast else entries.lookup, key, how
        )

    if table.size <= pass_bytes:
        return join_entries(df, table)
    try:
        file_metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return multipass_broadcast_join(checkpoint_columnar(df), table, key, how)
    n_passes = table.pieces(pass_bytes / 2)
    path = new_scratch_path(spark, "passes")
    pass_id = pmod(xxhash64(file_metadata["file_path"]), n_passes)
    lookup_df = df.select(key, pass_id.alias("pass")).distinct().join(table.frame, key)
    lookup_df.repartition("pass").write.partitionBy("pass").parquet(f"{path}/entries")
    lookup_df = spark.read.schema(lookup_df.schema).parquet(f"{path}/entries")
    for n in range(n_passes):
        entries = measure(lookup_df.where(col("pass") == n).drop("pass"))
        join_entries(df.where(pass_id == n), entries).write.parquet(f"{path}/rows/{n}")
    return spark.read.parquet(f"{path}/rows/*")


def exclude_doc_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` is in `ids`. Documents with a null id are always kept."""
    excluded_ids = materialize(ids.select("doc_id").distinct())
    wrapped = wrap_in_struct(documents, doc_id=col("doc_id"))
    return unwrap_struct(
        multipass_broadcast_join(wrapped, excluded_ids, "doc_id", "left_anti")
    )
