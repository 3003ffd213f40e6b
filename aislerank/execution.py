"""Utilities for checkpointing, measuring and sharing intermediate results within a job.

Two session settings bound the library's memory usage:

- `spark.aislerank.broadcastBytes`: the maximum size of a broadcast table.
- `spark.aislerank.blockBytes`: the amount of data that one task holds at a time.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from aislerank.functions.text import quoted
from aislerank.sources import filesystem

BROADCAST_BYTES_KEY = "spark.aislerank.broadcastBytes"
BLOCK_BYTES_KEY = "spark.aislerank.blockBytes"
_MEBIBYTE = 1 << 20

# Without this, a query's shuffle files remain until the driver runs garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_broadcast_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * _MEBIBYTE)))


def get_block_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_BYTES_KEY, str(128 * _MEBIBYTE)))


def estimate_num_partitions(spark: SparkSession, size_bytes: float) -> int:
    """Return the number of blocks in `size_bytes`, or the shuffle partition count if larger."""
    # Below 1 MiB, a task costs more to schedule than to run.
    num_blocks = math.ceil(size_bytes / max(get_block_bytes(spark), _MEBIBYTE))
    return max(num_blocks, int(spark.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def configured(spark: SparkSession, overrides: Mapping[str, Any]) -> Iterator[None]:
    """Override session settings for the duration of a `with` block."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, overrides: Mapping[str, Any]) -> SparkSession:
    """Clone a session with config overrides that do not affect jobs in other threads."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame to `spark`, so it is planned with that session's settings."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in df.schema
    )
    # A union uses the session of its first input, and the empty input is optimised away.
    return spark.range(0).where("false").select(*null_columns).union(df)


def get_shared_dir(spark: SparkSession) -> str:
    """The application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may do without that setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="aislerank-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to reliable storage, so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_tidy(df: DataFrame) -> DataFrame:
    """Checkpoint and delete the shuffle files. Use for steps that shuffle more than they output."""
    spark = df.sparkSession
    return bind_to_session(
        spark,
        checkpoint(bind_to_session(clone_session(spark, SHUFFLE_CLEANUP_CONF), df)),
    )


def release_cache(cached_df: DataFrame) -> None:
    """Unpersist a DataFrame and delete the shuffle files that caching kept from Spark's cleanup.

    This removes every shuffle since the last checkpoint, so nothing else may depend on them.
    """
    rdd = cached_df.rdd
    # Force dependency resolution, since only resolved dependencies are cleaned.
    rdd.getNumPartitions()
    cached_df.unpersist()
    rdd.cleanShuffleDependencies(blocking=True)


class ScratchTable:
    """A temporary Parquet copy of a DataFrame in the shared directory. Call `free` after use."""

    def __init__(self, df: DataFrame) -> None:
        self._path = new_scratch_path(df.sparkSession, "table")
        df.write.parquet(self._path)
        self.frame = df.sparkSession.read.schema(df.schema).parquet(self._path)

    def free(self) -> None:
        """Delete the table's directory. `frame` must not be read afterwards."""
        fs, path = filesystem.resolve_path(self.frame.sparkSession, self._path)
        fs.delete(path, True)


def checkpoint_columnar(df: DataFrame) -> DataFrame:
    """Checkpoint as Parquet. Use for large tables whose readers benefit from column pruning."""
    return ScratchTable(df).frame


@dataclass(frozen=True)
class MeasuredFrame:
    """A DataFrame with its row count, estimated in-memory size and any additional metrics."""

    frame: DataFrame
    metrics: dict[str, Any]

    @property
    def rows(self) -> int:
        return self.metrics["rows"]

    @property
    def size(self) -> int:
        return self.metrics["size"] or 0

    @property
    def is_small(self) -> bool:
        return self.size <= get_broadcast_bytes(self.frame.sparkSession)

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame hinted as a join's right side: broadcast if small enough, else sort-merge.

        A checkpointed DataFrame feeds the sort-merge join through a bare exchange, which is the
        plan shape that adaptive query execution (AQE) needs to split a skewed key on the left side.
        """
        return broadcast(self.frame) if self.is_small else self.frame.hint("merge")

    def narrowed(self, df: DataFrame) -> MeasuredFrame:
        """Wrap a filter or projection of this DataFrame, reusing its metrics as upper bounds."""
        return MeasuredFrame(df, self.metrics)

    def pieces(self, chunk_bytes: float) -> int:
        """Return the number of chunks of `chunk_bytes` needed to hold the data, at least one."""
        return max(1, math.ceil(self.size / chunk_bytes))


def measure(df: DataFrame, **metrics: str) -> MeasuredFrame:
    """Measure a DataFrame that is cheap to rescan. `metrics` are SQL aggregates."""
    return MeasuredFrame(
        df, df.agg(*_build_metric_columns(df, metrics)).collect()[0].asDict()
    )


def materialize(df: DataFrame, **metrics: str) -> MeasuredFrame:
    """Checkpoint a DataFrame and measure it in the same Spark job. `metrics` are SQL aggregates."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(observation, *_build_metric_columns(df, metrics))
    )
    return MeasuredFrame(checkpointed_df, observation.get)


def materialize_partitioned(df: DataFrame) -> MeasuredFrame:
    """Like `materialize`, but preserve partitioning so grouping by the same keys needs no shuffle.

    A checkpoint retains its partitioning only if it was planned with AQE disabled.
    """
    spark = df.sparkSession
    # Clone in the JVM: a streaming session has fixed settings that `clone_session` may not copy.
    no_aqe_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    # Rename the columns: Spark drops no-op aliases and then cannot find the partitioning columns.
    measured = materialize(
        bind_to_session(no_aqe_session, df).toDF(*(f"_{c}" for c in df.columns))
    )
    return MeasuredFrame(
        bind_to_session(spark, measured.frame).toDF(*df.columns), measured.metrics
    )


def _build_metric_columns(df: DataFrame, metrics: dict[str, str]) -> list[Column]:
    row_size_sql = " + ".join(
        _field_size_sql(quoted(name), dtype) for name, dtype in df.dtypes
    )
    aggregates = {"rows": "count(1)", "size": f"sum(16L + {row_size_sql})", **metrics}
    return [expr(f"{aggregate} AS `{name}`") for name, aggregate in aggregates.items()]


def _field_size_sql(column: str, dtype: str) -> str:
    if dtype == "string":
        return f"16 + coalesce(octet_length({column}), 0)"
    if dtype == "array<string>":
        text_bytes_sql = f"octet_length(concat_ws('', {column}))"
        return f"24 + coalesce(16 * array_size({column}) + {text_bytes_sql}, 0)"
    if dtype.startswith("array"):
        element_bytes = 16 + 8 * dtype.count(":") if "struct" in dtype else 8
        return f"24 + coalesce({element_bytes} * array_size({column}), 0)"
    return "8"


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in concurrent threads, so their Spark jobs share the cluster."""
    with ThreadPoolExecutor(max_workers=len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def map_in_parallel(
    spark: SparkSession, func: Callable[[Any], Any], inputs: Mapping[str, Any]
) -> dict[str, Any]:
    """Apply `func` to each input value concurrently and return the results under the same keys."""
    results = run_in_parallel(
        spark, *(partial(func, value) for value in inputs.values())
    )
    return dict(zip(inputs, results))
