"""Shared test helpers for building tables, running DuckDB SQL, reading Spark metrics and comparing results."""

from __future__ import annotations

import math
import os
import time
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aislerank.execution import BLOCK_BYTES_KEY, BROADCAST_BYTES_KEY, get_shared_dir
from aislerank.sources.schemas import SCHEMAS

# Disable broadcasts and shrink blocks so a few hundred rows exercise the code paths meant for billions.
NO_BROADCAST_CONF = {
    BROADCAST_BYTES_KEY: 0,
    BLOCK_BYTES_KEY: 4096,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def to_arrow_table(records: Iterable[tuple], columns: dict[str, str]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(
        [dict(zip(columns, record)) for record in records], schema
    )


def frame(spark: SparkSession, records: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples. `schema` is a table name or DDL like 'id bigint, name string'."""
    columns = SCHEMAS.get(schema) or dict(
        column.split() for column in schema.split(",")
    )
    return spark.createDataFrame(to_arrow_table(records, columns))


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `folder`."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, optionally selecting only `columns`."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(zip(*values), key=_sort_key)


def get_job_ids(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    """Run `action` and return the IDs of the Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sc.statusTracker().getJobIdsForGroup(job_group)


def _get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    tracker = spark.sparkContext.statusTracker()
    store = spark.sparkContext._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, get_job_ids(spark, action))
    # Spark evicts skipped stages from the status store early, so ignore any that are no longer tracked.
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of rows its tasks read from files."""
    return sum(stage.inputRecords() for stage in _get_stages(spark, action))


def count_completed_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(stage.numCompleteTasks() for stage in _get_stages(spark, action))


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(stage.shuffleWriteBytes() for stage in _get_stages(spark, action))


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(stage.shuffleWriteRecords() for stage in _get_stages(spark, action))


def get_shuffle_disk_usage(spark: SparkSession) -> Counter[str]:
    """Return the current disk usage in bytes, keyed by shuffle ID."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    sizes = Counter()
    for folder in disk_manager.localDirs():
        for file in Path(folder.getPath()).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file.name.split("_")[1]] += file.stat().st_size
    return sizes


def poll_remaining_shuffle_bytes(
    spark: SparkSession, baseline: Counter[str], max_bytes: int = 0
) -> int:
    """Return the bytes on disk for shuffles not in `baseline`.

    Polls for up to five seconds for the total to drop to `max_bytes` or less.
    """
    deadline = time.monotonic() + 5
    while True:
        remaining = sum(
            size
            for shuffle_id, size in get_shuffle_disk_usage(spark).items()
            if shuffle_id not in baseline
        )
        if remaining <= max_bytes or time.monotonic() > deadline:
            return remaining
        time.sleep(0.05)


def list_checkpoint_and_scratch_files(spark: SparkSession) -> set[Path]:
    """Return the paths of all existing checkpoint and scratch table files."""
    folders = Path(urlparse(get_shared_dir(spark)).path).walk()
    return {folder / name for folder, _, names in folders for name in names}


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so floating-point error cannot misalign the compared rows."""
    exact_key = [
        (0, 0) if v is None else (1, 0 if isinstance(v, float) else v) for v in row
    ]
    return exact_key, [v for v in row if isinstance(v, float)]


def assert_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that `actual` (sorted by `rows`) matches `expected` (in any order) within `tolerance`."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, sorted(expected, key=_sort_key)):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, (list, tuple)) and expected is not None:
        same_length = len(actual) == len(expected)
        return same_length and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    return actual == expected


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    assert _normalize_types(actual) == _normalize_types(expected)
    assert_rows(rows(actual), rows(expected))


def _normalize_types(table: pa.Table) -> list:
    return [
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]
