"""Lossless reading and writing of CSV inputs and results."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, regexp_replace

from aislerank.execution import run_in_parallel
from aislerank.functions.text import format_id_list, quoted
from aislerank.sources import filesystem
from aislerank.sources.schemas import SCHEMAS, TARGET_USERS, to_ddl, usable_columns

# RFC 4180: quotes are escaped by doubling; backslashes and surrounding whitespace are literal.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Fail on mismatched headers or malformed values. Accept Python's spellings of NaN and infinity
# as well as Java's.
_STRICT_READ_OPTIONS = {
    "enforceSchema": False,
    "mode": "FAILFAST",
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}
# With a CRLF line separator, the parser converts CRLF inside quoted fields to LF. Split on LF
# instead, which leaves a CR on blank lines (skipped as comments) and on an unquoted last field.
_CRLF_READ_OPTIONS = {"lineSep": "\n", "comment": "\r", "enforceSchema": True}
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_MAX_CONCURRENT_HEADER_READS = 32
_RESULT_COLUMNS = {"tier": "string", "list_size": "int", "recommendation": "string"}


@dataclass(frozen=True)
class InputPaths:
    """Paths to the five CSV exports. Each is a file, a directory or a glob pattern."""

    user_profiles: str
    products: str
    purchase_log: str
    click_log: str
    target_users: str


def read_inputs(
    spark: SparkSession,
    paths: InputPaths,
    type_overrides: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Read the five exports into typed DataFrames, keyed by table name.

    `type_overrides` replaces a column's default type in every file, for example
    `{"user_id": "string", "dt": "timestamp"}`.
    """
    paths_by_table = asdict(paths)
    tasks = [
        partial(read_input, spark, name, path, type_overrides)
        for name, path in paths_by_table.items()
    ]
    return dict(zip(paths_by_table, run_in_parallel(spark, *tasks)))


def read_input(
    spark: SparkSession,
    name: str,
    path: str,
    type_overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one export. Only targets keep extra columns, which pass through to the result."""
    df = _read_csv(spark, path, _apply_type_overrides(SCHEMAS[name], type_overrides))
    return df.select(*map(quoted, usable_columns(name, df.columns)))


def write_csv(df: DataFrame, path: str, gzipped: bool = False) -> None:
    """Write a DataFrame to a new directory of CSV files, each with a header."""
    df.write.options(**_CSV_OPTIONS, **(_FAST_GZIP_OPTIONS if gzipped else {})).csv(
        path
    )


def write_recommendations(result: DataFrame, path: str) -> None:
    """Write recommendations to CSV with lists serialised as strings, replacing previous output.

    Files are staged next to `path` and renamed once complete, so readers never see partial
    output. Previous output is moved to `<path>.replaced-<time>` and is never deleted.
    """
    spark = result.sparkSession
    path = path.rstrip("/")
    check_replaceable(spark, path)
    has_string_ids = dict(result.dtypes)["recommendation"] == "array<string>"
    suffix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{path}.staged-{suffix}"
    write_csv(
        result.withColumn(
            "recommendation", format_id_list("recommendation", has_string_ids)
        ),
        staging_path,
    )
    if filesystem.exists(spark, path):
        filesystem.rename(spark, path, f"{path}.replaced-{suffix}")
    filesystem.rename(spark, staging_path, path)


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if the directory contains anything other than previous output."""
    for entry in filesystem.glob(spark, f"{path}/*"):
        if not filesystem.base_name(entry).startswith(("part-", "_", ".")):
            raise FileExistsError(
                f"{path} holds {entry}, which is not part of a result"
            )


def read_recommendations(
    spark: SparkSession, path: str, type_overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Read recommendations from CSV, leaving each list serialised as a string."""
    return _read_csv(
        spark,
        path,
        _apply_type_overrides(
            {**SCHEMAS[TARGET_USERS], **_RESULT_COLUMNS}, type_overrides
        ),
    )


def _apply_type_overrides(
    schema: Mapping[str, str], type_overrides: Mapping[str, str] | None
) -> dict[str, str]:
    return {
        name: (type_overrides or {}).get(name, dtype) for name, dtype in schema.items()
    }


def _read_csv(
    spark: SparkSession, path: str, known_types: Mapping[str, str]
) -> DataFrame:
    """Read the columns named in the CSV headers, failing on values that do not match their type.

    Files may differ in column order and line endings. Files with the same header are read together.
    """
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(path)
    files = sorted(map(unquote, spark.read.text(path).inputFiles()))
    paths_by_header = defaultdict(list)
    with ThreadPoolExecutor(_MAX_CONCURRENT_HEADER_READS) as pool:
        for file, header in zip(
            files, pool.map(partial(filesystem.first_line, spark), files)
        ):
            if header:
                paths_by_header[header].append(filesystem.escape_glob(file))
    if len(paths_by_header) <= 1:
        return _read_files_with_same_header(
            spark, [path], next(iter(paths_by_header), b""), known_types
        )
    dfs = [
        _read_files_with_same_header(spark, paths, header, known_types)
        for header, paths in paths_by_header.items()
    ]
    if len({frozenset(df.columns) for df in dfs}) > 1:
        raise ValueError(f"the files at {path} do not all have the same columns")
    return reduce(DataFrame.unionByName, dfs)


def _read_files_with_same_header(
    spark: SparkSession,
    paths: list[str],
    first_line: bytes,
    known_types: Mapping[str, str],
) -> DataFrame:
    header = spark.read.options(**_CSV_OPTIONS).csv(paths[0]).columns
    schema = {name: known_types.get(name, "string") for name in header}
    if not schema:
        raise ValueError(f"{paths[0]} has no header")
    # Free-text columns need multiLine, which makes files unsplittable. The logs have none.
    has_text = any(
        dtype == "string" and not name.endswith("_id") for name, dtype in schema.items()
    )
    reader = spark.read.options(
        **_CSV_OPTIONS, **_STRICT_READ_OPTIONS, multiLine=has_text
    )
    if has_text and first_line.endswith(b"\r"):
        last_col = header[-1]
        df = (
            reader.options(**_CRLF_READ_OPTIONS)
            .schema(to_ddl(schema | {last_col: "string"}))
            .csv(paths)
        )
        df = df.withColumn(
            last_col,
            _strip_carriage_return(col(quoted(last_col))).cast(schema[last_col]),
        )
    else:
        df = reader.schema(to_ddl(schema)).csv(paths)
    return df.selectExpr(*(_nan_to_null(name, dtype) for name, dtype in schema.items()))


def _strip_carriage_return(value: Column) -> Column:
    """Strip a trailing carriage return, unless the value's contents imply it was quoted."""
    return nullif(regexp_replace(value, r'\A([^,"\r\n]*)\r\z', "$1"), lit(""))


def _nan_to_null(name: str, dtype: str) -> str:
    return (
        f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
        if dtype == "double"
        else quoted(name)
    )
