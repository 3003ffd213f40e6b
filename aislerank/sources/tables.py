"""Read a folder of Parquet tables, each stored as a `<name>.parquet` file or directory."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aislerank.functions.text import quoted
from aislerank.sources import filesystem
from aislerank.sources.schemas import SCHEMAS, to_ddl, usable_columns


@dataclass(frozen=True)
class TableFolder:
    """Reads tables by name, selecting the columns returned by `usable_columns`."""

    spark: SparkSession
    path: str
    _schemas: dict[str, StructType] = field(
        default_factory=dict, compare=False, repr=False
    )

    def __getitem__(self, name: str) -> DataFrame:
        return self._conformed(name, self._as_stored(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream, inferring the schema from existing files, if any."""
        has_files = filesystem.has_data_files(self.spark, f"{self.path}/{name}.parquet")
        schema = self._as_stored(name).schema if has_files else to_ddl(SCHEMAS[name])
        # The file source requires a directory unless its path is a glob, hence the braces.
        path_glob = f"{self.path}/{{{name}.parquet}}"
        return self._conformed(
            name, self.spark.readStream.schema(schema).parquet(path_glob)
        )

    def _as_stored(self, name: str) -> DataFrame:
        """Read the raw table, caching its schema because inference triggers a Spark job."""
        cached_schema = self._schemas.get(name)
        reader = (
            self.spark.read
            if cached_schema is None
            else self.spark.read.schema(cached_schema)
        )
        df = reader.parquet(f"{self.path}/{name}.parquet")
        self._schemas[name] = df.schema
        return df

    def _conformed(self, name: str, df: DataFrame) -> DataFrame:
        """Cast known columns to their schema types, leaving string ids and timestamps unchanged."""
        source_types = dict(df.dtypes)

        def build_cast_expr(column: str) -> str:
            dtype = source_types[column]
            skip_cast = dtype.startswith("timestamp") or (
                dtype == "string" and column.endswith("_id")
            )
            target_type = dtype if skip_cast else SCHEMAS[name].get(column, dtype)
            col_ref = quoted(column)
            return (
                col_ref
                if target_type == dtype
                else f"cast({col_ref} AS {target_type}) AS {col_ref}"
            )

        if df.dtypes == list(SCHEMAS[name].items()):
            return df
        return df.selectExpr(*map(build_cast_expr, usable_columns(name, df.columns)))
