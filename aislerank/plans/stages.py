"""Persist completed job stages so that a rerun can resume from them."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aislerank import __version__
from aislerank.execution import run_in_parallel
from aislerank.model.factor_model import FactorModel
from aislerank.sources.models import load_model, save_model
from aislerank.sources.stored import VersionedFolder

BuildTables = Callable[[], Mapping[str, DataFrame]]


def fingerprint(table: DataFrame) -> str:
    """Return a digest of a table's schema and contents, ignoring row order and file layout."""
    # xxhash64 skips nulls, so null flags are needed to detect a value moving between columns.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in table.columns)
    totals = table.selectExpr(
        "count(1)", f"sum(cast(xxhash64({hash_args}) AS decimal(28)))"
    ).first()
    return repr((table.dtypes, tuple(totals)))


class UnsavedStages:
    """Recomputes every stage and persists nothing between runs."""

    def made_from(self, *dependencies: object) -> UnsavedStages:
        return self

    def tables(
        self, stage: str, names: Sequence[str], build: BuildTables
    ) -> dict[str, DataFrame]:
        return dict(build())

    def model(self, stage: str, build: Callable[[], FactorModel]) -> FactorModel:
        return build()


class SavedStages:
    """Builds a stage only if `path` has no complete output for the same dependencies."""

    def __init__(
        self, spark: SparkSession, path: str, digest: str = __version__
    ) -> None:
        self.spark = spark
        self.path = path
        self.digest = digest

    def made_from(self, *dependencies: object) -> SavedStages:
        """Return a copy whose cache key also covers the given tables and settings."""
        tasks = (
            partial(fingerprint if isinstance(dep, DataFrame) else repr, dep)
            for dep in dependencies
        )
        hash_input = repr([self.digest, *run_in_parallel(self.spark, *tasks)])
        digest = hashlib.sha256(hash_input.encode()).hexdigest()[:32]
        return SavedStages(self.spark, self.path, digest)

    def tables(
        self, stage: str, names: Sequence[str], build: BuildTables
    ) -> dict[str, DataFrame]:
        """Load a stage's named tables, building the stage first unless all of them were saved."""

        def write_tables(folder: str) -> None:
            for name, table in build().items():
                table.write.parquet(f"{folder}/{name}")

        stage_dir = self._folder(stage)
        if not stage_dir.newest():
            stage_dir.add(write_tables)
        return {
            name: self.spark.read.parquet(f"{stage_dir.latest()}/{name}")
            for name in names
        }

    def model(self, stage: str, build: Callable[[], FactorModel]) -> FactorModel:
        stage_dir = self._folder(stage)
        if not stage_dir.newest():
            save_model(build(), stage_dir.path, compact=True)
        return load_model(self.spark, stage_dir.path)

    def _folder(self, stage: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/{stage}-{self.digest}")
