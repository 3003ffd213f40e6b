"""Versioned Parquet tables with atomic commits: each write creates a new, numbered folder.

A version is visible only once its commit marker exists, so readers never see partial writes.
Streaming writes pass their batch id, which makes replaying a batch after a crash idempotent.
Nothing is renamed or deleted, so this is also safe on object stores. Each table supports one
writer at a time, and at most one stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from aislerank.sources import filesystem

_COMMIT_MARKER = "_COMPLETE"


class Version(NamedTuple):
    """A committed write, with the id of the last micro-batch committed as of that write."""

    number: int
    batch: int
    folder: str


class VersionedFolder:
    """Manages the committed versions under a path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._known: list[Version] = []

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        return self._completed("*")

    def newest(self) -> Version | None:
        """Return the latest committed version, or None if there is none.

        Once a version is cached, later calls probe for the next number instead of listing them all.
        """
        current = self._known or self.versions()[-1:]
        while current and (newer := self._completed(f"{current[0].number + 1:010d}")):
            current = newer
        self._known = current
        return current[0] if current else None

    def next_number(self) -> int:
        latest = self.newest()
        return latest.number + 1 if latest else 0

    def holds(self, batch_id: int | None) -> bool:
        """Return whether the micro-batch has already been committed."""
        latest = self.newest()
        return batch_id is not None and latest is not None and batch_id <= latest.batch

    def latest(self) -> str:
        """Return the folder of the latest version."""
        latest = self.newest()
        if latest is None:
            raise FileNotFoundError(f"nothing has been stored at {self.path}")
        return latest.folder

    def folders(self) -> list[str]:
        """Return the folders of all versions, raising FileNotFoundError if there are none."""
        return [version.folder for version in self.versions()] or [self.latest()]

    def is_complete(self, folder: str) -> bool:
        return filesystem.exists(self.spark, f"{folder}/{_COMMIT_MARKER}")

    def relative(self, folder: str) -> str:
        """Return a version's folder relative to `path`, so it stays valid if the table is copied."""
        return "/".join(folder.split("/")[-2:])

    def add(
        self, write_fn: Callable[[str], object], batch_id: int | None = None
    ) -> None:
        """Write a version with `write_fn` and commit it, unless `batch_id` is already committed."""
        if self.holds(batch_id):
            return
        previous = self.newest() or Version(-1, -1, self.path)
        attempt_id = (
            f"{uuid.uuid4().hex[:8]}_{previous.batch if batch_id is None else batch_id}"
        )
        folder = f"{self.path}/{previous.number + 1:010d}/{attempt_id}"
        write_fn(folder)
        filesystem.create_marker(self.spark, f"{folder}/{_COMMIT_MARKER}")

    def _completed(self, pattern: str) -> list[Version]:
        versions = {}
        for marker in filesystem.glob(
            self.spark, f"{self.path}/{pattern}/*/{_COMMIT_MARKER}"
        ):
            folder = marker.removesuffix(f"/{_COMMIT_MARKER}")
            number, attempt_id = self.relative(folder).split("/")
            versions.setdefault(
                number, Version(int(number), int(attempt_id.partition("_")[2]), folder)
            )
        return list(versions.values())


class SnapshotTable(VersionedFolder):
    """A table where each write is a full snapshot that supersedes the previous one."""

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        self.add(df.write.parquet, batch_id)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.latest())


class AppendTable(VersionedFolder):
    """An append-only table, read as the union of all its versions."""

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        self.add(df.write.parquet, batch_id)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(*self.folders())
