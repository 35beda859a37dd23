"""Atomic commits for a folder of Parquet tables.

A job writes its tables to a new batch folder, then publishes a small commit file listing the active batches.
Readers use the latest commit, so a job that fails midway has no visible effect and is safe to retry.
Only one writer is supported at a time; on a write conflict, the stale writer fails to prevent a lost update.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch.sources.files import ManagedFolder, SharedPath

MERGE_FAN_IN = 8


class ConcurrentChangeError(RuntimeError):
    """Raised when another job committed while this one was running."""


class Batch(NamedTuple):
    """A folder of tables. ``level`` is the compaction level: the number of times its rows have been merged."""

    name: str
    tables: Sequence[str]
    level: int = 0

    @property
    def version(self) -> int:
        """The commit version this batch was written for."""
        return int(self.name.partition("-")[0])


def batch_version() -> Column:
    """Extract ``Batch.version`` from each row's source file path."""
    relative_path = F.substring_index("_metadata.file_path", "/batches/", -1)
    return F.substring_index(relative_path, "-", 1).cast("long")


class Commit(NamedTuple):
    """A snapshot of the active batches, oldest first, and the ID of the last streaming micro-batch they include."""

    version: int = 0
    batches: Sequence[Batch] = ()
    epoch: int = -1

    def due_for_merge(self) -> Sequence[Batch]:
        """Return the latest batches if enough have accumulated at the same level to be compacted.

        Tiered compaction keeps both the batch count and write amplification logarithmic.
        """
        latest_batches = self.batches[-MERGE_FAN_IN:]
        should_merge = (
            len(self.batches) > MERGE_FAN_IN
            and len({batch.level for batch in latest_batches}) == 1
        )
        return latest_batches if should_merge else ()


class BatchFolder:
    """Manages the batches and commit log under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._written: list[ManagedFolder] = []
        self._known_version = 0

    def latest(self) -> Commit:
        """Return the latest commit, or an empty commit with version 0 if none exists."""
        # Versions are contiguous, so a galloping search finds the latest without listing the entire commit log.
        step = 1
        while step:
            if self._commit_file(self._known_version + step).exists():
                self._known_version, step = self._known_version + step, step * 2
            else:
                step //= 2
        if not self._known_version:
            return Commit()
        manifest = json.loads(self._commit_file(self._known_version).read_text())
        return Commit(
            manifest["version"],
            [Batch(**batch) for batch in manifest["batches"]],
            manifest["epoch"],
        )

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/commits/{version:010d}.json")

    def new_batch(
        self, base_commit: Commit, tables: Sequence[str], level: int = 0
    ) -> Batch:
        """Create an empty batch for the commit following ``base_commit``. Batch names sort by commit version."""
        folder = ManagedFolder(
            self.spark, f"{self.root}/batches", f"{base_commit.version + 1:010d}"
        )
        self._written.append(folder)
        return Batch(folder.name, list(tables), level)

    def path(self, batch: Batch, table: str) -> str:
        return f"{self.root}/batches/{batch.name}/{table}"

    def read(self, batches: Sequence[Batch], table: str, schema: str) -> DataFrame:
        """Read ``table`` from all ``batches`` that contain it."""
        paths = [self.path(batch, table) for batch in batches if table in batch.tables]
        if not paths:
            return (
                self.spark.range(0)
                .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
                .limit(0)
            )
        # Each batch has its own partition root, so Spark needs this option to read them as a single table.
        return (
            self.spark.read.schema(schema)
            .option("ignoreInvalidPartitionPaths", True)
            .parquet(*paths)
        )

    def commit(
        self, base_commit: Commit, batches: Sequence[Batch], epoch: int | None = None
    ) -> Commit:
        """Commit ``batches`` as the active set, failing if ``base_commit`` is no longer the latest commit."""
        if self.latest().version != base_commit.version:
            raise ConcurrentChangeError(
                f"{self.root} changed while this job ran. Run it again."
            )
        commit = Commit(
            base_commit.version + 1,
            list(batches),
            base_commit.epoch if epoch is None else epoch,
        )
        body = json.dumps(
            {**commit._asdict(), "batches": [batch._asdict() for batch in batches]}
        )
        self._commit_file(commit.version).write_text(body, replace=False)
        return commit

    def sweep(self) -> None:
        """Delete batches written by this instance that the latest commit does not reference."""
        active_names = {batch.name for batch in self.latest().batches}
        for folder in self._written:
            if folder.name not in active_names:
                folder.remove()
        self._written = [
            folder for folder in self._written if folder.name in active_names
        ]

    def retired(self) -> list[str]:
        """List obsolete batch folders. Deletion is left to a retention job because searches may still read them."""
        commit = self.latest()
        active_names = {batch.name for batch in commit.batches}
        in_progress_prefix = f"{commit.version + 1:010d}"
        names = SharedPath(self.spark, f"{self.root}/batches").names()
        return [
            f"{self.root}/batches/{name}"
            for name in names
            if name not in active_names and name < in_progress_prefix
        ]
