"""Incrementally maintained streaming tables that stay exact despite late or duplicate rows.

A watermark would drop late rows, and without one Spark's state store would grow unbounded on the executors.
Job state is therefore stored in Parquet alongside the results. Each micro-batch reads only the event-time
ranges it affects and writes only its changes. All tables are committed atomically with the epoch ID, which
makes a replay after a restart idempotent.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfsearch.functions.times import micros, utc_day
from shelfsearch.plans.scratch import materialize
from shelfsearch.store.commits import Batch, BatchFolder, Commit
from shelfsearch.streaming import runner

Reader = Callable[[str], DataFrame]
Update = Callable[[DataFrame, Reader], Mapping[str, DataFrame]]

# Spark's default Parquet timestamp encoding has no statistics, which prevents data skipping on time filters.
_TIMESTAMPS_WITH_STATISTICS = (
    "spark.sql.parquet.outputTimestampType",
    "TIMESTAMP_MICROS",
)
# Above this limit, time ranges are merged across the smallest gaps to keep the filter predicate short.
_MAX_TIME_RANGES = 16


class TableSpec(NamedTuple):
    """Specification of a table stored as a changelog.

    Files are sorted by ``sort_by`` to enable data skipping on that column. ``settle`` reduces any sequence of
    changes to their net effect; by default, rows are simply appended.
    """

    schema: str
    sort_by: str
    settle: Callable[[DataFrame], DataFrame] = lambda changes: changes


class LiveTables:
    """The tables and checkpoint of one streaming job, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, TableSpec]):
        self._folder = BatchFolder(spark, root)
        self._tables = tables

    def read(self, name: str) -> DataFrame:
        """Read table ``name`` as of the last committed micro-batch."""
        return self._settled(self._folder.latest().batches, name)

    def seed(self, initial_data: Mapping[str, DataFrame]) -> None:
        """Write the tables' initial rows, unless a commit already exists."""
        base = self._folder.latest()
        if not base.version:
            self._folder.commit(base, [self._write(base, initial_data)])

    def start(
        self, stream: DataFrame, update: Update, interval: str | None
    ) -> StreamingQuery:
        """Run ``update(batch_df, read_table)`` on each micro-batch and apply the per-table changes it returns."""
        # The stream runs in a cloned session, so the timestamp setting does not affect other jobs.
        stream_tables: LiveTables | None = None

        def process_batch(batch_df: DataFrame, epoch: int) -> None:
            nonlocal stream_tables
            if stream_tables is None:
                batch_df.sparkSession.conf.set(*_TIMESTAMPS_WITH_STATISTICS)
                stream_tables = LiveTables(
                    batch_df.sparkSession, self._folder.root, self._tables
                )
            stream_tables._apply(update, batch_df, epoch)

        return runner.start(
            stream, process_batch, f"{self._folder.root}/checkpoint", interval
        )

    def _apply(self, update: Update, batch_df: DataFrame, epoch: int) -> None:
        base = self._folder.latest()
        if epoch < base.epoch:
            raise RuntimeError(
                f"The checkpoint in {self._folder.root} is older than the tables beside it."
            )
        if epoch > base.epoch:
            changes = update(batch_df, lambda name: self._settled(base.batches, name))
            self._merge_recent(
                self._folder.commit(
                    base, [*base.batches, self._write(base, changes)], epoch
                )
            )
        else:
            # A stateful stream saves its state only when the micro-batch is evaluated, so force that on replay too.
            batch_df.write.format("noop").mode("append").save()

    def _settled(self, batches: Sequence[Batch], name: str) -> DataFrame:
        spec = self._tables[name]
        return spec.settle(self._folder.read(batches, name, spec.schema))

    def _write(
        self, base: Commit, changes: Mapping[str, DataFrame], level: int = 0
    ) -> Batch:
        batch = self._folder.new_batch(base, list(changes), level)
        for name, df in changes.items():
            df.sortWithinPartitions(self._tables[name].sort_by).write.parquet(
                self._folder.path(batch, name)
            )
        return batch

    def _merge_recent(self, base: Commit) -> None:
        if base.due_for_merge():
            self._folder.sweep()
        while batches := base.due_for_merge():
            merged = self._write(
                base,
                {name: self._settled(batches, name) for name in self._tables},
                batches[0].level + 1,
            )
            base = self._folder.commit(base, [*base.batches[: -len(batches)], merged])


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Sum ``sign`` (1 for an insert, -1 for a retraction) per distinct row, dropping rows that net to zero."""
    data_columns = [column for column in changes.columns if column != "sign"]
    return (
        changes.groupBy(*data_columns)
        .agg(F.sum("sign").cast("int").alias("sign"))
        .filter(F.col("sign") != 0)
    )


def build_signed_changes(inserted: DataFrame, retracted: DataFrame) -> DataFrame:
    """Combine inserted and retracted rows into the signed changelog that ``compute_net_changes`` expects."""
    return inserted.withColumn("sign", F.lit(1)).unionByName(
        retracted.withColumn("sign", F.lit(-1))
    )


class EventTimeRanges:
    """The event-time ranges covered by a micro-batch. A very late row adds only its own day."""

    def __init__(self, batch_df: DataFrame, time_col: str):
        per_day = batch_df.groupBy(F.unix_date(utc_day(time_col))).agg(
            F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
        )
        daily_bounds = sorted(per_day.collect())
        gaps = [
            (day - prev_day, day)
            for (prev_day, *_), (day, *_) in pairwise(daily_bounds)
            if day - prev_day > 1
        ]
        split_days = {day for _, day in nlargest(_MAX_TIME_RANGES - 1, gaps)}
        self._stretches: list[tuple[int, int]] = []
        for day, min_ts, max_ts in daily_bounds:
            extends_range = self._stretches and day not in split_days
            self._stretches.append(
                (self._stretches.pop()[0] if extends_range else min_ts, max_ts)
            )

    def select(
        self,
        df: DataFrame,
        start_col: str,
        end_col: str | None = None,
        margin: timedelta = timedelta(),
    ) -> DataFrame:
        """Return rows whose timestamp, or ``start_col`` to ``end_col`` interval, is within ``margin`` of a range."""
        overlap_conditions = (
            (
                F.col(end_col or start_col)
                >= F.timestamp_micros(F.lit(min_ts - micros(margin)))
            )
            & (F.col(start_col) <= F.timestamp_micros(F.lit(max_ts + micros(margin))))
            for min_ts, max_ts in self._stretches
        )
        return df.filter(reduce(or_, overlap_conditions, F.lit(False)))


def deduplicate_rows(batch_df: DataFrame, seen_df: DataFrame, id_col: str) -> DataFrame:
    """Return the distinct rows of ``batch_df`` whose ``id_col`` value is not in ``seen_df``.

    Duplicates have the same event time as the original, so ``seen_df`` need only cover the batch's ``EventTimeRanges``.
    """
    return materialize(batch_df.distinct().join(seen_df, id_col, "left_anti"))
