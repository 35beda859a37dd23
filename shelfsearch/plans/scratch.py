"""Intermediate results stored in the cluster's shared checkpoint folder, so they survive executor loss."""

import tempfile
import time
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from shelfsearch.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_BYTES_PER_VALUE = 16
_OBSERVATION_WAIT_SECONDS = 30


class SizeStats(NamedTuple):
    """Row count and uncompressed in-memory size of a DataFrame."""

    n_rows: int
    n_bytes: int


_size_cache: WeakKeyDictionary[DataFrame, SizeStats] = WeakKeyDictionary()


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If none is configured, only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(
            configured_dir
            or _create_app_scoped_folder(
                spark, f"file:{tempfile.gettempdir()}", "shelfsearch"
            )
        )
    return sc.getCheckpointDir()


def _create_app_scoped_folder(spark: SparkSession, parent: str, label: str) -> str:
    folder = ManagedFolder(spark, parent, label)
    folder.remove_at_exit()
    return folder.location


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder that is removed when the application exits."""
    return _create_app_scoped_folder(spark, _get_checkpoint_root(spark), label)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new shared folder and remove it when the context exits."""
    folder = ManagedFolder(spark, _get_checkpoint_root(spark), label)
    try:
        yield folder.location
    finally:
        folder.remove()


def write_scratch_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back. Unlike ``checkpoint`` this resets size estimates."""
    path = f"{create_scratch_folder(rows.sparkSession, 'table')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating their lineage."""
    _get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and measure their size in the same pass, unless they are already materialized."""
    return (
        rows
        if is_materialized(rows)
        else materialize_with_metric(rows, F.count("*"))[0]
    )


def materialize_with_metric(
    rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, int | float]:
    """Materialize ``rows`` and compute one numeric aggregate in the same pass (0 if it is null)."""
    row_bytes = " + ".join(
        _build_size_expr(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    observation = Observation()
    metrics = (
        F.expr("count(*) AS n_rows"),
        F.expr(f"sum({row_bytes}) AS n_bytes"),
        aggregate.alias("value"),
    )
    checkpointed = checkpoint(rows.observe(observation, *metrics))
    results = (
        observation.get.values()
        if _wait_for_observation(observation)
        else checkpointed.agg(*metrics).first()
    )
    n_rows, n_bytes, value = (result or 0 for result in results)
    _size_cache[checkpointed] = SizeStats(n_rows, n_bytes)
    return checkpointed, value


def _wait_for_observation(observation: Observation) -> bool:
    """Poll for observed metrics until the timeout. They arrive as an event, which a very busy application may drop."""
    future = observation._jo.future()
    deadline = time.monotonic() + _OBSERVATION_WAIT_SECONDS
    while time.monotonic() < deadline:
        if future.isCompleted():
            return True
        time.sleep(0.005)
    return False


def is_materialized(rows: DataFrame) -> bool:
    """Check whether this exact DataFrame was returned by ``materialize``."""
    return rows in _size_cache


def get_measured_size(materialized: DataFrame) -> SizeStats:
    """Return the measured size of a DataFrame returned by ``materialize``."""
    return _size_cache[materialized]


def _build_size_expr(expr: str, kind: DataType) -> str:
    """Build a SQL expression for the in-memory size of ``expr`` in bytes."""
    parts = []
    if isinstance(kind, (StringType, BinaryType)):
        parts = [f"coalesce(octet_length({expr}), 0)"]
    elif isinstance(kind, StructType):
        parts = [
            _build_size_expr(f"{expr}.`{field.name}`", field.dataType) for field in kind
        ]
    elif isinstance(kind, MapType):
        accessors = {"map_keys": kind.keyType, "map_values": kind.valueType}
        parts = [
            _build_size_expr(f"{accessor}({expr})", ArrayType(dtype))
            for accessor, dtype in accessors.items()
        ]
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        parts = [f"coalesce(8L * array_size({expr}), 0)"]
    elif isinstance(kind, ArrayType):
        parts = [
            f"coalesce(aggregate({expr}, 0L, (n, item) -> n + {_build_size_expr('item', kind.elementType)}), 0)"
        ]
    elif not isinstance(kind, AtomicType):
        raise TypeError(f"Cannot measure values of type {kind.simpleString()}.")
    return " + ".join([f"{_BYTES_PER_VALUE}L", *parts])
