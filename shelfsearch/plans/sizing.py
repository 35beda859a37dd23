"""DataFrame size estimates for partitioning and broadcast decisions."""

import math

from pyspark.sql import DataFrame, SparkSession

from shelfsearch.plans.scratch import is_materialized, get_measured_size

BROADCAST_BYTES = 64 * 2**20
FULL_TASK_BYTES = 128 * 2**20
MIN_TASK_BYTES = 256 * 2**10
# Counting terms in hash tables takes many times the on-disk size of the text.
TEXT_TASK_BYTES = 8 * 2**20


def estimate_bytes(df: DataFrame) -> int:
    """Return the measured size of ``df`` if available, otherwise Spark's estimate (the file size, for a scan)."""
    if is_materialized(df):
        return get_measured_size(df).n_bytes
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame) -> int:
    """Return a partition count for ``df`` that uses every core, unless the partitions would be too small."""
    spark = df.sparkSession
    n_bytes = estimate_bytes(df)
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / MIN_TASK_BYTES)
    )
    return max(
        1,
        parallelism,
        min(get_shuffle_partitions(spark), math.ceil(n_bytes / FULL_TASK_BYTES)),
    )


def estimate_bounded_partition_count(
    df: DataFrame, task_bytes: int | None = None
) -> int:
    """Return ``estimate_partition_count``, raised so partitions fit in ``task_bytes`` for in-memory processing."""
    return max(
        estimate_partition_count(df),
        math.ceil(estimate_bytes(df) / (task_bytes or FULL_TASK_BYTES)),
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are unchanged."""
    if (
        estimate_bytes(df)
        >= FULL_TASK_BYTES * df.sparkSession.sparkContext.defaultParallelism
    ):
        return df
    n_partitions = estimate_partition_count(df)
    return df.repartition(n_partitions, key) if n_partitions > 1 else df


def fits_broadcast(materialized: DataFrame, times: int = 1) -> bool:
    """Check whether a materialized DataFrame's measured size, multiplied by ``times``, fits the broadcast limit.

    File sizes are unreliable here, because a well-compressed file can expand a thousandfold. Disabling Spark's
    automatic broadcast joins also disables these broadcasts.
    """
    is_enabled = not materialized.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        is_enabled
        and times * get_measured_size(materialized).n_bytes <= BROADCAST_BYTES
    )
