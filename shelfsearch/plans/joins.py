"""Equi-joins on skewed keys such as terms and queries, where a single value can dominate either side."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsearch.plans.ordering import add_running_sums
from shelfsearch.plans.scratch import (
    checkpoint,
    materialize,
    materialize_with_metric,
    get_measured_size,
)
from shelfsearch.plans.sizing import (
    BROADCAST_BYTES,
    fits_broadcast,
    get_shuffle_partitions,
)

# Salt buckets are hash-partitioned, so each must be much smaller than a task for the load to be balanced.
_SALT_BUCKETS_PER_TASK = 4
# Number of 64-bit words in the bitmap filter built from a side that is too large to broadcast.
_BITMAP_FILTER_WORDS = 2**21
# Maximum size of a run of rows repeating one value in ``large_value_join``, and the row size excluding that value.
_MAX_RUN_BYTES = 8 * 2**20
_ROW_BYTES = 64


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is small enough.

    Intended for joins on unique or nearly unique keys. Large DataFrames are shuffled as usual.
    """
    df = materialize(df)
    return F.broadcast(df) if fits_broadcast(df) else df


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join two DataFrames without sending all rows of a hot key to one task.

    ``right`` is materialized and measured. It is broadcast if small enough; otherwise ``salted_join`` is used.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    right = materialize(right)
    if fits_broadcast(right):
        return left.join(F.broadcast(right), on, how)
    return salted_join(left, right, on, spread_by, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join, salting hot keys to distribute each across many tasks.

    One extra pass over ``left`` finds the hot keys. Their rows are salted by the hash of ``spread_by``, and the
    matching rows of ``right`` are replicated to each salt bucket. Adaptive query execution alone is not enough: it
    detects skew from a task's input size, so it misses keys with high fan-out.
    """
    keys = [on] if isinstance(on, str) else on
    right = materialize(right)
    if how in ("inner", "left_semi"):
        left = apply_bitmap_filter(left, right, keys)
    return _join_with_salt(
        left,
        right,
        F.broadcast(_find_hot_keys(left, right, keys)),
        keys,
        spread_by,
        how,
    )


def large_value_join(
    left: DataFrame, right: DataFrame, keys: list[str], value_col: str, spread_by: str
) -> DataFrame:
    """Left join to a table with unique ``keys`` whose text ``value_col`` may be large and match many rows.

    A shuffle join in key order emits all copies of a value consecutively in one task. The file writer then runs out
    of memory, because it sizes its buffers from earlier rows. To avoid this, each key gets one salt bucket per few
    megabytes of output, and buckets are processed in random order. The values that need the most replication are
    broadcast instead of shuffled, up to the broadcast size limit, and their matching rows are salted individually.
    """
    right = materialize(right)
    widths = right.select(
        *keys, (F.zeroifnull(F.octet_length(value_col)) + _ROW_BYTES).alias("width")
    )
    n_buckets = F.least(
        F.ceil(F.col("count") * F.col("width") / _MAX_RUN_BYTES), "count"
    )
    hot = (
        left.groupBy(*keys)
        .count()
        .join(widths, keys)
        .withColumn("_shares", n_buckets)
        .filter(F.col("_shares") > 1)
    )
    hot = materialize(
        add_running_sums(
            hot, [], ["_shares", *keys], descending=True, so_far=F.col("width")
        )
    )
    fits = F.col("so_far") <= BROADCAST_BYTES
    broadcast_keys = F.broadcast(hot.filter(fits).select(keys))
    broadcast_values = right.join(broadcast_keys, keys, "left_semi").withColumnRenamed(
        value_col, "_bypassing"
    )
    hot = F.broadcast(
        hot.select(
            *keys,
            F.when(fits, F.col("count")).otherwise(F.col("_shares")).alias("_shares")
        )
    )
    joined = _join_with_salt(
        left,
        right.join(broadcast_keys, keys, "left_anti"),
        hot,
        keys,
        spread_by,
        "left",
        scatter=True,
    )
    joined = joined.join(F.broadcast(broadcast_values), keys, "left")
    return joined.withColumn(value_col, F.coalesce(value_col, "_bypassing")).drop(
        "_bypassing"
    )


def prepare_repeated_join(
    left: DataFrame, on: str, spread_by: str, times: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that runs a skew-aware left join of ``left`` with a table that has unique keys.

    ``times`` is the number of tables to be joined. They share one broadcast budget, and hot keys are computed once.
    """
    left = materialize(left)

    @cache
    def get_hot_keys() -> DataFrame:
        return F.broadcast(
            materialize(_find_hot_keys(left, left.select(on).limit(0), [on]))
        )

    def join(right: DataFrame) -> DataFrame:
        right = materialize(right)
        if fits_broadcast(right, times):
            return left.join(F.broadcast(right), on, "left")
        return _join_with_salt(left, right, get_hot_keys(), [on], spread_by, "left")

    return join


def _join_with_salt(
    left: DataFrame,
    right: DataFrame,
    hot: DataFrame,
    keys: list[str],
    spread_by: str,
    how: str,
    scatter: bool = False,
) -> DataFrame:
    """Run a sort-merge join, splitting each ``hot`` key into the number of salt buckets given by ``_shares``."""
    n_buckets = F.coalesce("_shares", F.lit(1))
    # Rows with a null join key never match, so they can go to any partition.
    has_null_key = F.array_contains(F.array(*map(F.isnull, keys)), True)
    salt = F.when(has_null_key, F.xxhash64(spread_by)).otherwise(
        F.pmod(F.xxhash64(spread_by), n_buckets)
    )
    salted = left.join(hot, keys, "left").withColumn("_salt", salt)
    replicated = right.join(hot, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    on = [*keys, "_salt"]
    if scatter:
        salted, replicated = (
            side.withColumn("_salt", _hash_keys(on)) for side in (salted, replicated)
        )
        on = ["_salt", *keys]
    return (
        salted.drop("_shares")
        .join(replicated.drop("_shares").hint("merge"), on, how)
        .drop("_salt")
    )


def fanout_join(
    left: DataFrame, right: DataFrame, on: str, spread_by: str
) -> DataFrame:
    """Run an inner ``skew_aware_join`` where few ``left`` rows match, but each matches many ``right`` rows.

    If ``right`` can be broadcast, the matching rows are repartitioned by ``spread_by`` before the fan-out. Each
    row is then shuffled once, hot keys are distributed across all tasks, and grouping the result by ``spread_by``
    and other columns needs no further shuffle.
    """
    right = materialize(right)
    if fits_broadcast(right):
        left = left.join(F.broadcast(right), on, "left_semi").repartition(spread_by)
    return skew_aware_join(left, right, on, spread_by)


def _hash_keys(keys: list[str]) -> Column:
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))


def apply_bitmap_filter(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Drop most ``left`` rows with no match in the materialized ``right``, using a fixed-size bitmap of key hashes."""
    if get_measured_size(right).n_rows >= 64 * _BITMAP_FILTER_WORDS:
        return left
    key_hash = _hash_keys(keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap = right.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return left.join(F.broadcast(checkpoint(bitmap)), is_set, "left_semi")


def _find_hot_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys that need more than one salt bucket. There are always fewer such keys than buckets."""
    left_counts = left.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    right_counts = right.groupBy(*keys).agg(F.count("*").alias("n_other"))
    cost = F.col("n_rows").cast("double") * F.coalesce("n_other", F.lit(1))
    key_costs = left_counts.join(right_counts, keys, "left").select(
        *keys, "n_rows", cost.alias("work")
    )
    key_costs, total_cost = materialize_with_metric(key_costs, F.sum("work"))
    cost_per_bucket = max(
        1.0,
        total_cost
        / (_SALT_BUCKETS_PER_TASK * get_shuffle_partitions(left.sparkSession)),
    )
    n_buckets = F.least(F.ceil(F.col("work") / cost_per_bucket), "n_rows")
    return key_costs.filter(F.col("work") > cost_per_bucket).select(
        *keys, n_buckets.alias("_shares")
    )
