"""Ranks, running sums and ordered lists within groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfsearch.plans.scratch import (
    materialize,
    materialize_with_metric,
    get_measured_size,
)
from shelfsearch.plans.sizing import (
    get_shuffle_partitions,
    estimate_bounded_partition_count,
)
from shelfsearch.session import override_settings

# Number of rows that one task can comfortably sort. Larger inputs are range-partitioned into slices.
SLICE_ROWS = 1_000_000

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
# Randomly sampled range bounds give very uneven slices, so oversample by this factor.
_RANGE_BOUNDS_PER_TASK = 8


def top_k(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000) Spark limits every group to ``k``
    rows in each task before the shuffle, so a huge group costs no more to rank than a small one.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("long")
    )


def materialize_top_k(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Materialize ``top_k``, applying the group limit before the shuffle for any ``k``."""
    spark = df.sparkSession
    with override_settings(
        spark,
        (
            {_WINDOW_GROUP_LIMIT_SETTING: str(k)}
            if k > int(spark.conf.get(_WINDOW_GROUP_LIMIT_SETTING))
            else {}
        ),
    ):
        return materialize(top_k(df, group_col, order_by, k))


def _assign_range_slices(df: DataFrame, place: Column) -> DataFrame:
    """Add ``_slice`` to the materialized ``df``: the number of sampled range bounds below the sort key ``place``.

    Slices are assigned by binary search, without a shuffle. The number of tasks limits the number of bounds.
    """
    n_rows = get_measured_size(df).n_rows
    n_bounds = _RANGE_BOUNDS_PER_TASK * min(
        math.ceil(n_rows / SLICE_ROWS), get_shuffle_partitions(df.sparkSession)
    )
    sampled = df.filter(
        F.pmod(F.xxhash64(place), F.lit(math.ceil(n_rows / n_bounds))) == 0
    )
    sorted_sample = sampled.agg(F.sort_array(F.collect_set(place)).alias("cuts"))
    bounds, n_sampled = materialize_with_metric(sorted_sample, F.max(F.size("cuts")))
    # Unroll the search: Spark compiles a projection per step, but would interpret a loop in a lambda for every row.
    df = df.withColumns({"_place": place, "_slice": F.lit(0)})
    for power in reversed(range(n_sampled.bit_length())):
        candidate_slice = F.col("_slice") + 2**power
        exceeds_bound = F.get(bounds.scalar(), candidate_slice - 1) < F.col("_place")
        df = df.withColumn(
            "_slice", F.when(exceeds_bound, candidate_slice).otherwise(F.col("_slice"))
        )
    return df.drop("_place")


def add_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    descending: bool = False,
    **values: Column,
) -> DataFrame:
    """Add a running sum of each non-negative value within its group. ``order_by`` must define a total order.

    Large inputs are summed in parallel slices, which are then offset by the totals of their group's preceding
    slices. Only a slice's first group can start in an earlier slice, so there is at most one offset per slice.
    """

    def build_window(
        partition_cols: Sequence[str], sort_cols: Sequence[Column | str], frame_end: int
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(F.desc if descending else F.asc, sort_cols)
        )
        return window.rowsBetween(Window.unboundedPreceding, frame_end)

    def build_sum_exprs(*partition_cols: str) -> dict[str, Column]:
        return {
            name: F.sum(value).over(build_window(partition_cols, order_by, 0))
            for name, value in values.items()
        }

    df = materialize(df)
    if get_measured_size(df).n_rows <= SLICE_ROWS:
        return df.withColumns(build_sum_exprs(*group_cols))

    slice_keys = ["_slice", *group_cols]
    slice_sums = materialize(
        _assign_range_slices(df, F.struct(*group_cols, *order_by)).withColumns(
            build_sum_exprs(*slice_keys)
        )
    )
    preceding = build_window(group_cols, ["_slice"], -1)
    offset = F.struct(*(F.sum(name).over(preceding).alias(name) for name in values))
    offsets = (
        slice_sums.groupBy(*slice_keys)
        .agg(*(F.max(name).alias(name) for name in values))
        .select(
            F.struct(*slice_keys).alias("_part"),
            F.when(F.count("*").over(preceding) > 0, offset).alias("_shift"),
        )
        .filter(F.col("_shift").isNotNull())
    )
    running_sums = (
        (F.col(name) + F.coalesce(F.col("_shift")[name], F.lit(0))).alias(name)
        for name in values
    )
    joined = slice_sums.withColumn("_part", F.struct(*slice_keys)).join(
        F.broadcast(offsets), "_part", "left"
    )
    return joined.select(*df.columns, *running_sums)


def concat_ordered_items(
    df: DataFrame,
    group_col: str,
    order_by: str,
    item: Column,
    separator: str,
    whole: bool = True,
) -> DataFrame:
    """Return ``n_items`` and ``items`` per group: every ``item`` joined by ``separator``, ascending by ``order_by``.

    A typical group needs one shuffle. Groups larger than ``SLICE_ROWS`` are sorted and formatted in parallel
    slices. If ``whole`` is true, the slices are then concatenated into one value, which like every Spark value must
    stay under 2 GB. Otherwise each slice is returned as a separate row.

    Rows are shuffled before they are formatted, into enough partitions that each can be sorted in memory.
    """

    def concat_chunks(chunks: DataFrame, *keys: str) -> DataFrame:
        sorted_items = F.sort_array(F.collect_list(F.struct(order_by, "items")))[
            "items"
        ]
        return chunks.groupBy(*keys).agg(
            F.min(order_by).alias(order_by),
            F.sum("n_items").alias("n_items"),
            F.array_join(sorted_items, separator).alias("items"),
        )

    def build_lists(subset: DataFrame, n_partitions: int, *keys: str) -> DataFrame:
        partitioned = subset.repartition(
            max(n_partitions, subset.sparkSession.sparkContext.defaultParallelism),
            *keys,
        )
        return concat_chunks(
            partitioned.withColumns({"n_items": F.lit(1), "items": item}), *keys
        )

    df = materialize(df)
    columns = [group_col, "n_items", "items"]
    if get_measured_size(df).n_rows <= SLICE_ROWS:
        return build_lists(df, estimate_bounded_partition_count(df), group_col).select(
            columns
        )

    large_groups = (
        df.groupBy(F.col(group_col).alias("_group"))
        .count()
        .filter(F.col("count") > SLICE_ROWS)
    )
    large_groups = F.broadcast(materialize(large_groups.select("_group")))
    is_large = F.col(group_col).eqNullSafe(F.col("_group"))
    small_lists = build_lists(
        df.join(large_groups, is_large, "left_anti"),
        estimate_bounded_partition_count(df),
        group_col,
    ).select(columns)
    large_df = materialize(df.join(large_groups, is_large, "left_semi"))
    if not get_measured_size(large_df).n_rows:
        return small_lists
    chunks = build_lists(
        _assign_range_slices(large_df, F.struct(group_col, order_by)),
        estimate_bounded_partition_count(large_df),
        group_col,
        "_slice",
    )
    return small_lists.union(
        (concat_chunks(chunks, group_col) if whole else chunks).select(columns)
    )
