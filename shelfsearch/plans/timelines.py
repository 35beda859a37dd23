"""Sessionization, change detection and as-of joins over each visitor's events.

Logs can be heavily skewed towards one visitor, such as a shared gateway, so no window here covers all of a
visitor's rows. Rows are partitioned by visitor and a short time period, and only one summary per period is
compared across periods. The number of summaries is bounded by elapsed time, regardless of traffic.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsearch.functions.times import follows_within, micros, period_number

NEIGHBOUR_PERIOD = timedelta(minutes=5)


def merge_spans(
    spans: DataFrame, key: str, gap: timedelta, **aggregations: Callable[[str], Column]
) -> DataFrame:
    """Merge each key's spans (``started_at`` to ``ended_at``) that are at most ``gap`` apart.

    A single event is a zero-length span. ``aggregations`` maps each column to keep to an aggregate function
    that can be reapplied to its own partial results, such as ``sum``, ``min`` or ``max``.
    """
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items()),
    ]
    # Spans that start in the same period of length ``gap`` are at most ``gap`` apart, so pre-aggregate them.
    periods = spans.groupBy(key, period_number("started_at", gap).alias("period")).agg(
        *agg_exprs
    )
    window = Window.partitionBy(key).orderBy("period")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.withColumn(
            "after_gap",
            F.unix_micros("started_at") - F.unix_micros(max_previous_end) > micros(gap),
        )
        .withColumn("span_no", F.count_if("after_gap").over(window))
        .groupBy(key, "span_no")
        .agg(*agg_exprs)
        .drop("span_no")
    )


def find_value_changes(
    events: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    value_col: str,
    gap: timedelta,
) -> DataFrame:
    """Return ``(key, before, after)`` for consecutive events within ``gap`` whose ``value_col`` differs."""
    bucketed = events.select(
        key,
        period_number(time_col, NEIGHBOUR_PERIOD).alias("period"),
        F.struct(
            F.col(time_col).alias("at"), tiebreak_col, F.col(value_col).alias("value")
        ).alias("event"),
    )
    period_window = Window.partitionBy(key, "period").orderBy("event")
    within_period_pairs = bucketed.select(
        key, F.lag("event").over(period_window).alias("previous"), "event"
    )
    cross_period_pairs = (
        bucketed.groupBy(key, "period")
        .agg(F.min("event").alias("event"), F.max("event").alias("last"))
        .select(
            key,
            F.lag("last")
            .over(Window.partitionBy(key).orderBy("period"))
            .alias("previous"),
            "event",
        )
    )
    return (
        within_period_pairs.unionByName(cross_period_pairs)
        .filter(follows_within("previous.at", "event.at", gap))
        .select(
            key,
            F.col("previous.value").alias("before"),
            F.col("event.value").alias("after"),
        )
        .filter(F.col("before") != F.col("after"))
    )


def with_next_event(
    df: DataFrame, events: DataFrame, key: str, time_col: str, tolerance: timedelta
) -> DataFrame:
    """Add ``next``: the key's earliest event from the row's time to ``tolerance`` later, or null (forward as-of join).

    Both inputs must have ``time_col``. ``next`` is a struct of the time and the event's other columns, whose
    order breaks ties. Each event is replicated to its own period and the previous one, avoiding a pairwise join.
    """
    period = period_number(time_col, tolerance)
    payload_cols = [name for name in events.columns if name not in (key, time_col)]
    replicated_events = events.select(
        key,
        time_col,
        F.explode(F.array(period, period - 1)).alias("period"),
        F.struct(time_col, *payload_cols).alias("event"),
    )
    is_input_row = F.col("event").isNull()
    descending_window = Window.partitionBy(key, "period").orderBy(
        F.desc(time_col), is_input_row
    )
    next_event = F.min("event").over(
        descending_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn("period", period)
        .unionByName(replicated_events, allowMissingColumns=True)
        .withColumn("next", next_event)
        .filter(is_input_row)
        .select(
            *df.columns,
            F.when(
                follows_within(time_col, f"next.{time_col}", tolerance), F.col("next")
            ).alias("next"),
        )
    )
