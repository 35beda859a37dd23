"""Shared launcher for the library's streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``handler(batch_df, epoch)`` per micro-batch. It must be idempotent, as the last batch may be replayed.

    With a trigger ``interval`` such as ``"1 minute"``, the query keeps running. Without one, it processes the
    available data and stops, and the next run with the same ``checkpoint`` resumes from there.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
