"""SparkSession helpers with defaults tuned for these jobs. The library also works with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if it introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share many generated classes, so caching them avoids recompilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "4096",
    "spark.sql.artifact.isolation.enabled": "false",
    # Clean up unreferenced checkpoints so they don't accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def get_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master, memory and shuffle partitions are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName("shelfsearch")
        .config(map={**DEFAULT_SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


@contextmanager
def override_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
