"""Hash-bucketed Parquet tables that support key lookups without a full scan.

Rows are partitioned into ``_buckets=N/_bucket=K``, where ``K = crc32(key) mod N``, and sorted by key within each
file. Lookups use partition pruning to skip buckets and Parquet statistics to skip pages.
Because ``N`` is part of the partition path, tables written with different bucket counts can be read together.
"""

from collections.abc import Iterable
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch.plans.joins import skew_aware_join
from shelfsearch.plans.scratch import is_materialized, materialize, get_measured_size
from shelfsearch.plans.sizing import estimate_partition_count
from shelfsearch.sources.files import list_input_files

MAX_BUCKETS = 4096
MAX_LITERAL_KEYS = 1000
MAX_LITERAL_BYTES = 2**20
ROWS_PER_PAGE = 2000
LAYOUT_COLUMNS = ("_buckets", "_bucket")
LAYOUT_SCHEMA = "_buckets int, _bucket int"

# With one shuffle partition per bucket, hash collisions would unbalance the tasks. Spark drops empty partitions.
_PARTITIONS_PER_BUCKET = 7


def write_keyed(
    rows: DataFrame, path: str, key: str, buckets: int | None = None
) -> None:
    """Write ``rows`` bucketed and sorted by the string column ``key``, overwriting existing output.

    The rebalance hint lets Spark split the bucket of a hot key across multiple tasks and files.
    """
    buckets = min(buckets or estimate_partition_count(rows), MAX_BUCKETS)
    (
        rows.withColumn(
            "_bucket", (F.crc32(F.col(key).cast("binary")) % buckets).cast("int")
        )
        .hint("rebalance", _PARTITIONS_PER_BUCKET * buckets, "_bucket")
        .withColumn("_buckets", F.lit(buckets))
        .sortWithinPartitions(*LAYOUT_COLUMNS, key)
        .write.option("parquet.page.row.count.limit", ROWS_PER_PAGE)
        .parquet(path, mode="overwrite", partitionBy=list(LAYOUT_COLUMNS))
    )


def read_keyed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table written by ``write_keyed``, including the layout columns that ``lookup`` uses for pruning."""
    return spark.read.schema(f"{schema}, {LAYOUT_SCHEMA}").parquet(path)


def _is_keyed(table: DataFrame) -> bool:
    return set(LAYOUT_COLUMNS) <= set(table.columns)


def drop_layout_columns(table: DataFrame) -> DataFrame:
    """Drop the bucket partition columns from ``table``."""
    return table.drop(*LAYOUT_COLUMNS)


def lookup(table: DataFrame, key: str, lookup_keys: Iterable[str]) -> DataFrame:
    """Filter any table to rows whose ``key`` is in ``lookup_keys``, pruning partitions if the table is keyed."""
    encoded_keys = sorted({value.encode() for value in lookup_keys})
    if not encoded_keys:
        return drop_layout_columns(table).limit(0)
    if _is_keyed(table):
        bucket_exprs = ", ".join(f"{crc32(value)} % _buckets" for value in encoded_keys)
        table = table.filter(f"_bucket IN ({bucket_exprs})")
    # Hex literals need no escaping, so they are safe for arbitrary user input.
    literals = ", ".join(f"string(X'{value.hex()}')" for value in encoded_keys)
    return drop_layout_columns(table).filter(f"{key} IN ({literals})")


def lookup_table(table: DataFrame, key: str, lookup_keys: DataFrame) -> DataFrame:
    """Filter a documents or postings table to rows whose ``key`` appears in ``lookup_keys``.

    Small key sets are pushed down as a scan filter. Larger ones are semi-joined against only the matching buckets.
    """
    keys = _get_distinct_keys(lookup_keys, key)
    if isinstance(keys, set):
        return lookup(table, key, keys)
    return skew_aware_join(
        _prune_by_bucket_and_range(table, key, keys),
        keys,
        key,
        spread_by="doc",
        how="left_semi",
    )


def prune_by_keys(table: DataFrame, key: str, lookup_keys: DataFrame) -> DataFrame:
    """Return a superset of the ``lookup_table`` rows, for callers that join with ``lookup_keys`` themselves."""
    if not _is_keyed(table):
        return table
    keys = _get_distinct_keys(lookup_keys, key)
    return (
        lookup(table, key, keys)
        if isinstance(keys, set)
        else _prune_by_bucket_and_range(table, key, keys)
    )


def _prune_by_bucket_and_range(
    table: DataFrame, key: str, keys: DataFrame
) -> DataFrame:
    """Prune the scan of ``table`` for a large set of ``keys``, collecting only their buckets and min/max values."""
    if not _is_keyed(table):
        return table
    path_bucket_count = F.regexp_extract(
        "path", r"/_buckets=(\d+)/_bucket=\d+/[^/]*\z", 1
    ).try_cast("int")
    bucket_counts = [
        count
        for (count,) in list_input_files(table)
        .select(path_bucket_count)
        .dropna()
        .distinct()
        .collect()
    ]
    key_hash = F.crc32(F.col(key).cast("binary"))
    partition_ids = F.transform(
        F.lit(bucket_counts).cast("array<int>"),
        lambda count: count * MAX_BUCKETS + key_hash % count,
    )
    key_partitions = keys.select(key, F.explode(partition_ids).alias("folder"))
    target_partitions, min_key, max_key = key_partitions.agg(
        F.collect_set("folder"), F.min(key), F.max(key)
    ).first()
    partition_filter = f"_buckets * {MAX_BUCKETS} + _bucket IN ({', '.join(map(str, target_partitions)) or 'NULL'})"
    return drop_layout_columns(table.filter(partition_filter)).filter(
        F.col(key).between(min_key, max_key)
    )


def _get_distinct_keys(lookup_keys: DataFrame, key: str) -> set[str] | DataFrame:
    """Return the distinct keys as a set if small enough to inline, otherwise as a materialized DataFrame."""
    if (
        _is_small(lookup_keys)
        and len(values := _collect_keys(lookup_keys, key)) <= MAX_LITERAL_KEYS
    ):
        return values
    keys = materialize(lookup_keys.select(key).distinct())
    return (
        _collect_keys(keys, key)
        if _is_small(keys) and get_measured_size(keys).n_rows <= MAX_LITERAL_KEYS
        else keys
    )


def _is_small(rows: DataFrame) -> bool:
    return (
        is_materialized(rows) and get_measured_size(rows).n_bytes <= MAX_LITERAL_BYTES
    )


def _collect_keys(rows: DataFrame, key: str) -> set[str]:
    return {value for (value,) in rows.select(key).dropna().collect()}
