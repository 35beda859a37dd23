"""Explicit schemas and readers for the site's raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfsearch.plans.sizing import repartition_if_small

SCHEMAS = {
    "books": "doc string, text string, account string, modified_at timestamp, shelf string",
    "uploads": (
        "upload_id long, sent_at timestamp, visitor_id long, file_path string, content_type string, "
        "error_code int, text string"
    ),
    "removals": "doc string, requested_at timestamp",
    "saved_queries": "query_id long, query_text string",
    "judgments": "query_id long, doc string, grade int",
    "search_requests": (
        "request_id long, requested_at timestamp, visitor_id long, match_mode string, query_text string"
    ),
    "keystrokes": "keystroke_id long, typed_at timestamp, visitor_id long, prefix string",
    "result_opens": (
        "open_id long, opened_at timestamp, visitor_id long, request_id long, doc string, hit_rank int"
    ),
    "index_lines": "source_file string, line string",
    "count_lines": "source_file string, line string",
    "result_files": "file_id long, body string",
    "suggestion_replies": "reply_id long, prefix string, body string",
    "documents": "doc_id long, text string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the table's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``table_name`` from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``books`` table, repartitioning small inputs to parallelize text processing."""
    return repartition_if_small(read_table(spark, data_dir, "books"), "doc")


def stream_table(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows of ``table_name`` from the Parquet files arriving in ``landing_dir``.

    Each micro-batch processes all pending files, or at most the oldest ``files_per_batch`` if set.
    """
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**rate_limit_options)
        .parquet(landing_dir)
    )
