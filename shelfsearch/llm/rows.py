"""Filter documents using keep flags computed on a narrow projection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsearch.plans.joins import broadcast_if_small
from shelfsearch.plans.scratch import materialize_with_metric

ROW_KEY_TYPE = "struct<doc_id: long, content: long>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit("")).alias("text")


def decodable_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 sequences replaced by U+FFFD so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def text_bytes() -> Column:
    """Return ``text_or_empty`` as UTF-8 bytes."""
    return text_or_empty().cast("binary").alias("text")


def row_key(*content_cols: str) -> Column:
    """Build a compact row key from ``doc_id`` and a hash of ``content_cols``, since ids may be duplicated or null."""
    fields = F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(
        *content_cols
    ).alias("content")
    return F.struct(*fields).alias("row_key")


def filter_kept_rows(docs: DataFrame, key: Column, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as kept in ``keep_flags``, preserving all columns.

    ``keep_flags`` has one ``(row_key, kept)`` row per document. If rows share a key and only some are kept, they
    are deduplicated to the row that sorts first when cast to a string.
    """
    key_flags = keep_flags.groupBy("row_key").agg(
        F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay")
    )
    drop_keys, n_dedup_keys = materialize_with_metric(
        key_flags.filter(~F.col("all_stay")).drop("all_stay"), F.count_if("one_stays")
    )
    rows = docs.select(F.struct("*").alias("row"), key)
    kept_rows = rows.join(broadcast_if_small(drop_keys), "row_key", "left_anti")
    if n_dedup_keys:
        duplicates = rows.join(
            broadcast_if_small(drop_keys.filter("one_stays")), "row_key", "left_semi"
        )
        first_row = F.min_by("row", F.col("row").cast("string")).alias("row")
        kept_rows = kept_rows.unionByName(duplicates.groupBy("row_key").agg(first_row))
    return kept_rows.select("row.*")
