"""Validate, deduplicate and ingest uploads into the index store, and report the status of each."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsearch.functions.text import WHITESPACE_PATTERN, document_name
from shelfsearch.operators.indexing import compute_all_document_lengths
from shelfsearch.plans.scratch import materialize
from shelfsearch.sources.keyed import lookup_table
from shelfsearch.store.index_store import IndexStore

TRANSFER_OK = 0


def _filter_valid_uploads(uploads: DataFrame) -> DataFrame:
    named_uploads = uploads.withColumn("doc", document_name("file_path"))
    return named_uploads.filter(
        (F.col("error_code") == TRANSFER_OK) & (F.col("doc") != "")
    )


def get_earliest_uploads(uploads: DataFrame) -> DataFrame:
    """Return ``(doc, upload_id, sent_at, text)`` for the earliest valid upload of each document name.

    Partial aggregation keeps one upload per name in each task before the shuffle, so hot keys do not cause skew.
    """
    earliest_values = (
        F.min_by(column, "upload_id").alias(column)
        for column in ("upload_id", "sent_at", "text")
    )
    return _filter_valid_uploads(uploads).groupBy("doc").agg(*earliest_values)


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return ``(doc, upload_id, text)`` for the latest valid upload of each document name."""
    return (
        _filter_valid_uploads(uploads)
        .groupBy("doc")
        .agg(
            F.max("upload_id").alias("upload_id"),
            F.max_by("text", "upload_id").alias("text"),
        )
    )


def get_accepted_uploads(uploads: DataFrame, *corpora: DataFrame) -> DataFrame:
    """Return the rows of ``get_earliest_uploads`` whose names do not exist in any of ``corpora``."""
    names = materialize(_filter_valid_uploads(uploads).select("doc").distinct())
    existing_names = reduce(
        DataFrame.union,
        (lookup_table(docs, "doc", names).select("doc") for docs in corpora),
    )
    return get_earliest_uploads(uploads).join(existing_names, "doc", "left_anti")


def get_upload_statuses(uploads: DataFrame, added: DataFrame) -> DataFrame:
    """Return ``(upload_id, doc, status)`` for each upload, followed by the remaining columns of ``added``.

    ``status`` is ``failed`` for a transfer error, ``unnamed`` for a missing file name, ``duplicate`` if the
    corpus or an earlier upload has the name, and otherwise ``added``. Only names are compared, never content.
    """
    status = (
        F.when(F.col("error_code") != TRANSFER_OK, "failed")
        .when(F.coalesce("doc", F.lit("")) == "", "unnamed")
        .when(F.col("is_added"), "added")
        .otherwise("duplicate")
    )
    return (
        uploads.select(
            "upload_id", document_name("file_path").alias("doc"), "error_code"
        )
        .distinct()
        .join(added.withColumn("is_added", F.lit(True)), "upload_id", "left")
        .select(
            "upload_id", "doc", status.alias("status"), *added.drop("upload_id").columns
        )
    )


def add_uploads(
    store: IndexStore, uploads: DataFrame, exportable_names: bool = False
) -> DataFrame:
    """Add uploads to an existing index and return their statuses (see ``get_upload_statuses``).

    Added uploads also have ``n_terms``, their number of indexed term occurrences. If ``exportable_names`` is
    set, names that the text index format cannot represent are rejected as ``white_space_in_name``.
    """
    is_rejected = F.lit(exportable_names) & F.col("doc").rlike(WHITESPACE_PATTERN)
    candidates = get_earliest_uploads(uploads).filter(~is_rejected)
    added = compute_all_document_lengths(store.add(candidates)).join(
        candidates.select("doc", "upload_id"), "doc"
    )
    status = F.when(
        is_rejected & (F.col("status") != "failed"), "white_space_in_name"
    ).otherwise(F.col("status"))
    return get_upload_statuses(
        uploads, added.select("upload_id", "n_terms")
    ).withColumn("status", status)


def upsert_uploads(store: IndexStore, uploads: DataFrame) -> DataFrame:
    """Upsert the latest valid upload of each document name, then purge the replaced texts.

    Returns ``(doc, outcome, upload_id, n_terms, n_distinct)`` for every document in the resulting store, where
    ``outcome`` is ``kept``, ``replaced`` or ``inserted``.
    """
    existing_names = materialize(
        store.open().docs.select("doc", F.lit(True).alias("was_stored"))
    )
    latest_uploads = get_latest_uploads(uploads)
    store.replace(latest_uploads)
    store.purge()
    outcome = (
        F.when(F.col("upload_id").isNull(), "kept")
        .when(F.col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    return (
        compute_all_document_lengths(store.open())
        .join(latest_uploads.select("doc", "upload_id"), "doc", "left")
        .join(existing_names, "doc", "left")
        .select("doc", outcome.alias("outcome"), "upload_id", "n_terms", "n_distinct")
    )
