"""Streaming jobs for uploads. Uploads are deduplicated by document name, keeping the first valid one to arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfsearch.operators.indexing import (
    Index,
    compute_term_frequency,
    compute_term_stats,
)
from shelfsearch.operators.scoring import match_postings, extract_query_terms
from shelfsearch.operators.snippets import (
    fetch_context_lines,
    find_first_line_numbers,
    with_contexts,
)
from shelfsearch.plans.scratch import materialize
from shelfsearch.sources.folders import stream_documents
from shelfsearch.store.index_store import IndexStore
from shelfsearch.store.uploads import get_accepted_uploads, get_earliest_uploads
from shelfsearch.streaming import runner
from shelfsearch.streaming.live_tables import LiveTables, Reader, TableSpec


def index_uploads(
    uploads: DataFrame, store: IndexStore, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Add a stream of uploads to an existing index, skipping failed transfers and names that already exist."""
    return _start_indexing_stream(
        uploads, get_earliest_uploads, store, checkpoint, interval
    )


def index_files(
    drop_folder: str, store: IndexStore, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Add text files moved into ``drop_folder`` to an existing index, skipping names that already exist."""
    files = stream_documents(store.folder.spark, drop_folder)
    return _start_indexing_stream(files, lambda docs: docs, store, checkpoint, interval)


def _start_indexing_stream(
    stream: DataFrame,
    to_docs: Callable[[DataFrame], DataFrame],
    store: IndexStore,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Index each micro-batch into ``store``. Replays are idempotent because existing names are skipped."""
    store.current()
    return runner.start(
        stream,
        lambda batch_df, _epoch: store.add(to_docs(batch_df)),
        checkpoint,
        interval,
    )


_ACCEPTED_NAMES_TABLE = TableSpec("doc string", "doc")
_ALERT_TABLES = {
    "names": _ACCEPTED_NAMES_TABLE,
    "alerts": TableSpec(
        "query_id long, upload_id long, doc string, score long, context string",
        "query_id",
    ),
}


def raise_alerts(
    uploads: DataFrame,
    docs: DataFrame,
    queries: DataFrame,
    root: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Record an alert under ``root`` whenever an upload with a new document name matches a saved query."""
    query_terms = extract_query_terms(queries)

    def update(batch_df: DataFrame, read_table: Reader) -> dict[str, DataFrame]:
        accepted = materialize(
            get_accepted_uploads(batch_df, docs, read_table("names"))
        )
        matches = materialize(
            match_postings(compute_term_frequency(accepted), query_terms)
        )
        hits = materialize(
            matches.groupBy("query_id", "doc")
            .agg(F.sum("tf").alias("score"))
            .join(find_first_line_numbers(matches, accepted), ["query_id", "doc"])
            .join(accepted, "doc")
            .select("query_id", "upload_id", "doc", "score", "line_no")
        )
        alerts = with_contexts(hits, fetch_context_lines(hits, accepted))
        return {"names": accepted.select("doc"), "alerts": alerts}

    return LiveTables(uploads.sparkSession, root, _ALERT_TABLES).start(
        uploads, update, interval
    )


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Read ``(query_id, upload_id, doc, score, context)`` for the alerts raised so far."""
    return LiveTables(spark, root, _ALERT_TABLES).read("alerts")


def _aggregate_term_counts(changes: DataFrame) -> DataFrame:
    """Sum the counts for each term. ``first_upload_id`` is null for terms in the initial corpus."""
    first_upload_id = F.when(
        F.every(F.isnotnull("first_upload_id")), F.min("first_upload_id")
    )
    return changes.groupBy("term").agg(
        F.sum("df").alias("df"),
        F.sum("cf").alias("cf"),
        first_upload_id.alias("first_upload_id"),
    )


_DICTIONARY_TABLES = {
    "names": _ACCEPTED_NAMES_TABLE,
    "terms": TableSpec(
        "term string, df long, cf long, first_upload_id long",
        "term",
        _aggregate_term_counts,
    ),
}


def track_dictionary(
    uploads: DataFrame, index: Index, root: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a term dictionary under ``root`` as uploads arrive. The first run seeds it from ``index``."""
    tables = LiveTables(uploads.sparkSession, root, _DICTIONARY_TABLES)
    tables.seed(
        {
            "terms": compute_term_stats(index.postings).withColumn(
                "first_upload_id", F.lit(None).cast("long")
            )
        }
    )

    def update(batch_df: DataFrame, read_table: Reader) -> dict[str, DataFrame]:
        accepted = materialize(
            get_accepted_uploads(batch_df, index.docs, read_table("names"))
        )
        postings = compute_term_frequency(accepted).join(
            accepted.select("doc", "upload_id"), "doc"
        )
        counts = postings.withColumn("df", F.lit(1)).withColumnsRenamed(
            {"tf": "cf", "upload_id": "first_upload_id"}
        )
        return {
            "names": accepted.select("doc"),
            "terms": _aggregate_term_counts(counts),
        }

    return tables.start(uploads, update, interval)


def read_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Read ``(term, df, cf, first_upload_id)`` for the corpus and the uploads accepted so far."""
    return LiveTables(spark, root, _DICTIONARY_TABLES).read("terms")
