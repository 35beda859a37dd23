"""Index maintenance jobs: add, upsert and remove documents, and merge indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch import cli
from shelfsearch.functions.text import document_name
from shelfsearch.operators import history
from shelfsearch.operators.indexing import (
    index_from_postings,
    compute_term_frequency,
    compute_term_stats,
    build_scan_index,
)
from shelfsearch.operators.scoring import score_documents, get_top_results
from shelfsearch.operators.search import compute_rank_changes
from shelfsearch.plans.scratch import materialize, create_scratch_folder
from shelfsearch.plans.sizing import TEXT_TASK_BYTES, estimate_bounded_partition_count
from shelfsearch.queries import sql
from shelfsearch.queries.inputs import (
    build_book_store,
    score_saved_queries,
    load_saved_query_terms,
    search_requests,
)
from shelfsearch.sources.index_text import parse_index_lines
from shelfsearch.sources.keyed import drop_layout_columns
from shelfsearch.sources.tables import read_table, table_path
from shelfsearch.store import uploads
from shelfsearch.store.index_store import IndexStore


def document_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the document name from each distinct upload path or URI."""
    paths = (
        read_table(spark, data_dir, "uploads")
        .select(F.col("file_path").alias("path"))
        .dropna()
        .distinct()
    )
    return paths.withColumn("doc", document_name("path"))


DOCUMENT_NAMES_SQL = f"""
SELECT DISTINCT file_path AS path, {sql.basename("file_path")} AS doc FROM uploads WHERE path IS NOT NULL"""


def reject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status each upload would get if added. This is a dry run: nothing is indexed or written."""
    incoming_uploads = read_table(spark, data_dir, "uploads")
    accepted_uploads = uploads.get_accepted_uploads(
        incoming_uploads, read_table(spark, data_dir, "books")
    )
    return uploads.get_upload_statuses(
        incoming_uploads, accepted_uploads.select("upload_id")
    )


UPLOAD_STATUSES_SQL = f"""
WITH {sql.ACCEPTED_UPLOADS_CTE}
SELECT DISTINCT upload_id, {sql.basename("file_path")} AS doc,
       CASE WHEN error_code <> 0 THEN 'failed' WHEN coalesce(doc, '') = '' THEN 'unnamed'
            WHEN upload_id IN (SELECT upload_id FROM accepted) THEN 'added' ELSE 'duplicate' END AS status
FROM uploads"""


def add_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add uploads to the book index, rejecting failed transfers and duplicate names, and report each one's status."""
    return uploads.add_uploads(
        build_book_store(spark, data_dir), read_table(spark, data_dir, "uploads")
    )


ADD_REPORT_SQL = f"""
WITH {sql.ACCEPTED_UPLOADS_CTE}, added AS (SELECT upload_id, len({sql.extract_terms("text")}) AS n_terms FROM accepted)
FROM ({UPLOAD_STATUSES_SQL}) LEFT JOIN added USING (upload_id)"""


def append_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add uploads to the book index and return the stored corpus used for snippets."""
    store = build_book_store(spark, data_dir)
    store.add(uploads.get_earliest_uploads(read_table(spark, data_dir, "uploads")))
    return drop_layout_columns(store.open().docs)


CORPUS_AFTER_ADD_SQL = f"WITH {sql.BOOKS_AND_UPLOADS_CTE} FROM docs"


def build_add_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three CLI commands on one store: index the books, add the uploads and run the saved queries."""
    work_dir = create_scratch_folder(spark, "modes")
    store_path = f"{work_dir}/store"
    pages_path = f"{work_dir}/pages"
    books_path, uploads_path, queries_path = (
        table_path(data_dir, name) for name in ("books", "uploads", "saved_queries")
    )
    cli.main(["build", "--store", store_path, "--table", books_path], spark)
    cli.main(
        [
            "add",
            "--store",
            store_path,
            "--uploads",
            uploads_path,
            "--report",
            f"{work_dir}/report",
        ],
        spark,
    )
    cli.main(
        [
            "search",
            "--store",
            store_path,
            "--queries",
            queries_path,
            "--output",
            pages_path,
        ],
        spark,
    )
    return spark.read.parquet(pages_path)


PAGES_AFTER_ADD_SQL = f"WITH {sql.BOOKS_AND_UPLOADS_CTE}, {sql.SAVED_QUERIES_CTE}, {sql.SEARCH_CTE}, {sql.PAGES_CTE} FROM pages"


def result_changes_after_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved query's rank changes after adding uploads, so stale published pages can be refreshed."""
    accepted_uploads = uploads.get_accepted_uploads(
        read_table(spark, data_dir, "uploads"), read_table(spark, data_dir, "books")
    )
    added_scores = score_documents(
        compute_term_frequency(accepted_uploads),
        load_saved_query_terms(spark, data_dir),
    )
    return compute_rank_changes(
        get_top_results(score_saved_queries(spark, data_dir)), added_scores
    )


PAGE_CHANGES_SQL = f"""
WITH {sql.BOOKS_AND_UPLOADS_CTE}, {sql.SAVED_QUERIES_CTE}, {sql.SEARCH_CTE},
old_pages AS (
    SELECT query_id, doc, row_number() OVER (PARTITION BY query_id ORDER BY rank) AS old_rank
    FROM ranked SEMI JOIN books USING (doc) QUALIFY old_rank <= 100)
SELECT query_id, doc, score, old_rank, CASE WHEN rank <= 100 THEN rank END AS new_rank
FROM ranked LEFT JOIN old_pages USING (query_id, doc) WHERE old_rank IS DISTINCT FROM new_rank"""


def replace_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert uploads by document name, purge the replaced versions, and report on every document in the store."""
    return uploads.upsert_uploads(
        build_book_store(spark, data_dir), read_table(spark, data_dir, "uploads")
    )


UPSERT_REPORT_SQL = f"""
WITH winners AS (
    SELECT upload_id, {sql.basename("file_path")} AS doc, text FROM uploads
    WHERE error_code = 0 AND doc <> '' QUALIFY row_number() OVER (PARTITION BY doc ORDER BY -upload_id) = 1),
docs AS (
    SELECT doc, upload_id, if(upload_id IS NULL, b.text, w.text) AS text,
           CASE WHEN upload_id IS NULL THEN 'kept' WHEN b.doc IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
    FROM books b FULL JOIN winners w USING (doc)),
{sql.DOCUMENT_LENGTHS_CTE}
SELECT doc, outcome, upload_id, n_terms, n_distinct FROM docs JOIN sizes USING (doc)"""


def remove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the books in ``removals``, purge their rows from the store's files, and return updated term statistics."""
    store = build_book_store(spark, data_dir)
    store.remove(read_table(spark, data_dir, "removals"))
    store.purge()
    return compute_term_stats(store.open().postings)


TERMS_AFTER_REMOVAL_SQL = f"""
WITH docs AS (FROM books ANTI JOIN removals USING (doc)), {sql.POSTINGS_CTE}, {sql.TERM_STATS_CTE} FROM totals"""


def merge_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the legacy collection's stored index into the book index and return the merged term statistics.

    On a document name conflict, the existing book's postings are kept. ``n_added`` is the number of
    newly added documents that contain the term.
    """
    legacy_store = IndexStore(spark, create_scratch_folder(spark, "store"))
    legacy_store.save(
        index_from_postings(
            parse_index_lines(read_table(spark, data_dir, "index_lines")).postings
        )
    )
    store = build_book_store(spark, data_dir)
    added_counts = (
        store.merge(legacy_store.open())
        .postings.groupBy("term")
        .agg(F.count("*").alias("n_added"))
    )
    return (
        compute_term_stats(store.open().postings)
        .join(added_counts, "term", "left")
        .fillna(0, ["n_added"])
    )


MERGED_TERMS_SQL = f"""
WITH {sql.BOOKS_CTE}, {sql.POSTINGS_CTE}, {sql.PARSED_INDEX_CTE}
SELECT term, count(*) AS df, sum(tf)::BIGINT AS cf, count(*) FILTER (came_in) AS n_added
FROM (SELECT *, false AS came_in FROM postings UNION ALL SELECT *, true FROM indexed ANTI JOIN books USING (doc))
GROUP BY term"""


def replay_site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each request as a point-in-time search, applying the uploads and removals up to its timestamp."""
    books = read_table(spark, data_dir, "books")
    incoming_uploads = read_table(spark, data_dir, "uploads")
    n_partitions = estimate_bounded_partition_count(
        books, TEXT_TASK_BYTES
    ) + estimate_bounded_partition_count(incoming_uploads, TEXT_TASK_BYTES)
    books = books.select("doc", "text")
    accepted_uploads = materialize(
        uploads.get_accepted_uploads(incoming_uploads, books)
    )
    docs = books.unionByName(
        accepted_uploads.withColumnRenamed("sent_at", "arrived_at"),
        allowMissingColumns=True,
    )
    validity_intervals = history.build_validity_intervals(
        docs.select("doc", "arrived_at"), read_table(spark, data_dir, "removals")
    )
    postings = build_scan_index(docs.repartition(n_partitions, "doc")).postings
    return history.search_as_of(
        postings,
        validity_intervals,
        search_requests(spark, data_dir),
        dealt_by_doc=True,
    )


PAST_ANSWERS_SQL = f"""
WITH {sql.BOOKS_AND_UPLOADS_CTE}, {sql.REQUESTED_QUERIES_CTE}, {sql.SEARCH_CTE},
arrivals AS (SELECT DISTINCT doc, sent_at FROM accepted JOIN uploads USING (upload_id)),
departures AS (
    SELECT doc, min(requested_at) AS left_at FROM removals LEFT JOIN arrivals USING (doc)
    WHERE coalesce(requested_at >= sent_at, true) GROUP BY doc),
found AS (
    SELECT request_id, count(*) AS n_hits, arg_min(doc, rank) AS top_doc, max(score) AS top_score
    FROM asked JOIN ranked USING (query_id) LEFT JOIN arrivals USING (doc) LEFT JOIN departures USING (doc)
    WHERE coalesce(sent_at <= requested_at, true) AND coalesce(requested_at < left_at, true) GROUP BY request_id)
SELECT request_id, coalesce(n_hits, 0) AS n_hits, top_doc, top_score FROM asked LEFT JOIN found USING (request_id)"""
