"""Ranked keyword search (OR semantics), as end-to-end jobs and individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch.operators import requests, scoring, snippets
from shelfsearch.operators import search as searching
from shelfsearch.operators.indexing import build_scan_index
from shelfsearch.plans.scratch import materialize, create_scratch_folder
from shelfsearch.plans.sizing import repartition_if_small
from shelfsearch.queries import inputs, sql
from shelfsearch.sources.keyed import lookup
from shelfsearch.sources.tables import read_books, read_table
from shelfsearch.store import serving

BOOK_QUERY = "Velun, TARNIS mokra dresk mokra"
BOOK_TERMS = ("velun", "tarnis", "mokra", "dresk")
LOOKUP_TERMS = ("mokra", "tarnis", "ul", "Dresk", "qqzzqx")
DOCUMENT_QUERY = "Tion, BLE ther"


def search(spark: SparkSession, data_dir: str, query: str = BOOK_QUERY) -> DataFrame:
    """Return the top 100 books for ``query`` from a stored index, with snippets for the top 3. Also writes JSON."""
    result_file = f"{create_scratch_folder(spark, 'search')}/results.json"
    return serving.publish_search(
        inputs.build_book_store(spark, data_dir), query, result_file
    ).drop("score_text")


SEARCH_SQL = f"""
WITH {sql.BOOKS_CTE}, {sql.build_single_query_cte(BOOK_QUERY)}, {sql.SEARCH_CTE}, {sql.PAGES_CTE}
SELECT rank, doc, score, context FROM pages"""


def search_verbatim(
    spark: SparkSession, data_dir: str, query: str = BOOK_QUERY
) -> DataFrame:
    """Run ``search`` without query normalization and with zero-padded scores. Also writes all hits as text."""
    output_dir = create_scratch_folder(spark, "search")
    store = inputs.build_book_store(spark, data_dir)
    return serving.publish_search(
        store,
        query,
        f"{output_dir}/results.json",
        normalize=False,
        scores_path=f"{output_dir}/scores",
    )


VERBATIM_SEARCH_SQL = f"""
WITH {sql.BOOKS_CTE}, queries AS (SELECT 1 AS query_id, {sql.tokens(repr(BOOK_QUERY))} AS words),
{sql.SEARCH_CTE}, {sql.PAGES_CTE}
SELECT rank, doc, score, {sql.SCORE_TEXT_EXPR} AS score_text, context FROM pages"""


def search_without_index(
    spark: SparkSession, data_dir: str, query: str = DOCUMENT_QUERY
) -> DataFrame:
    """Run ``search`` by scanning the text in the ``documents`` table, which has no stored index."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "doc", F.format_string("doc_%08d.txt", "doc_id")
    )
    return searching.search(
        build_scan_index(repartition_if_small(docs, "doc")), query
    ).page.drop("score_text")


DOCUMENT_SEARCH_SQL = f"""
WITH docs AS (SELECT printf('doc_%08d.txt', doc_id) AS doc, text FROM documents),
{sql.build_single_query_cte(DOCUMENT_QUERY)}, {sql.SEARCH_CTE}, {sql.PAGES_CTE}
SELECT rank, doc, score, context FROM pages"""


def batch_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved queries against a stored index in one job and return the written result table."""
    path = f"{create_scratch_folder(spark, 'search')}/pages"
    return serving.publish_batch(
        inputs.build_book_store(spark, data_dir),
        inputs.saved_queries(spark, data_dir),
        path,
    )


def top_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``batch_search`` result pages from raw text. Ranks 1 to 3 get a snippet; the rest get ''."""
    return searching.batch_search(
        build_scan_index(read_books(spark, data_dir)),
        inputs.saved_queries(spark, data_dir),
    )


SAVED_PAGES_SQL = f"WITH {sql.SAVED_SEARCH_CTE}, {sql.PAGES_CTE} FROM pages"


def answer_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each logged request in its match mode, write the results, and return its hit count and top hit."""
    index = inputs.build_book_store(spark, data_dir).open()
    path = create_scratch_folder(spark, "answers")
    requests.answer_requests(index, inputs.search_requests(spark, data_dir), path)
    return requests.read_summaries(spark, path)


REQUEST_ANSWERS_SQL = f"""
WITH {sql.BOOKS_CTE}, {sql.REQUESTED_QUERIES_CTE}, {sql.SEARCH_CTE}, {sql.PAGES_CTE},
counts AS (SELECT query_id, count(*) AS n_hits FROM scores GROUP BY ALL)
SELECT request_id, coalesce(n_hits, 0) AS n_hits, doc AS top_doc, score AS top_score, context
FROM asked LEFT JOIN counts USING (query_id) LEFT JOIN (FROM pages WHERE rank = 1) USING (query_id)"""


def compare_match_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare normalized and verbatim search results for each logged query text."""
    postings = inputs.load_postings_for_log(spark, data_dir)
    return requests.compare_match_modes(
        postings, inputs.search_requests(spark, data_dir)
    )


MATCH_MODE_COMPARISON_SQL = f"""
WITH {sql.BOOKS_CTE},
texts AS (
    SELECT query_text, row_number() OVER (ORDER BY query_text) AS n
    FROM (SELECT DISTINCT query_text FROM search_requests WHERE query_text IS NOT NULL)),
queries AS (
    SELECT n AS query_id, {sql.extract_terms("query_text")} AS words FROM texts
    UNION ALL SELECT -n, {sql.tokens("query_text")} FROM texts),
{sql.SEARCH_CTE},
compared AS (
    SELECT abs(query_id) AS n, count(*) FILTER (query_id > 0) AS normalized,
           count(*) FILTER (query_id < 0) AS verbatim,
           count(*) FILTER (rank <= 100) - count(DISTINCT doc) FILTER (rank <= 100) AS shared
    FROM ranked GROUP BY ALL)
SELECT query_text, coalesce(normalized, 0) AS normalized_hits, coalesce(verbatim, 0) AS verbatim_hits,
       coalesce(shared, 0) AS n_shared
FROM texts LEFT JOIN compared USING (n)"""


def term_lookup(
    spark: SparkSession, data_dir: str, terms: tuple[str, ...] = LOOKUP_TERMS
) -> DataFrame:
    """Look up the stored postings for ``terms`` by exact match, without normalization."""
    return lookup(
        inputs.build_book_store(spark, data_dir).open().postings, "term", terms
    )


TERM_LOOKUP_SQL = f"WITH {sql.BOOKS_CTE}, {sql.POSTINGS_CTE} FROM postings WHERE term IN {LOOKUP_TERMS}"


def query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each logged query's terms and their positions, keyed by request ID and including duplicate terms."""
    logged_queries = inputs.search_requests(spark, data_dir).select(
        F.col("request_id").alias("query_id"), "query_text"
    )
    return scoring.extract_query_terms(logged_queries.distinct())


QUERY_TERMS_SQL = f"""
WITH queries AS (SELECT DISTINCT request_id AS query_id, {sql.extract_terms("query_text")} AS words FROM search_requests),
{sql.QUERY_TERMS_CTE}
FROM qterms"""


def match_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved query term's contribution to each book's score."""
    matches = scoring.match_postings(
        inputs.load_search_postings(spark, data_dir),
        inputs.load_saved_query_terms(spark, data_dir),
    )
    return matches.select("query_id", "term_no", "term", "doc", "tf")


MATCHED_POSTINGS_SQL = f"""
WITH {sql.SAVED_SEARCH_CTE} SELECT query_id, term_no, term, doc, tf FROM qterms JOIN postings USING (term)"""


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all hits for each saved query."""
    return inputs.score_saved_queries(spark, data_dir)


SCORES_SQL = f"WITH {sql.SAVED_SEARCH_CTE} FROM scores"


def padded_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each hit's score as a string, zero-padded to the width of its query's maximum score."""
    return scoring.add_padded_scores(
        materialize(inputs.score_saved_queries(spark, data_dir))
    ).drop("score")


PADDED_SCORES_SQL = f"WITH {sql.SAVED_SEARCH_CTE} SELECT query_id, doc, {sql.SCORE_TEXT_EXPR} AS score_text FROM scores"


def top_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 hits for each saved query."""
    return scoring.get_top_results(inputs.score_saved_queries(spark, data_dir))


TOP_RESULTS_SQL = f"WITH {sql.SAVED_SEARCH_CTE} FROM ranked WHERE rank <= 100"


def rank_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hits for each saved query, with no page limit, and add zero-padded scores."""
    return scoring.add_padded_scores(
        scoring.rank_results(inputs.score_saved_queries(spark, data_dir))
    )


RANKED_RESULTS_SQL = f"WITH {sql.SAVED_SEARCH_CTE} SELECT *, {sql.SCORE_TEXT_EXPR} AS score_text FROM ranked"


def result_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved query's hit count, top score and that score's width in digits."""
    return scoring.compute_result_stats(
        inputs.score_saved_queries(spark, data_dir),
        inputs.saved_queries(spark, data_dir),
    )


RESULT_STATS_SQL = f"""
WITH {sql.SAVED_SEARCH_CTE}
SELECT query_id, count(doc) AS n_hits, max(score) AS top_score,
       coalesce(length(max(score)::VARCHAR), 0) AS score_width
FROM saved_queries LEFT JOIN scores USING (query_id) GROUP BY query_id"""


def fetch_top_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the full text of the top three books for each saved query."""
    top_hits = scoring.get_top_results(
        inputs.score_saved_queries(spark, data_dir), snippets.HITS_WITH_CONTEXT
    )
    return snippets.fetch_top_documents(top_hits, read_table(spark, data_dir, "books"))


TOP_DOCUMENTS_SQL = f"""
WITH {sql.SAVED_SEARCH_CTE} SELECT query_id, rank, doc, text FROM ranked JOIN docs USING (doc) WHERE rank <= 3"""


def matching_lines(
    spark: SparkSession, data_dir: str, terms: tuple[str, ...] = BOOK_TERMS
) -> DataFrame:
    """Return all lines containing any of ``terms``, flagging the first match in each book."""
    return snippets.find_matching_lines(read_books(spark, data_dir), terms)


MATCHING_LINES_SQL = f"""
WITH {sql.BOOKS_CTE}, {sql.LINES_CTE}
SELECT doc, line_no, line, line_no = min(line_no) OVER (PARTITION BY doc) AS is_first
FROM lines SEMI JOIN (FROM line_terms WHERE term IN {BOOK_TERMS}) USING (doc, line_no)"""


def first_matching_line(
    spark: SparkSession, data_dir: str, terms: tuple[str, ...] = BOOK_TERMS
) -> DataFrame:
    """Return the first line in each book that contains any of ``terms``."""
    return snippets.find_first_matching_line(read_books(spark, data_dir), terms)


FIRST_MATCHING_LINE_SQL = (
    f"SELECT doc, line_no, line AS context FROM ({MATCHING_LINES_SQL}) WHERE is_first"
)
