"""Import and export jobs for indexes, results and suggestions in text, JSON and XML formats."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch.operators.corpus_stats import audit_postings
from shelfsearch.operators.indexing import build_index, build_scan_index
from shelfsearch.operators.scoring import score_documents, get_top_results
from shelfsearch.operators.search import batch_search
from shelfsearch.plans.scratch import create_scratch_folder
from shelfsearch.queries import sql
from shelfsearch.queries.inputs import (
    build_book_store,
    saved_queries,
    load_saved_query_terms,
)
from shelfsearch.sources import index_text, result_json
from shelfsearch.sources.suggestion_xml import parse_suggestions
from shelfsearch.sources.tables import read_books, read_table
from shelfsearch.store.serving import publish_answers

_EXPORTABLE_BOOKS_CTE = (
    f"docs AS (FROM books WHERE NOT regexp_matches(doc, '[{sql.WHITESPACE_CHARS}]'))"
)


def export_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export per-book term counts as text and return the lines. Document names with whitespace are rejected."""
    output_dir = create_scratch_folder(spark, "export")
    index_text.export_term_counts(
        build_index(read_books(spark, data_dir)),
        f"{output_dir}/counts",
        f"{output_dir}/refused",
    )
    return spark.read.text(f"{output_dir}/counts").toDF("line")


COUNT_LINES_SQL = f"""
WITH {_EXPORTABLE_BOOKS_CTE}, {sql.POSTINGS_CTE} SELECT doc || ' ' || term || chr(9) || tf AS line FROM postings"""


def export_index_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the index as one line per term and return the lines. Document names with whitespace are rejected."""
    output_dir = create_scratch_folder(spark, "export")
    index_text.export_index(
        build_index(read_books(spark, data_dir)),
        f"{output_dir}/index",
        f"{output_dir}/refused",
    )
    lines = spark.read.text(f"{output_dir}/index").toDF("line")
    return lines.select(F.substring_index("line", " ", 1).alias("term"), "line")


INDEX_LINES_SQL = f"""
WITH {_EXPORTABLE_BOOKS_CTE}, {sql.POSTINGS_CTE}
SELECT term, term || ' ' || string_agg(doc || ' ' || tf || ' ', '' ORDER BY doc) AS line
FROM postings GROUP BY term"""


def search_index_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved queries against legacy text index files whose source books are no longer available."""
    postings = index_text.parse_index_lines(
        read_table(spark, data_dir, "index_lines")
    ).postings
    return get_top_results(
        score_documents(postings, load_saved_query_terms(spark, data_dir))
    )


INDEX_TEXT_SEARCH_SQL = f"""
WITH {sql.PARSED_INDEX_CTE}, postings AS (FROM indexed), {sql.SAVED_QUERIES_CTE}, {sql.QUERY_TERMS_CTE}, {sql.SCORES_CTE}, {sql.RANKED_CTE}
FROM ranked WHERE rank <= 100"""


def audit_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the legacy text index with its term count files and return missing, extra or mismatched postings."""
    parsed_index = index_text.parse_index_lines(
        read_table(spark, data_dir, "index_lines")
    )
    parsed_counts = index_text.parse_count_lines(
        read_table(spark, data_dir, "count_lines")
    )
    return audit_postings(parsed_index.postings, parsed_counts.postings)


INDEX_AUDIT_SQL = f"""
WITH {sql.PARSED_INDEX_CTE}, {sql.PARSED_COUNTS_CTE}
SELECT term, doc, i.tf AS index_tf, c.tf AS count_tf,
       CASE WHEN i.tf IS NULL THEN 'missing' WHEN c.tf IS NULL THEN 'extra' ELSE 'differs' END AS problem
FROM indexed i FULL JOIN counted c USING (term, doc)
WHERE i.tf IS DISTINCT FROM c.tf AND doc IN (SELECT doc FROM indexed INTERSECT SELECT doc FROM counted)"""


def damaged_index_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize import rejections and their reasons per legacy ``index`` or ``count`` file, to prioritize repairs."""

    def summarize_rejections(
        file_kind: str, parse: Callable[[DataFrame], index_text.ParsedLines]
    ) -> DataFrame:
        lines = read_table(spark, data_dir, f"{file_kind}_lines")
        return index_text.summarize_rejections_by_file(
            lines, parse(lines).rejected
        ).select(F.lit(file_kind).alias("file_kind"), "*")

    return summarize_rejections("index", index_text.parse_index_lines).union(
        summarize_rejections("count", index_text.parse_count_lines)
    )


def results_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one JSON result document per saved query, including queries with no hits."""
    path = f"{create_scratch_folder(spark, 'export')}/results"
    queries = saved_queries(spark, data_dir)
    result_json.write_result_documents(
        batch_search(build_scan_index(read_books(spark, data_dir)), queries),
        queries,
        path,
    )
    n_results = F.json_array_length(
        F.get_json_object("body", f"$.{result_json.RESULTS}")
    ).cast("long")
    return result_json.read_result_documents(spark, path).select(
        "query_id", n_results.alias("n_results"), "body"
    )


RESULT_DOCUMENTS_SQL = f"""
WITH {sql.SAVED_SEARCH_CTE}, {sql.PAGES_CTE},
entries AS (
    SELECT query_id, rank, to_json({{'title': doc, 'occurances': {sql.SCORE_TEXT_EXPR}, 'context': context}}) AS entry
    FROM pages)
SELECT query_id, count(rank) AS n_results,
       '{{"results":[' || coalesce(string_agg(entry, ',' ORDER BY rank), '') || ']}}' AS body
FROM saved_queries LEFT JOIN entries USING (query_id) GROUP BY query_id"""


def publish_all_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all hits for each saved query in both match modes and return the written entries."""
    path = f"{create_scratch_folder(spark, 'export')}/answers"
    publish_answers(
        build_book_store(spark, data_dir), saved_queries(spark, data_dir), path
    )
    return result_json.read_answers(spark, path)


PUBLISHED_HITS_SQL = f"""
WITH {sql.BOOKS_CTE},
queries AS (
    SELECT {{'id': query_id, 'mode': mode}} AS query_id,
           if(mode = 'verbatim', {sql.tokens("query_text")}, {sql.extract_terms("query_text")}) AS words
    FROM (SELECT *, unnest(['normalized', 'verbatim']) AS mode FROM saved_queries)),
{sql.SEARCH_CTE}, {sql.build_contexts_cte("(FROM ranked WHERE rank <= 3)")},
hits AS (SELECT *, {sql.SCORE_TEXT_EXPR} AS padded FROM ranked LEFT JOIN quotes USING (query_id, doc))
SELECT hits.query_id.id AS query_id, hits.query_id.mode AS match_mode, rank, doc AS title,
       if(match_mode = 'verbatim', padded, score::VARCHAR) AS occurances, coalesce(context, '') AS context
FROM hits"""


def results_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse saved result files into the hits the web page would display. Invalid files are quarantined."""
    quarantine_path = f"{create_scratch_folder(spark, 'import')}/quarantine"
    return result_json.parse_results(
        read_table(spark, data_dir, "result_files"), quarantine_path
    )


UNPACKED_RESULTS_SQL = """
WITH parsed AS (SELECT file_id, if(json_valid(body), body, NULL)::JSON AS body FROM result_files),
listed AS (SELECT file_id, body -> '$.results[*]' AS items FROM parsed WHERE json_type(body, '$.results') = 'ARRAY'
           AND list_has_all(['OBJECT', 'NULL'], json_type(body, '$.results[*]'))
           AND list_has_all(['VARCHAR', 'NULL'], json_type(body, '$.results[*].*'))),
entries AS (SELECT file_id, generate_subscripts(items, 1) AS rank, unnest(items) AS entry FROM listed)
SELECT file_id, rank, entry ->> 'title' AS doc,
       try_cast(regexp_extract(entry ->> 'occurances', '^[0-9]{1,9}$') AS BIGINT) AS score,
       entry ->> 'context' AS context
FROM entries WHERE rank <= 100
QUALIFY bool_and(coalesce(json_type(entry), 'NULL') = 'OBJECT') OVER (PARTITION BY file_id ORDER BY rank)"""


def recover_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover hits from saved result files that contain malformed JSON."""
    return result_json.recover_results(read_table(spark, data_dir, "result_files"))


_ENTRY_PATTERN = (
    r"""'(?s)\{ "title":"([^"]*)", "occurances":"([0-9]{1,9})", "context":"(.*?)" \}'"""
)

RECOVERED_RESULTS_SQL = f"""
WITH broken AS (SELECT file_id, regexp_extract_all(body, {_ENTRY_PATTERN}) AS found FROM result_files
                WHERE NOT json_valid(body)),
pieces AS (SELECT file_id, generate_subscripts(found, 1) AS entry_no, unnest(found) AS piece FROM broken)
SELECT file_id, entry_no, regexp_extract(piece, {_ENTRY_PATTERN}, 1) AS doc,
       regexp_extract(piece, {_ENTRY_PATTERN}, 2)::BIGINT AS score, regexp_extract(piece, {_ENTRY_PATTERN}, 3) AS context
FROM pieces"""


def suggestions_from_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four lowercase suggestions shown to visitors from each logged autocomplete response."""
    return parse_suggestions(read_table(spark, data_dir, "suggestion_replies"))
