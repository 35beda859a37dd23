"""Advanced matching, ranking and result presentation for the saved queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch.functions.numbers import to_millionths
from shelfsearch.operators import matching, positional, relevance, snippets
from shelfsearch.operators.indexing import scan_positional_postings
from shelfsearch.operators.scoring import get_top_results
from shelfsearch.operators.search import compute_facets
from shelfsearch.plans.scratch import write_scratch_table
from shelfsearch.queries import sql
from shelfsearch.queries.inputs import (
    load_book_postings,
    load_book_vocabulary,
    saved_queries,
    score_saved_queries,
    load_saved_query_terms,
    compute_saved_query_weights,
    load_search_postings,
)
from shelfsearch.sources.tables import read_books, read_table


def search_all_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 books that contain every query term."""
    return get_top_results(
        matching.score_all_terms_queries(
            load_search_postings(spark, data_dir), saved_queries(spark, data_dir)
        )
    )


ALL_TERMS_SEARCH_SQL = f"""
WITH {sql.BOOKS_CTE}, {sql.POSTINGS_CTE}, {sql.SAVED_QUERIES_CTE}, {sql.QUERY_TERMS_CTE},
scores AS (
    SELECT query_id, doc, sum(tf)::BIGINT AS score
    FROM qterms JOIN postings USING (term) JOIN queries USING (query_id)
    GROUP BY ALL HAVING count(*) = max(len(words))),
{sql.RANKED_CTE}
FROM ranked WHERE rank <= 100"""


def search_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 books, where ``+word`` is required, ``-word`` is excluded and other terms are optional."""
    return get_top_results(
        matching.score_boolean_queries(
            load_search_postings(spark, data_dir), saved_queries(spark, data_dir)
        )
    )


BOOLEAN_SEARCH_SQL = f"""
WITH {sql.BOOKS_CTE}, {sql.POSTINGS_CTE},
clauses AS (
    SELECT query_id, word[1] AS sign, {sql.normalize_token("word")} AS term
    FROM (SELECT query_id, unnest({sql.tokens("query_text")}) AS word FROM saved_queries) WHERE term <> ''),
candidates AS (
    SELECT query_id, doc, sum(tf)::BIGINT AS score FROM clauses JOIN postings USING (term)
    WHERE sign <> '-' GROUP BY ALL),
violations AS (
    FROM candidates JOIN clauses USING (query_id) LEFT JOIN postings USING (term, doc)
    WHERE (sign = '+' AND tf IS NULL) OR (sign = '-' AND tf IS NOT NULL)),
scores AS (FROM candidates ANTI JOIN violations USING (query_id, doc)),
{sql.RANKED_CTE}
FROM ranked WHERE rank <= 100"""


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 books in which each query occurs most often as an exact phrase."""
    postings = scan_positional_postings(read_books(spark, data_dir))
    return get_top_results(
        positional.score_phrase_queries(postings, saved_queries(spark, data_dir))
    )


PHRASE_SEARCH_SQL = f"""
WITH {sql.BOOKS_CTE}, {sql.POSITIONS_CTE}, {sql.SAVED_QUERIES_CTE}, {sql.QUERY_TERMS_CTE},
starts AS (
    SELECT query_id, doc, place - term_no + 1 AS start
    FROM qterms JOIN places USING (term) JOIN queries USING (query_id)
    GROUP BY ALL HAVING count(*) = max(len(words))),
scores AS (SELECT query_id, doc, count(*) AS score, min(start) AS first_at FROM starts GROUP BY ALL),
{sql.RANKED_CTE}
FROM ranked WHERE rank <= 100"""


def search_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 books per query, ranked by the shortest span that contains every query term."""
    postings = scan_positional_postings(read_books(spark, data_dir))
    return get_top_results(
        positional.find_proximity_spans(postings, saved_queries(spark, data_dir)),
        by=-F.col("span"),
    )


PROXIMITY_SEARCH_SQL = f"""
WITH {sql.BOOKS_CTE}, {sql.POSITIONS_CTE}, {sql.SAVED_QUERIES_CTE}, {sql.QUERY_TERMS_CTE},
wanted AS (SELECT DISTINCT query_id, term FROM qterms),
starts AS (SELECT query_id, doc, place AS first_at FROM wanted JOIN places USING (term)),
stretches AS (
    SELECT query_id, s.doc, max(place) - first_at + 1 AS span, first_at
    FROM (FROM starts JOIN wanted USING (query_id)) s
    ASOF LEFT JOIN places p ON p.doc = s.doc AND p.term = s.term AND p.place >= s.first_at
    GROUP BY query_id, s.doc, first_at HAVING count(place) = count(*)),
shortest AS (FROM stretches QUALIFY row_number() OVER (PARTITION BY query_id, doc ORDER BY span, first_at) = 1)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY span, doc DESC) AS rank, doc, span, first_at
FROM shortest QUALIFY rank <= 100"""


def search_wildcard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 books, where ``*`` in a query matches any part of a term."""
    postings = load_search_postings(spark, data_dir)
    vocabulary = load_book_vocabulary(spark, data_dir)
    return get_top_results(
        matching.score_wildcard_queries(
            postings, vocabulary, saved_queries(spark, data_dir)
        )
    )


WILDCARD_SEARCH_SQL = f"""
WITH {sql.BOOKS_CTE}, {sql.POSTINGS_CTE}, {sql.TERM_STATS_CTE},
patterns AS (
    SELECT query_id, regexp_replace(lower(unnest({sql.tokens("query_text")})), '[^a-z0-9_*]', '', 'g') AS wanted
    FROM saved_queries),
qterms AS (SELECT query_id, term FROM patterns JOIN totals ON term GLOB wanted WHERE trim(wanted, '*') <> ''),
{sql.SCORES_CTE}, {sql.RANKED_CTE}
FROM ranked WHERE rank <= 100"""


def search_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 books by BM25. Scores equal to six decimal places are tied."""
    scores = relevance.bm25_scores(compute_saved_query_weights(spark, data_dir))
    return get_top_results(scores, by=to_millionths(F.col("score")))


BM25_SEARCH_SQL = f"""
WITH {sql.BOOKS_CTE}, {sql.POSTINGS_CTE}, {sql.TERM_STATS_CTE}, {sql.DOCUMENT_LENGTHS_CTE}, {sql.SAVED_QUERIES_CTE}, {sql.QUERY_TERMS_CTE},
lengths AS (SELECT *, count(*) OVER () AS n, avg(n_terms) OVER () AS mean FROM sizes WHERE n_terms > 0),
scores AS (
    SELECT query_id, doc,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * n_terms / mean)))
               AS score
    FROM qterms JOIN postings USING (term) JOIN totals USING (term) JOIN lengths USING (doc) GROUP BY ALL)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, doc DESC) AS rank,
       doc, score
FROM scores QUALIFY rank <= 100"""


def best_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line matching the most query terms in each query's top three books, with matches highlighted."""
    top_results = get_top_results(
        score_saved_queries(spark, data_dir), snippets.HITS_WITH_CONTEXT
    )
    return snippets.select_best_snippets(
        top_results,
        load_saved_query_terms(spark, data_dir),
        read_books(spark, data_dir),
    )


BEST_SNIPPETS_SQL = f"""
WITH {sql.SAVED_SEARCH_CTE}, {sql.LINES_CTE},
covered AS (
    SELECT query_id, rank, doc, line_no, count(DISTINCT term) AS n_matched
    FROM ranked JOIN qterms USING (query_id) JOIN line_terms USING (doc, term) WHERE rank <= 3 GROUP BY ALL),
best AS (FROM covered QUALIFY row_number() OVER (PARTITION BY query_id, rank ORDER BY -n_matched, line_no) = 1)
SELECT query_id, rank, doc, line_no, n_matched,
       array_to_string([if(list_contains(words, {sql.normalize_token("piece")}), '[' || piece || ']', piece)
                        FOR piece IN regexp_extract_all(line, '[^{sql.WHITESPACE_CHARS}]+|[{sql.WHITESPACE_CHARS}]')], '') AS snippet
FROM best JOIN lines USING (doc, line_no) JOIN queries USING (query_id)"""


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's hit count and top book per shelf."""
    return compute_facets(
        score_saved_queries(spark, data_dir),
        read_table(spark, data_dir, "books"),
        "shelf",
    )


SHELF_FACETS_SQL = f"""
WITH {sql.SAVED_SEARCH_CTE}
SELECT query_id, coalesce(shelf, '') AS shelf, count(*) AS n_hits, arg_min(doc, rank) AS top_doc,
       max(score) AS top_score
FROM ranked JOIN books USING (doc) GROUP BY 1, 2"""


def expand_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five expansion terms for each query, taken from its top ten books."""
    return relevance.expand_queries(
        write_scratch_table(load_book_postings(spark, data_dir)),
        load_saved_query_terms(spark, data_dir),
    )


QUERY_EXPANSIONS_SQL = f"""
WITH {sql.SAVED_SEARCH_CTE}, {sql.TERM_STATS_CTE},
weighted AS (
    SELECT query_id, term, sum(tf) * ln((SELECT count(DISTINCT doc) FROM postings) / df) AS weight
    FROM (FROM ranked WHERE rank <= 10) JOIN postings USING (doc) JOIN totals USING (term)
    ANTI JOIN qterms USING (query_id, term) GROUP BY query_id, term, df)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(weight, 6) DESC, term) AS rank,
       term, weight
FROM weighted QUALIFY rank <= 5"""


def rank_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-query precision, reciprocal rank and NDCG of the site's ranking against relevance judgments."""
    judgments = read_table(spark, data_dir, "judgments")
    books = read_table(spark, data_dir, "books")
    grades = relevance.graded_pairs(judgments, saved_queries(spark, data_dir), books)
    return relevance.rank_quality(
        get_top_results(score_saved_queries(spark, data_dir)), grades
    )


RANK_QUALITY_SQL = f"""
WITH {sql.SAVED_SEARCH_CTE},
grades AS (
    SELECT query_id, doc, max(grade) AS grade
    FROM judgments SEMI JOIN books USING (doc) SEMI JOIN saved_queries USING (query_id)
    WHERE grade BETWEEN 0 AND 3 GROUP BY ALL),
placed AS (
    SELECT query_id, grade, rank, row_number() OVER (PARTITION BY query_id ORDER BY grade DESC) AS ideal
    FROM grades LEFT JOIN ranked USING (query_id, doc))
SELECT query_id, count(*) FILTER (grade >= 2 AND rank <= 10) / 10 AS precision_10,
       coalesce(1 / min(rank) FILTER (grade >= 2 AND rank <= 100), 0) AS reciprocal_rank,
       coalesce(sum((pow(2, grade) - 1) / log2(rank + 1)) FILTER (rank <= 10)
                / nullif(sum((pow(2, grade) - 1) / log2(ideal + 1)) FILTER (ideal <= 10), 0), 0) AS ndcg_10
FROM placed GROUP BY query_id"""
