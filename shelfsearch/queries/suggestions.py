"""Jobs that generate search suggestions and measure their effectiveness."""

from pyspark.sql import DataFrame, SparkSession

from shelfsearch.operators import search_log, spelling, suggest
from shelfsearch.queries import sql
from shelfsearch.queries.inputs import load_book_vocabulary, search_requests
from shelfsearch.sources.tables import read_books, read_table

_STEM_EXPR = sql.normalize_token(
    f"regexp_split_to_array(prefix, '[{sql.WHITESPACE_CHARS}]')[-1]"
)

_COMPLETIONS_CTE = f"""{sql.BOOKS_CTE}, {sql.POSTINGS_CTE}, {sql.TERM_STATS_CTE},
completions AS (
    SELECT stem, row_number() OVER (PARTITION BY stem ORDER BY cf DESC, term) AS rank, term, cf
    FROM (SELECT left(term, unnest(generate_series(1, length(term)))) AS stem, term, cf FROM totals)
    QUALIFY rank <= 4)"""


def suggest_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to four completions from the book vocabulary for each typed prefix."""
    return suggest.suggest_terms(
        read_table(spark, data_dir, "keystrokes"), load_book_vocabulary(spark, data_dir)
    )


TERM_SUGGESTIONS_SQL = f"""
WITH {_COMPLETIONS_CTE}
SELECT prefix, rank, term, cf
FROM (SELECT DISTINCT prefix, {_STEM_EXPR} AS stem FROM keystrokes) JOIN completions USING (stem)"""


def suggest_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four most frequent logged queries that start with each typed prefix."""
    normalized_requests = search_log.normalize_requests(
        search_requests(spark, data_dir)
    )
    return suggest.suggest_queries(
        read_table(spark, data_dir, "keystrokes"), normalized_requests
    )


QUERY_SUGGESTIONS_SQL = f"""
WITH {sql.NORMALIZED_REQUESTS_CTE},
popular AS (SELECT query AS suggestion, count(*) AS n_requests FROM searches GROUP BY ALL),
stems AS (SELECT DISTINCT prefix, {sql.normalize_text("prefix")} AS stem FROM keystrokes)
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY n_requests DESC, suggestion) AS rank,
       suggestion, n_requests
FROM stems JOIN popular ON stem[1] = suggestion[1] AND starts_with(suggestion, stem) QUALIFY rank <= 4"""


def suggest_next_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four next words for each term, ranked by bigram frequency in the books."""
    return suggest.suggest_next_words(read_books(spark, data_dir))


NEXT_WORDS_SQL = f"""
WITH {sql.BOOKS_CTE}, {sql.POSITIONS_CTE},
pairs AS (
    SELECT a.term, b.term AS next_term, count(*) AS n_times
    FROM places a JOIN places b ON a.doc = b.doc AND b.place = a.place + 1 GROUP BY ALL)
SELECT term, row_number() OVER (PARTITION BY term ORDER BY n_times DESC, next_term) AS rank, next_term, n_times
FROM pairs QUALIFY rank <= 4"""


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten co-occurring terms for each term, to suggest as related searches."""
    return suggest.find_related_terms(read_books(spark, data_dir))


RELATED_TERMS_SQL = f"""
WITH {sql.BOOKS_CTE}, {sql.POSITIONS_CTE}, {sql.POSTINGS_CTE}, {sql.TERM_STATS_CTE},
around AS (SELECT doc, term, place + unnest([-3, -2, -1, 1, 2, 3]) AS place FROM places),
pairs AS (
    SELECT a.term, b.term AS related, count(*) AS n_near FROM around a JOIN places b USING (doc, place)
    WHERE a.term <> b.term GROUP BY ALL HAVING n_near >= 5),
weighed AS (
    SELECT pairs.*, n_near / (a.cf + b.cf) AS strength
    FROM pairs JOIN totals a ON a.term = pairs.term JOIN totals b ON b.term = related)
SELECT term, row_number() OVER (PARTITION BY term ORDER BY strength DESC, related) AS rank, * EXCLUDE (term)
FROM weighed QUALIFY rank <= 10"""


def correct_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a 'did you mean' correction for each out-of-vocabulary query term."""
    return spelling.correct_spelling(
        search_requests(spark, data_dir), load_book_vocabulary(spark, data_dir)
    )


CORRECTIONS_SQL = f"""
WITH {sql.BOOKS_CTE}, {sql.POSTINGS_CTE}, {sql.TERM_STATS_CTE},
lacking AS (
    SELECT term, count(DISTINCT request_id) AS n_requests
    FROM (SELECT request_id, unnest({sql.extract_terms("query_text")}) AS term FROM search_requests)
    ANTI JOIN totals USING (term) GROUP BY term),
nearest AS (
    SELECT l.term, t.term AS correction, levenshtein(l.term, t.term) AS distance
    FROM lacking l JOIN totals t ON length(t.term) BETWEEN length(l.term) - 2 AND length(l.term) + 2
    WHERE distance <= 2 QUALIFY row_number() OVER (PARTITION BY l.term ORDER BY distance, cf DESC, t.term) = 1)
FROM lacking LEFT JOIN nearest USING (term)"""


def suggestion_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, by prefix length, how often the four completions include a term from the visitor's next search."""
    keystrokes = read_table(spark, data_dir, "keystrokes")
    requests = search_requests(spark, data_dir)
    return search_log.compute_suggestion_success(
        keystrokes, requests, load_book_vocabulary(spark, data_dir)
    )


SUGGESTION_SUCCESS_SQL = f"""
WITH {_COMPLETIONS_CTE},
typed AS (SELECT DISTINCT *, {_STEM_EXPR} AS stem FROM keystrokes WHERE visitor_id IS NOT NULL AND stem <> ''),
followed AS (
    SELECT stem, request_id, query_text FROM typed k LEFT JOIN search_requests r
    ON r.visitor_id = k.visitor_id AND epoch_us(requested_at) - epoch_us(typed_at) BETWEEN 0 AND 60000000
    QUALIFY row_number() OVER (PARTITION BY keystroke_id ORDER BY requested_at, request_id) = 1)
SELECT length(stem) AS stem_length, count(*) AS n_keystrokes, count(request_id) AS n_searched,
       count(*) FILTER (list_has_any(offered, {sql.extract_terms("query_text")})) AS n_helped
FROM followed LEFT JOIN (SELECT stem, list(term) AS offered FROM completions GROUP BY stem) USING (stem)
GROUP BY 1"""
