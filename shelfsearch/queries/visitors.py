"""Analytics queries over the search request and click logs."""

from pyspark.sql import DataFrame, SparkSession

from shelfsearch.operators import click_graph, search_log
from shelfsearch.queries import sql
from shelfsearch.queries.inputs import (
    load_book_vocabulary,
    result_opens,
    search_requests,
)
from shelfsearch.sources.tables import read_table


def top_queries_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent queries per day, as candidates for result caching."""
    return search_log.get_daily_top_queries(search_requests(spark, data_dir))


DAILY_TOP_QUERIES_SQL = f"""
WITH {sql.NORMALIZED_REQUESTS_CTE},
daily AS (
    SELECT {sql.to_utc("requested_at")}::DATE AS search_day, query, count(*) AS n_requests,
           count(DISTINCT visitor_id) AS n_visitors
    FROM searches GROUP BY ALL)
SELECT search_day, row_number() OVER (PARTITION BY search_day ORDER BY n_requests DESC, query) AS rank,
       query, n_requests, n_visitors
FROM daily QUALIFY rank <= 100"""


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms per day by lift in search volume over the previous 7 days."""
    return search_log.find_trending_terms(search_requests(spark, data_dir))


TRENDING_TERMS_SQL = f"""
WITH daily AS (
    SELECT {sql.to_utc("requested_at")}::DATE AS search_day, term, count(DISTINCT request_id) AS n_requests
    FROM (SELECT *, unnest({sql.extract_terms("query_text")}) AS term FROM search_requests) GROUP BY ALL),
lifted AS (
    SELECT d.*, coalesce(sum(b.n_requests), 0)::BIGINT AS n_before,
           7 * (d.n_requests + 1) / (n_before + 7) AS lift
    FROM daily d LEFT JOIN daily b ON b.term = d.term AND d.search_day - b.search_day BETWEEN 1 AND 7
    GROUP BY 1, 2, 3)
SELECT search_day, row_number() OVER (PARTITION BY search_day ORDER BY lift DESC, term) AS rank,
       term, n_requests, n_before, lift
FROM lifted QUALIFY rank <= 20"""


def zero_hit_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged queries that match no books, with their request count and cause."""
    return search_log.find_zero_hit_queries(
        search_requests(spark, data_dir), load_book_vocabulary(spark, data_dir)
    )


ZERO_HIT_QUERIES_SQL = f"""
WITH {sql.BOOKS_CTE}, {sql.POSTINGS_CTE}, {sql.REQUESTED_QUERIES_CTE}, {sql.QUERY_TERMS_CTE},
cleaned AS (SELECT query_id, unnest({sql.extract_terms("query_text")}) AS term FROM asked)
SELECT match_mode, coalesce(query_text, '') AS query_text,
       CASE WHEN query_id NOT IN (SELECT query_id FROM cleaned) THEN 'no_terms'
            WHEN query_id IN (SELECT query_id FROM cleaned SEMI JOIN postings USING (term)) THEN 'verbatim'
            ELSE 'unknown_terms' END AS cause,
       count(*) AS n_requests, {sql.to_utc("max(requested_at)")} AS last_at
FROM asked WHERE query_id NOT IN (SELECT query_id FROM qterms SEMI JOIN postings USING (term)) GROUP BY 1, 2, 3"""


def search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's search requests and count the requests that led to a click."""
    return search_log.sessionize_requests(
        search_requests(spark, data_dir), result_opens(spark, data_dir)
    )


SEARCH_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, row_number() OVER w AS n, epoch_us(requested_at) - epoch_us(lag(requested_at) OVER w) AS pause
    FROM (SELECT DISTINCT * FROM search_requests WHERE visitor_id IS NOT NULL)
    WINDOW w AS (PARTITION BY visitor_id ORDER BY requested_at, request_id)),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY visitor_id ORDER BY n) AS session_no
    FROM marked)
SELECT visitor_id, {sql.to_utc("min(requested_at)")} AS started_at, {sql.to_utc("max(requested_at)")} AS ended_at,
       count(*) AS n_requests, count(*) FILTER (request_id IN (SELECT request_id FROM result_opens)) AS n_opened,
       first(query_text ORDER BY n) AS first_query, last(query_text ORDER BY n) AS last_query
FROM numbered GROUP BY visitor_id, session_no"""


def query_reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count query reformulations, which can be used for corrections and related searches."""
    return search_log.count_query_reformulations(search_requests(spark, data_dir))


QUERY_REFORMULATIONS_SQL = f"""
WITH {sql.NORMALIZED_REQUESTS_CTE},
steps AS (
    SELECT visitor_id, lag(query) OVER w AS from_query, query AS to_query,
           epoch_us(requested_at) - epoch_us(lag(requested_at) OVER w) AS pause
    FROM searches WHERE visitor_id IS NOT NULL
    WINDOW w AS (PARTITION BY visitor_id ORDER BY requested_at, request_id))
SELECT from_query, to_query, count(*) AS n_times, count(DISTINCT visitor_id) AS n_visitors
FROM steps WHERE from_query <> to_query AND pause <= 1800000000 GROUP BY ALL"""


def query_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each query's click-through counts, mean reciprocal rank and most opened book."""
    return search_log.compute_query_success(
        search_requests(spark, data_dir), result_opens(spark, data_dir)
    )


QUERY_SUCCESS_SQL = f"""
WITH {sql.NORMALIZED_REQUESTS_CTE},
outcomes AS (
    SELECT query, request_id, count(open_id) > 0 AS opened, min(hit_rank) FILTER (hit_rank > 0) AS highest
    FROM searches LEFT JOIN result_opens USING (request_id) GROUP BY ALL),
picks AS (SELECT query, doc, count(DISTINCT open_id) AS n FROM searches JOIN result_opens USING (request_id)
          GROUP BY ALL),
favourites AS (SELECT query, last(doc ORDER BY n, doc) AS top_doc FROM picks GROUP BY query)
SELECT query, count(*) AS n_requests, count(*) FILTER (opened) AS n_opened,
       avg(coalesce(1 / highest, 0)) AS mean_reciprocal_rank, top_doc
FROM outcomes LEFT JOIN favourites USING (query) GROUP BY query, top_doc"""


def opens_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open rate by result rank, to help decide how many hits and snippets to show."""
    return search_log.compute_open_rate_by_rank(
        search_requests(spark, data_dir), result_opens(spark, data_dir)
    )


OPENS_BY_RANK_SQL = """
SELECT match_mode, hit_rank, count(DISTINCT request_id) AS n_opened,
       n_opened / (SELECT count(DISTINCT request_id) FROM search_requests WHERE match_mode = r.match_mode) AS open_rate
FROM search_requests r JOIN result_opens USING (request_id) WHERE hit_rank > 0 GROUP BY match_mode, hit_rank"""


def document_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a query-independent score per book using PageRank over reader transitions between books."""
    return click_graph.document_authority(
        read_table(spark, data_dir, "books"), result_opens(spark, data_dir)
    )


def query_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster queries by connected component of the query-book click graph."""
    return click_graph.query_groups(
        search_requests(spark, data_dir), result_opens(spark, data_dir)
    )


QUERY_GROUPS_SQL = f"""
WITH RECURSIVE {sql.NORMALIZED_REQUESTS_CTE},
links AS (
    SELECT query, doc FROM searches JOIN result_opens USING (request_id)
    GROUP BY ALL HAVING count(DISTINCT request_id) >= 2),
adjacent AS (SELECT DISTINCT a.query AS member, b.query AS other FROM links a JOIN links b USING (doc)),
reached AS (
    SELECT query, query AS member FROM links
    UNION SELECT query, other FROM reached JOIN adjacent USING (member) WHERE other > query),
named AS (SELECT member AS query, min(reached.query) AS group_query FROM reached GROUP BY member),
sized AS (
    SELECT group_query, count(DISTINCT query) AS n_queries, count(DISTINCT doc) AS n_docs
    FROM named JOIN links USING (query) GROUP BY ALL)
FROM named JOIN sized USING (group_query)"""
