"""Tokenization, indexing and corpus statistics jobs for the books."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch.operators import corpus_stats, indexing, positional, relevance
from shelfsearch.plans.scratch import materialize, create_scratch_folder
from shelfsearch.queries import sql
from shelfsearch.queries.inputs import load_book_postings
from shelfsearch.sources.keyed import drop_layout_columns
from shelfsearch.sources.tables import read_books
from shelfsearch.store import serving


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw tokens of every book."""
    return indexing.tokenize(read_books(spark, data_dir))


TOKENS_SQL = f"SELECT doc, unnest({sql.tokens('text')}) AS token FROM books"


def drop_empty_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every term occurrence in every book, dropping tokens that are empty after normalization."""
    return indexing.drop_empty_terms(
        indexing.normalize_tokens(tokenize(spark, data_dir))
    )


TERM_OCCURRENCES_SQL = (
    f"SELECT doc, unnest({sql.extract_terms('text')}) AS term FROM books"
)


def normalize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct token to its normalized term, showing which tokens are merged or dropped from the index."""
    return corpus_stats.token_report(read_books(spark, data_dir))


TOKEN_REPORT_SQL = f"""
SELECT token, nullif({sql.normalize_token("token")}, '') AS term, count(*) AS n_tokens, count(DISTINCT doc) AS n_docs
FROM ({TOKENS_SQL}) GROUP BY token"""


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each term in each book."""
    return load_book_postings(spark, data_dir)


POSTINGS_SQL = f"WITH {sql.BOOKS_CTE}, {sql.POSTINGS_CTE} FROM postings"


def posting_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index with one complete posting list per term, such as ``a.txt:1/b.txt:2``."""
    return indexing.build_posting_lists(load_book_postings(spark, data_dir), ":", "/")


POSTING_LISTS_SQL = f"""
WITH {sql.BOOKS_CTE}, {sql.POSTINGS_CTE}
SELECT term, count(*) AS n_docs, string_agg(doc || ':' || tf, '/' ORDER BY doc) AS postings
FROM postings GROUP BY term"""


def positional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the positional index of the books and return it with positions formatted as strings."""
    path = f"{create_scratch_folder(spark, 'store')}/positions"
    positional.write_positional_index(read_books(spark, data_dir), path)
    return positional.read_positional_index(spark, path).select(
        "term",
        "doc",
        F.size("positions").cast("long").alias("tf"),
        F.array_join(F.col("positions").cast("array<string>"), ",").alias("positions"),
    )


POSITIONAL_INDEX_SQL = f"""
WITH {sql.BOOKS_CTE}, {sql.POSITIONS_CTE}
SELECT term, doc, count(*) AS tf, string_agg(place, ',' ORDER BY place) AS positions FROM places GROUP BY ALL"""


def top_documents_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the result page of every single-term search for lookup by term, and return the stored pages."""
    path = f"{create_scratch_folder(spark, 'store')}/pages"
    serving.write_term_pages(load_book_postings(spark, data_dir), path)
    return drop_layout_columns(serving.read_term_pages(spark, path))


TERM_PAGES_SQL = f"""
WITH {sql.BOOKS_CTE}, {sql.POSTINGS_CTE}
SELECT term, row_number() OVER (PARTITION BY term ORDER BY tf DESC, doc DESC) AS rank, doc, tf AS score
FROM postings QUALIFY rank <= 100"""


def term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all terms by frequency with their cumulative share of the text, for selecting stop words."""
    return corpus_stats.term_dictionary(load_book_postings(spark, data_dir))


TERM_DICTIONARY_SQL = f"""
WITH {sql.BOOKS_CTE}, {sql.POSTINGS_CTE}, {sql.TERM_STATS_CTE}
SELECT *, row_number() OVER w AS rank, sum(cf) OVER w / sum(cf) OVER () AS cum_share
FROM totals WINDOW w AS (ORDER BY cf DESC, term)"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly growth of the index and its vocabulary, for capacity planning."""
    return corpus_stats.vocabulary_growth(read_books(spark, data_dir))


VOCABULARY_GROWTH_SQL = f"""
WITH docs AS (
    SELECT *, date_trunc('month', {sql.to_utc("modified_at")})::DATE AS month_start
    FROM books WHERE modified_at IS NOT NULL),
{sql.POSTINGS_CTE}, {sql.DOCUMENT_LENGTHS_CTE},
debuts AS (SELECT min(month_start) AS debut FROM postings JOIN docs USING (doc) GROUP BY term)
SELECT month_start, count(*) AS n_docs, sum(n_distinct)::BIGINT AS n_postings,
       (SELECT count(*) FROM debuts WHERE debut = month_start) AS new_terms,
       (SELECT count(*) FROM debuts WHERE debut <= month_start) AS total_terms
FROM docs JOIN sizes USING (doc) GROUP BY month_start"""


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize corpus size, vocabulary and unsearchable books per account, per shelf and in total."""
    return corpus_stats.corpus_summary(read_books(spark, data_dir))


CORPUS_SUMMARY_SQL = f"""
WITH grouped AS (
    SELECT unnest(['account', 'shelf', 'all']) AS group_kind,
           unnest([coalesce(account, ''), coalesce(shelf, ''), '']) AS group_value,
           coalesce(strlen(text), 0) AS n_bytes, {sql.extract_terms("text")} AS words
    FROM books)
SELECT group_kind, group_value, count(*) AS n_docs, count(*) FILTER (len(words) = 0) AS n_unsearchable,
       sum(n_bytes)::BIGINT AS n_bytes, sum(len(words))::BIGINT AS n_terms,
       len(list_distinct(flatten(list(words)))) AS n_distinct
FROM grouped GROUP BY group_kind, group_value"""


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's top ten terms by TF-IDF, for display next to its title."""
    return relevance.document_keywords(materialize(load_book_postings(spark, data_dir)))


DOCUMENT_KEYWORDS_SQL = f"""
WITH {sql.BOOKS_CTE}, {sql.POSTINGS_CTE}, {sql.TERM_STATS_CTE},
weighted AS (
    SELECT doc, term, tf * ln((SELECT count(DISTINCT doc) FROM postings) / df) AS weight
    FROM postings JOIN totals USING (term))
SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY round(weight, 6) DESC, term) AS rank, term, weight
FROM weighted QUALIFY rank <= 10"""
