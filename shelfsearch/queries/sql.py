"""DuckDB SQL fragments used to compose the ``*_SQL`` reference queries.

They implement the rules as simply as possible and share no code with the Spark jobs they validate.
"""

WHITESPACE_CHARS = r" \t\n\x0B\f\r"


def tokens(text_expr: str) -> str:
    """Return SQL that splits ``text_expr`` into a list of whitespace-delimited tokens."""
    return f"regexp_extract_all(coalesce({text_expr}, ''), '[^{WHITESPACE_CHARS}]+')"


def normalize_token(token_expr: str) -> str:
    """Return SQL that normalizes ``token_expr`` to a term."""
    return f"regexp_replace(lower({token_expr}), '[^a-z0-9_]', '', 'g')"


def extract_terms(text_expr: str) -> str:
    """Return SQL that extracts the list of non-empty normalized terms from ``text_expr``."""
    return f"list_filter(list_transform({tokens(text_expr)}, lambda t: {normalize_token('t')}), lambda t: t <> '')"


def normalize_text(text_expr: str) -> str:
    """Return SQL that joins the terms of ``text_expr`` with spaces."""
    return f"coalesce(array_to_string({extract_terms(text_expr)}, ' '), '')"


def basename(path_expr: str) -> str:
    """Return SQL that extracts the segment after the last slash in ``path_expr``."""
    return f"string_split({path_expr}, '/')[-1]"


def to_utc(timestamp_expr: str) -> str:
    """Return SQL that converts ``timestamp_expr`` to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def build_single_query_cte(query_text: str) -> str:
    """Build a single-row ``queries`` CTE for ``query_text``."""
    return f"queries AS (SELECT 1::BIGINT AS query_id, {extract_terms(repr(query_text))} AS words)"


BOOKS_CTE = "docs AS (SELECT doc, text FROM books)"

ACCEPTED_UPLOADS_CTE = f"""accepted AS (
    SELECT * FROM (SELECT upload_id, {basename("file_path")} AS doc, text FROM uploads WHERE error_code = 0)
    WHERE doc <> '' AND doc NOT IN (SELECT doc FROM books)
    QUALIFY row_number() OVER (PARTITION BY doc ORDER BY upload_id) = 1)"""

BOOKS_AND_UPLOADS_CTE = f"""{ACCEPTED_UPLOADS_CTE},
docs AS (SELECT doc, text FROM books UNION ALL SELECT doc, text FROM accepted)"""

POSTINGS_CTE = f"""postings AS (
    SELECT term, doc, count(*) AS tf FROM (SELECT doc, unnest({extract_terms("text")}) AS term FROM docs) GROUP BY ALL)"""

POSITIONS_CTE = f"""places AS (
    SELECT doc, unnest(words) AS term, generate_subscripts(words, 1) AS place
    FROM (SELECT doc, {extract_terms("text")} AS words FROM docs))"""

TERM_STATS_CTE = "totals AS (SELECT term, count(*) AS df, sum(tf)::BIGINT AS cf FROM postings GROUP BY term)"

DOCUMENT_LENGTHS_CTE = f"""sizes AS (
    SELECT doc, len({extract_terms("text")}) AS n_terms, len(list_distinct({extract_terms("text")})) AS n_distinct FROM docs)"""

SAVED_QUERIES_CTE = f"queries AS (SELECT query_id, {extract_terms('query_text')} AS words FROM saved_queries)"

REQUESTED_QUERIES_CTE = f"""asked AS (
    SELECT *, min(request_id) OVER (PARTITION BY match_mode, query_text) AS query_id,
           CASE WHEN match_mode = 'verbatim' THEN {tokens("query_text")} ELSE {extract_terms("query_text")} END AS words
    FROM (SELECT DISTINCT * FROM search_requests)),
queries AS (SELECT DISTINCT query_id, words FROM asked)"""

NORMALIZED_REQUESTS_CTE = f"""searches AS (
    SELECT * FROM (SELECT DISTINCT *, {normalize_text("query_text")} AS query FROM search_requests)
    WHERE query <> '')"""

QUERY_TERMS_CTE = """qterms AS (
    SELECT query_id, generate_subscripts(words, 1) AS term_no, unnest(words) AS term FROM queries)"""

SCORES_CTE = """scores AS (
    SELECT query_id, doc, sum(tf)::BIGINT AS score FROM qterms JOIN postings USING (term)
    GROUP BY ALL HAVING score > 0)"""

RANKED_CTE = """ranked AS (
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc DESC) AS rank,
           * EXCLUDE (query_id)
    FROM scores)"""

SCORE_TEXT_EXPR = "lpad(score::VARCHAR, length((max(score) OVER (PARTITION BY query_id))::VARCHAR)::INT, '0')"

LINES_CTE = rf"""lines AS (
    SELECT doc, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
    FROM (SELECT doc, regexp_split_to_array(text, '\r\n|\r|\n') AS parts FROM docs)),
line_terms AS (SELECT doc, line_no, unnest(list_distinct({extract_terms("line")})) AS term FROM lines)"""


def build_contexts_cte(hits_expr: str) -> str:
    """Build the ``quotes`` CTE, with the first matching line for each row of the table expression ``hits_expr``."""
    return f"""{LINES_CTE},
quotes AS (
    SELECT query_id, doc, line_no, line AS context
    FROM (SELECT query_id, doc, min(line_no) AS line_no
          FROM {hits_expr} JOIN qterms USING (query_id) JOIN line_terms USING (doc, term) GROUP BY ALL)
    JOIN lines USING (doc, line_no))"""


PAGES_CTE = f"""{build_contexts_cte("(FROM ranked WHERE rank <= 3)")},
pages AS (
    SELECT query_id, rank, doc, score, coalesce(context, '') AS context
    FROM ranked LEFT JOIN quotes USING (query_id, doc) WHERE rank <= 100)"""

# Requires the ``docs`` and ``queries`` CTEs and produces ``ranked``.
SEARCH_CTE = f"{POSTINGS_CTE}, {QUERY_TERMS_CTE}, {SCORES_CTE}, {RANKED_CTE}"

SAVED_SEARCH_CTE = f"{BOOKS_CTE}, {SAVED_QUERIES_CTE}, {SEARCH_CTE}"

PARSED_INDEX_CTE = f"""index_fields AS (SELECT {tokens("line")} AS f FROM index_lines),
indexed AS (
    SELECT term, pair[1] AS doc, max(try_cast(pair[2] AS BIGINT)) AS tf
    FROM (SELECT f[1] AS term, unnest([f[i:i + 1] FOR i IN range(2, len(f), 2)]) AS pair FROM index_fields
          WHERE len(f) >= 3 AND len(f) % 2 = 1
            AND list_bool_and([regexp_full_match(f[i], '[0-9]{{1,9}}') FOR i IN range(3, len(f) + 1, 2)]))
    GROUP BY ALL)"""

_FIELD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

PARSED_COUNTS_CTE = rf"""count_fields AS (SELECT line, {tokens("line")} AS f FROM count_lines),
counted AS (
    SELECT term, doc, max(try_cast(tf AS BIGINT)) AS tf
    FROM (SELECT f[2] AS term, f[1] AS doc, f[3] AS tf FROM count_fields
          WHERE regexp_full_match(line, '{_FIELD_PATTERN} {_FIELD_PATTERN}\t[0-9]{{1,9}}')
          UNION ALL
          SELECT f[2], {basename("f[1][2:]")}, trim(f[3], ',)') FROM count_fields
          WHERE regexp_full_match(line, '\({_FIELD_PATTERN} {_FIELD_PATTERN} ,[0-9]{{1,9}}\)'))
    GROUP BY ALL)"""
