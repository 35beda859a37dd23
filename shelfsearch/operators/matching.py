"""All-terms (AND), boolean and wildcard query matching. Each operator returns ``(query_id, doc, score)``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsearch.functions import text
from shelfsearch.operators.scoring import (
    match_postings,
    extract_query_terms,
    score_documents,
)
from shelfsearch.plans.joins import skew_aware_join, fanout_join
from shelfsearch.plans.scratch import materialize

REQUIRED_SIGN = "+"
FORBIDDEN_SIGN = "-"
WILDCARD = "*"
NGRAM_LENGTH = 4

_INVALID_PATTERN_CHARS = r"[^\w\s*]+"


def _score_clauses(postings: DataFrame, clauses: DataFrame) -> DataFrame:
    """Score documents against ``(query_id, term, required, forbidden)`` clauses in one pass over matching postings."""
    n_required = F.count_if("required").over(Window.partitionBy("query_id"))
    return (
        match_postings(postings, clauses.withColumn("n_required", n_required))
        .groupBy("query_id", "doc")
        .agg(
            F.sum("tf").alias("score"),
            (
                (F.count_if("required") == F.max("n_required"))
                & ~F.bool_or("forbidden")
            ).alias("qualifies"),
        )
        .filter(F.col("qualifies") & (F.col("score") > 0))
        .drop("qualifies")
    )


def score_all_terms_queries(postings: DataFrame, queries: DataFrame) -> DataFrame:
    """Score documents that contain every query term."""
    clauses = extract_query_terms(queries).withColumns(
        {"required": F.lit(True), "forbidden": F.lit(False)}
    )
    return _score_clauses(postings, clauses)


def score_boolean_queries(postings: DataFrame, queries: DataFrame) -> DataFrame:
    """Score documents that contain every ``+word`` and no ``-word``. Unprefixed words only add to the score."""
    word = F.col("word")
    clauses = queries.select(
        "query_id", F.explode(text.tokens("query_text")).alias("word")
    ).select(
        "query_id",
        text.normalize(word).alias("term"),
        word.startswith(REQUIRED_SIGN).alias("required"),
        word.startswith(FORBIDDEN_SIGN).alias("forbidden"),
    )
    return _score_clauses(postings, clauses.filter(F.col("term") != ""))


def score_wildcard_queries(
    postings: DataFrame, vocabulary: DataFrame, queries: DataFrame
) -> DataFrame:
    """Score queries where ``*`` matches any part of a term, expanding to every matching term in ``vocabulary``."""
    cleaned = F.regexp_replace(F.lower("query_text"), _INVALID_PATTERN_CHARS, "")
    patterns = queries.select(
        "query_id", F.explode(text.tokens(cleaned)).alias("pattern")
    )
    has_wildcard = F.col("pattern").contains(WILDCARD)
    wildcard_patterns = patterns.filter(has_wildcard & F.col("pattern").rlike(r"\w"))
    matched_terms = materialize(
        _expand_wildcards(vocabulary, wildcard_patterns.select("pattern").distinct())
    )
    expanded = fanout_join(
        matched_terms, wildcard_patterns, "pattern", spread_by="term"
    ).select("query_id", "term")
    return score_documents(postings, expanded.union(patterns.filter(~has_wildcard)))


def _add_anchors(col_name: str) -> Column:
    return F.concat(F.lit("^"), col_name, F.lit("$"))


def _expand_wildcards(vocabulary: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return ``(pattern, term)`` matches, prefiltering terms by an n-gram of the pattern's longest literal segment."""
    segments = F.transform(
        F.split(_add_anchors("pattern"), r"\*"),
        lambda part: F.struct(F.length(part).alias("length"), part.alias("part")),
    )
    # Atomic groups pin each inner segment to its earliest match: no lost matches, and no catastrophic backtracking.
    atomic_pattern = F.regexp_replace("pattern", r"\*+(\w+)(?=\*)", "(?>.{0,}?$1)")
    keyed_patterns = patterns.select(
        "pattern",
        F.substring(F.array_max(segments)["part"], 1, NGRAM_LENGTH).alias("gram"),
        F.regexp_replace(atomic_pattern, r"\*+", ".*").alias("regex"),
    )
    ngrams_by_length = (
        F.regexp_extract_all("word", F.lit(f"(?=(.{{{n}}}))"), 1)
        for n in range(1, NGRAM_LENGTH + 1)
    )
    term_ngrams = vocabulary.withColumn("word", _add_anchors("term")).select(
        "term", F.explode(F.array_distinct(F.concat(*ngrams_by_length))).alias("gram")
    )
    candidates = skew_aware_join(term_ngrams, keyed_patterns, "gram", spread_by="term")
    return candidates.filter(F.regexp_like("term", _add_anchors("regex"))).select(
        "pattern", "term"
    )
