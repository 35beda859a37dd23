"""Extract context lines and snippets for the top hits.

A long document can rank highly for many queries, and a single line can be as large as a whole document. Hits
therefore carry only line numbers through the joins. Referenced lines are deduplicated and joined back last.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsearch.functions import text
from shelfsearch.functions.numbers import to_one_based
from shelfsearch.operators.indexing import normalize_tokens
from shelfsearch.plans.joins import (
    skew_aware_join,
    broadcast_if_small,
    large_value_join,
    apply_bitmap_filter,
)
from shelfsearch.plans.scratch import materialize
from shelfsearch.plans.sizing import fits_broadcast, get_shuffle_partitions
from shelfsearch.sources.keyed import lookup_table

HITS_WITH_CONTEXT = 3
LINE_KEY = ["doc", "line_no"]


class HitContexts(NamedTuple):
    """``hits`` and the ``lines`` they reference. ``line_no`` is null for hits with no context or no stored text."""

    hits: DataFrame
    lines: DataFrame


def split_numbered_lines(docs: DataFrame) -> DataFrame:
    """Split documents into ``(doc, line_no, line)`` rows, numbered from 1 and including empty lines."""
    lines = docs.select("doc", F.posexplode(text.lines("text")).alias("offset", "line"))
    return lines.select("doc", to_one_based("offset").alias("line_no"), "line")


def find_matching_lines(docs: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return ``(doc, line_no, line, is_first)`` for each line containing any of ``terms`` as a whole term."""
    search_terms = F.lit(list(terms)).cast("array<string>")
    numbered_lines = F.transform(
        text.lines("text"),
        lambda line, offset: F.struct(
            (offset + 1).cast("long").alias("line_no"), line.alias("line")
        ),
    )
    matches = F.filter(
        numbered_lines,
        lambda entry: F.arrays_overlap(text.terms(entry["line"]), search_terms),
    )
    matched_lines = docs.select("doc", F.posexplode(matches).alias("match_no", "match"))
    return matched_lines.select(
        "doc", "match.line_no", "match.line", (F.col("match_no") == 0).alias("is_first")
    )


def find_first_matching_line(docs: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return ``(doc, line_no, context)`` with each document's first line containing any of ``terms``, verbatim."""
    return (
        find_matching_lines(docs, terms)
        .filter("is_first")
        .select("doc", "line_no", F.col("line").alias("context"))
    )


def _fetch_texts(docs: DataFrame, hits: DataFrame) -> DataFrame:
    return materialize(lookup_table(docs, "doc", hits).select("doc", "text"))


def fetch_top_documents(
    ranked: DataFrame, docs: DataFrame, n: int = HITS_WITH_CONTEXT
) -> DataFrame:
    """Return ``(query_id, rank, doc, text)`` for the top ``n`` hits of each query."""
    top_hits = materialize(ranked.filter(F.col("rank") <= n))
    texts = _fetch_texts(docs, top_hits)
    return skew_aware_join(top_hits, texts, "doc", spread_by="query_id").select(
        "query_id", "rank", "doc", "text"
    )


def find_first_line_numbers(hit_terms: DataFrame, docs: DataFrame) -> DataFrame:
    """Return ``(query_id, doc, line_no)`` for the first line matching any term in ``(query_id, doc, term)``."""
    hit_terms = materialize(hit_terms)
    occurrences = split_numbered_lines(docs).select(
        "doc", "line_no", F.explode(text.terms("line")).alias("term")
    )
    first_line_no = F.min("line_no").alias("line_no")
    if fits_broadcast(hit_terms):
        candidates = occurrences.join(
            F.broadcast(hit_terms), ["doc", "term"], "left_semi"
        )
        matches = (
            candidates.groupBy("doc", "term")
            .agg(first_line_no)
            .join(F.broadcast(hit_terms), ["doc", "term"])
        )
    else:
        candidates = apply_bitmap_filter(occurrences, hit_terms, ["doc", "term"])
        matches = skew_aware_join(
            hit_terms,
            candidates.groupBy("doc", "term").agg(first_line_no),
            ["doc", "term"],
            "query_id",
        )
    return matches.groupBy("query_id", "doc").agg(first_line_no)


def fetch_context_lines(hits: DataFrame, docs: DataFrame) -> DataFrame:
    """Return ``(doc, line_no, context)`` for each distinct line that ``hits`` reference by ``doc`` and ``line_no``."""

    def build_context_struct(line_no: Column) -> Column:
        return F.struct(
            line_no.alias("line_no"),
            F.get("lines", (line_no - 1).cast("int")).alias("context"),
        )

    line_numbers = (
        hits.dropna(subset=LINE_KEY)
        .groupBy("doc")
        .agg(F.collect_set("line_no").alias("line_nos"))
    )
    doc_lines = docs.join(broadcast_if_small(line_numbers), "doc").select(
        "doc", "line_nos", text.lines("text").alias("lines")
    )
    return doc_lines.select(
        "doc", F.inline(F.transform("line_nos", build_context_struct))
    ).dropna(subset="context")


def find_hit_contexts(
    ranked: DataFrame,
    query_terms: DataFrame,
    docs: DataFrame,
    n: int = HITS_WITH_CONTEXT,
) -> HitContexts:
    """Find the first matching line for each hit with a ``rank`` up to ``n``."""
    ranked = materialize(ranked)
    top_hits = ranked.filter(F.col("rank") <= n)
    hit_terms = materialize(
        top_hits.join(query_terms, "query_id").select("query_id", "doc", "term")
    )
    texts = _fetch_texts(docs, hit_terms)
    line_numbers = materialize(find_first_line_numbers(hit_terms, texts))
    hits = ranked.join(broadcast_if_small(line_numbers), ["query_id", "doc"], "left")
    return HitContexts(
        hits.select(*ranked.columns, "line_no"),
        fetch_context_lines(line_numbers, texts),
    )


def with_contexts(
    hits: DataFrame, lines: DataFrame, spread_by: str = "query_id"
) -> DataFrame:
    """Replace each hit's ``line_no`` with a ``context`` column containing that line, or '' if there is none."""
    join_keys = [name for name in lines.columns if name != "context"]
    lines = materialize(lines)
    if fits_broadcast(lines):
        joined = hits.join(F.broadcast(lines), join_keys, "left")
    else:
        joined = large_value_join(hits, lines, join_keys, "context", spread_by)
    return joined.select(
        *hits.drop("line_no").columns, F.coalesce("context", F.lit("")).alias("context")
    )


def _highlight_matches(line_col: str, tokens_col: str) -> Column:
    """Bracket each whole-token match of ``tokens_col`` in ``line_col``, leaving other text unchanged."""
    escaped = F.transform(
        tokens_col, lambda token: F.regexp_replace(token, r"\p{Punct}", r"\\$0")
    )
    token_pattern = F.concat(
        F.lit(r"(?<!\S)(?:"), F.array_join(escaped, "|"), F.lit(r")(?!\S)")
    )
    return F.regexp_replace(line_col, token_pattern, F.lit("[$0]"))


def select_best_snippets(
    ranked: DataFrame, query_terms: DataFrame, docs: DataFrame
) -> DataFrame:
    """Select each hit's earliest line with the most distinct query terms, and wrap the matches in brackets.

    Returns ``(query_id, rank, doc, line_no, n_matched, snippet)``.
    """
    ranked = materialize(ranked)
    texts = _fetch_texts(docs, ranked)
    tokens = F.explode(F.array_distinct(text.tokens("line"))).alias("token")
    line_terms = normalize_tokens(split_numbered_lines(texts).select(*LINE_KEY, tokens))
    best_lines = materialize(
        skew_aware_join(
            line_terms,
            ranked.join(query_terms, "query_id"),
            ["doc", "term"],
            spread_by="line_no",
        )
        .groupBy("query_id", "rank", *LINE_KEY)
        .agg(
            F.size(F.collect_set("term")).cast("long").alias("n_matched"),
            F.collect_set("token").alias("tokens"),
        )
        .groupBy("query_id", "rank", "doc")
        .agg(
            F.max(F.struct("n_matched", -F.col("line_no"), "line_no", "tokens")).alias(
                "best"
            )
        )
        .select(
            "query_id", "rank", "doc", "best.line_no", "best.n_matched", "best.tokens"
        )
        .repartition(get_shuffle_partitions(ranked.sparkSession), "query_id")
    )
    return skew_aware_join(
        best_lines,
        fetch_context_lines(best_lines, texts),
        LINE_KEY,
        spread_by="query_id",
    ).select(
        "query_id",
        "rank",
        "doc",
        "line_no",
        "n_matched",
        _highlight_matches("context", "tokens").alias("snippet"),
    )
