"""Ranked keyword search with context lines, for a single query or a batch."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsearch.functions.numbers import to_one_based, zero_pad_score
from shelfsearch.operators.indexing import Index
from shelfsearch.operators.scoring import (
    PAGE_SIZE,
    get_hit_sort_order,
    extract_query_terms,
    score_documents,
    tokenize_query,
    get_top_results,
)
from shelfsearch.operators.snippets import (
    HITS_WITH_CONTEXT,
    find_hit_contexts,
    find_first_matching_line,
    with_contexts,
)
from shelfsearch.plans.scratch import materialize
from shelfsearch.sources.keyed import lookup


class SearchResult(NamedTuple):
    """``scores``: every hit as ``(doc, score)``. ``page``: ``(rank, doc, score, score_text, context)``."""

    scores: DataFrame
    page: DataFrame


def search(
    index: Index,
    query: str,
    normalize: bool = True,
    k: int = PAGE_SIZE,
    n: int = HITS_WITH_CONTEXT,
) -> SearchResult:
    """Run a single query and return its top ``k`` documents, with a context line for the first ``n``.

    Query terms and the names of documents needing context are pushed down as literals, so only the relevant
    parts of a stored index are scanned. If ``normalize`` is false, tokens are matched verbatim, so ``Cat`` and
    ``dog,`` match nothing.
    """
    single_row_df = index.postings.sparkSession.range(1, numPartitions=1)
    terms = single_row_df.select(tokenize_query(F.lit(query), normalize)).first()[0]
    query_tf = F.size(
        F.filter(F.lit(terms).cast("array<string>"), lambda term: term == F.col("term"))
    )
    scores = (
        lookup(index.postings, "term", terms)
        .groupBy("doc")
        .agg(F.sum(F.col("tf") * query_tf).alias("score"))
        .filter(F.col("score") > 0)
    )
    ranked = materialize(_build_first_page(scores, k))
    context_doc_names = [hit.doc for hit in ranked.filter(F.col("rank") <= n).collect()]
    contexts = find_first_matching_line(
        lookup(index.docs, "doc", context_doc_names), terms
    )
    page = (
        ranked.join(contexts, "doc", "left")
        .select(*ranked.columns, "context")
        .fillna("", ["context"])
    )
    return SearchResult(scores, page)


def _build_first_page(scores: DataFrame, k: int) -> DataFrame:
    """Return ``(rank, doc, score, score_text)`` for the top ``k`` hits of a single query."""
    sorted_hits = F.sort_array(F.collect_list(F.struct("score", "doc")), asc=False)
    return (
        scores.orderBy(*get_hit_sort_order())
        .limit(k)
        .agg(sorted_hits.alias("hits"), F.max("score").alias("top_score"))
        .select(F.posexplode("hits").alias("offset", "hit"), "top_score")
        .select(
            to_one_based("offset").alias("rank"),
            "hit.doc",
            "hit.score",
            zero_pad_score(F.col("hit.score"), F.col("top_score")).alias("score_text"),
        )
    )


def batch_search(
    index: Index,
    queries: DataFrame,
    normalize: bool = True,
    k: int = PAGE_SIZE,
    n: int = HITS_WITH_CONTEXT,
) -> DataFrame:
    """Return ``(query_id, rank, doc, score, context)`` with the same results as running each query separately."""
    query_terms = extract_query_terms(queries, normalize)
    ranked = get_top_results(score_documents(index.postings, query_terms), k)
    return with_contexts(*find_hit_contexts(ranked, query_terms, index.docs, n))


def compute_facets(scores: DataFrame, docs: DataFrame, facet_col: str) -> DataFrame:
    """Return the hit count and top hit per query and document ``facet_col`` value, treating null as ''."""
    facet_values = docs.select("doc", F.coalesce(facet_col, F.lit("")).alias(facet_col))
    return (
        scores.join(facet_values, "doc")
        .groupBy("query_id", facet_col)
        .agg(F.count("*").alias("n_hits"), F.max(F.struct("score", "doc")).alias("top"))
        .withColumns({"top_doc": F.col("top.doc"), "top_score": F.col("top.score")})
        .drop("top")
    )


def compute_rank_changes(
    old_page: DataFrame, added_scores: DataFrame, k: int = PAGE_SIZE
) -> DataFrame:
    """Return ``(query_id, doc, score, old_rank, new_rank)`` for hits whose rank changes when documents are added.

    Adding documents does not change existing scores, so the new pages are computed incrementally from the old
    pages and the added scores, without searching the existing corpus again. Ranks outside the top ``k`` are null.
    """
    old_hits = old_page.select(
        "query_id", "doc", "score", F.col("rank").alias("old_rank")
    )
    added_hits = get_top_results(added_scores, k).drop("rank")
    merged = get_top_results(
        old_hits.unionByName(added_hits, allowMissingColumns=True), 2 * k
    )
    return (
        merged.withColumn("new_rank", F.when(F.col("rank") <= k, F.col("rank")))
        .filter(~F.col("old_rank").eqNullSafe(F.col("new_rank")))
        .drop("rank")
    )
