"""Match queries ``(query_id, query_text)`` against postings and rank the hits.

A document's score is the sum of its term frequencies for the query terms, counting repeated query terms each
time. A document is a hit if it matches any term. Hits are sorted by score, then by name, both descending.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsearch.functions import text
from shelfsearch.functions.numbers import digit_count, to_one_based, zero_pad_score
from shelfsearch.plans.joins import skew_aware_join, fanout_join
from shelfsearch.plans.ordering import SLICE_ROWS, add_running_sums, top_k
from shelfsearch.plans.scratch import materialize, get_measured_size
from shelfsearch.sources.keyed import prune_by_keys

PAGE_SIZE = 100


def get_hit_sort_order(score_col: Column | str = "score") -> list[Column]:
    """Return the sort order for search results: score, then document name, both descending."""
    return [F.desc(score_col), F.desc("doc")]


def tokenize_query(query: Column | str, normalize: bool = True) -> Column:
    """Split a query into normalized terms, or into raw tokens if ``normalize`` is false."""
    return text.terms(query) if normalize else text.tokens(query)


def extract_query_terms(queries: DataFrame, normalize: bool = True) -> DataFrame:
    """Return ``(query_id, term_no, term)`` for each query term, including duplicates, numbered from 1."""
    exploded_terms = F.posexplode(tokenize_query("query_text", normalize)).alias(
        "offset", "term"
    )
    return queries.select("query_id", exploded_terms).select(
        "query_id", to_one_based("offset").alias("term_no"), "term"
    )


def count_query_terms(query_terms: DataFrame) -> DataFrame:
    """Return ``(query_id, term, repeats)`` with the number of occurrences of each term in each query."""
    return query_terms.groupBy("query_id", "term").agg(F.count("*").alias("repeats"))


def match_postings(postings: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Join ``query_terms`` to ``postings`` on ``term``."""
    query_terms = materialize(query_terms)
    return fanout_join(
        prune_by_keys(postings, "term", query_terms),
        query_terms,
        "term",
        spread_by="doc",
    )


def score_documents(postings: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Return ``(query_id, doc, score)`` for every hit of every query."""
    scores = (
        match_postings(postings, query_terms)
        .groupBy("query_id", "doc")
        .agg(F.sum("tf").alias("score"))
    )
    return scores.filter(F.col("score") > 0)


def get_top_results(
    scores: DataFrame, k: int = PAGE_SIZE, by: Column | str = "score"
) -> DataFrame:
    """Return the top ``k`` hits per query, with ``query_id``, ``rank`` and the other columns of ``scores``."""
    other_cols = [name for name in scores.columns if name != "query_id"]
    return top_k(scores, "query_id", get_hit_sort_order(by), k).select(
        "query_id", "rank", *other_cols
    )


def rank_results(scores: DataFrame) -> DataFrame:
    """Return ``(query_id, rank, doc, score)`` for all hits, splitting large result sets across tasks."""
    ranked = add_running_sums(
        scores, ["query_id"], ["score", "doc"], descending=True, rank=F.lit(1)
    )
    return ranked.select("query_id", "rank", "doc", "score")


def compute_result_stats(scores: DataFrame, queries: DataFrame) -> DataFrame:
    """Return ``n_hits``, ``top_score`` and its digit count ``score_width`` per query, including zero-hit queries."""
    hit_stats = scores.groupBy("query_id").agg(
        F.count("*").alias("n_hits"), F.max("score").alias("top_score")
    )
    return (
        queries.select("query_id")
        .join(hit_stats, "query_id", "left")
        .withColumn("score_width", digit_count(F.col("top_score")).cast("long"))
        .fillna(0, ["n_hits", "score_width"])
    )


def add_padded_scores(scores: DataFrame) -> DataFrame:
    """Add ``score_text``, the score zero-padded to the width of the query's top score, e.g. 92, 13, 06."""
    top_scores = scores.groupBy("query_id").agg(F.max("score").alias("top_score"))
    joined = skew_aware_join(scores, top_scores, "query_id", spread_by="doc")
    return joined.withColumn(
        "score_text", zero_pad_score(F.col("score"), F.col("top_score"))
    ).drop("top_score")


def prefilter_top_postings(postings: DataFrame, k: int) -> DataFrame:
    """Return a superset of the top ``k`` postings per term, including ties.

    Large inputs are pruned using a per-term histogram of term frequencies, leaving fewer rows to sort.
    """
    postings = materialize(postings)
    if get_measured_size(postings).n_rows <= SLICE_ROWS:
        return postings
    cumulative_count = F.sum("count").over(
        Window.partitionBy("term").orderBy(F.desc("tf"))
    )
    tf_histogram = (
        postings.groupBy("term", "tf").count().withColumn("reached", cumulative_count)
    )
    tf_thresholds = (
        tf_histogram.filter(F.col("reached") >= k)
        .groupBy("term")
        .agg(F.max("tf").alias("floor"))
    )
    joined = skew_aware_join(
        postings, tf_thresholds, "term", spread_by="doc", how="left"
    )
    return joined.filter(F.isnull("floor") | (F.col("tf") >= F.col("floor"))).drop(
        "floor"
    )


def get_top_postings(postings: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Return ``(term, rank, doc, tf)`` for the top ``k`` results of every single-term query."""
    return top_k(
        prefilter_top_postings(postings, k), "term", get_hit_sort_order("tf"), k
    ).select("term", "rank", "doc", "tf")
