"""Approximate aggregations using mergeable sketches, whose size does not grow with the input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsearch.functions import text
from shelfsearch.operators.corpus_stats import GROUP, ensure_total_row
from shelfsearch.operators.scoring import extract_query_terms
from shelfsearch.plans.joins import skew_aware_join
from shelfsearch.plans.scratch import materialize_with_metric
from shelfsearch.sources.keyed import lookup_table

# Base-2 logarithms of HyperLogLog sizes. The standard errors are about 0.8% and 1.6%.
VOCABULARY_PRECISION = 14
HIT_COUNT_PRECISION = 12
# A quantile's rank error is at most the query's hit count divided by this value.
QUANTILE_ACCURACY = 2000
# Sized so that the average hash bucket holds one eighth of the frequent-phrase threshold.
CELLS_PER_FREQUENT_PHRASE = 8


def estimate_vocabulary_sizes(books: DataFrame) -> DataFrame:
    """Return ``(group_kind, group_value, est_terms)``: distinct terms per ``account`` (null as '') and for ``all``."""
    groups = F.stack(F.lit(2), F.lit("account"), "account", F.lit("all"), F.lit(""))
    sketches = (
        books.fillna("", ["account"])
        .select(
            "account",
            F.explode_outer(F.array_distinct(text.terms("text"))).alias("term"),
        )
        .groupBy("account")
        .agg(F.hll_sketch_agg("term", VOCABULARY_PRECISION).alias("sketch"))
        .select(groups.alias("group_kind", "group_value"), "sketch")
    )
    estimates = sketches.groupBy(*GROUP).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_terms")
    )
    return ensure_total_row(estimates)


def estimate_hit_counts(postings: DataFrame, queries: DataFrame) -> DataFrame:
    """Add the estimated hit count ``est_hits`` to ``queries``. It is 0 if and only if the query has no hits.

    Each term's documents are sketched once, so a query costs one sketch union per term regardless of its hit count.
    """
    query_terms = extract_query_terms(queries)
    sketches = (
        lookup_table(postings, "term", query_terms)
        .groupBy("term")
        .agg(F.hll_sketch_agg("doc", HIT_COUNT_PRECISION).alias("sketch"))
    )
    estimates = (
        skew_aware_join(query_terms, sketches, "term", spread_by="query_id")
        .groupBy("query_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_hits"))
    )
    return queries.join(estimates, "query_id", "left").fillna(0, ["est_hits"])


def estimate_frequent_phrases(
    docs: DataFrame, length: int = 3, inverse_support: int = 10_000
) -> DataFrame:
    """Return ``(phrase, est_times)`` for ``length``-term phrases with relative frequency above ``1 / inverse_support``.

    Nearly all phrases occur once, and counting them would shuffle the whole corpus. The first pass counts only a
    fixed number of hash buckets. A frequent phrase is always in a frequent bucket, and fewer than ``inverse_support``
    buckets can be frequent, so the second pass counts only the phrases in those buckets. The counts are exact.
    """
    word_cols = [f"word_{i}" for i in range(length)]
    phrases = (
        docs.select(text.terms("text").alias("terms"))
        .select(F.inline(text.sliding_windows("terms", length)).alias(*word_cols))
        .filter(F.col(word_cols[-1]).isNotNull())
        .select(F.concat_ws(" ", *word_cols).alias("phrase"))
        .withColumn(
            "cell",
            F.pmod(
                F.hash("phrase"), F.lit(CELLS_PER_FREQUENT_PHRASE * inverse_support)
            ),
        )
    )
    bucket_counts, n_phrases = materialize_with_metric(
        phrases.groupBy("cell").count(), F.sum("count")
    )
    is_frequent = F.col("count") * inverse_support > n_phrases
    candidates = phrases.join(
        F.broadcast(bucket_counts.filter(is_frequent)), "cell", "left_semi"
    )
    return (
        candidates.groupBy("phrase")
        .count()
        .filter(is_frequent)
        .withColumnRenamed("count", "est_times")
    )


def estimate_score_quantiles(scores: DataFrame) -> DataFrame:
    """Return ``(query_id, n_hits, p50, p90, p99)``: each query's exact hit count and approximate score percentiles."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "score", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return scores.groupBy("query_id").agg(
        F.count("*").alias("n_hits"),
        *(quantiles[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)),
    )
