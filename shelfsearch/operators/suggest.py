"""Search suggestions: autocomplete, next-word prediction and related terms."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsearch.functions import text
from shelfsearch.operators.indexing import count_term_occurrences
from shelfsearch.plans.joins import skew_aware_join
from shelfsearch.plans.ordering import top_k
from shelfsearch.plans.scratch import materialize, materialize_with_metric
from shelfsearch.plans.sizing import estimate_partition_count, get_shuffle_partitions
from shelfsearch.session import override_settings

MAX_SUGGESTIONS = 4
# Number of term pairs one task can aggregate in memory, even if all are distinct.
TASK_PAIRS = 2_000_000

# A stem's join key is its longest prefix with one of these lengths; the full stem is compared after the join.
# Spacing the larger lengths exponentially keeps total key size linear for long inputs, such as pasted text.
_EXACT_KEY_LENGTH = 32
_KEY_LENGTHS = [*range(1, _EXACT_KEY_LENGTH), *(2**power for power in range(5, 31))]


def _get_key_lengths(word: str) -> Column:
    lengths = F.expr(f"array({', '.join(map(str, _KEY_LENGTHS))})")
    is_short = F.length(word) <= _EXACT_KEY_LENGTH
    valid_lengths = F.filter(lengths, lambda length: length <= F.length(word))
    return F.when(is_short, F.slice(lengths, 1, F.length(word))).otherwise(
        valid_lengths
    )


def get_top_completions(
    stems: DataFrame,
    candidates: DataFrame,
    value_col: str,
    weight: str,
    k: int = MAX_SUGGESTIONS,
) -> DataFrame:
    """Return ``(stem, rank, value_col, weight)`` for each non-empty stem's top ``k`` prefix matches by ``weight``."""
    join_key = F.left("stem", F.array_max(_get_key_lengths("stem")))
    keyed_stems = (
        stems.select("stem")
        .filter(F.col("stem") != "")
        .distinct()
        .withColumn("key", join_key)
    )
    keyed_candidates = candidates.withColumn(
        "length", F.explode(_get_key_lengths(value_col))
    ).select(value_col, weight, F.left(value_col, "length").alias("key"))
    matches = skew_aware_join(
        keyed_candidates, keyed_stems, "key", spread_by=value_col
    ).filter(F.startswith(value_col, "stem"))
    return top_k(matches, "stem", [F.desc(weight), value_col], k).select(
        "stem", "rank", value_col, weight
    )


def _complete_prefixes(
    keystrokes: DataFrame,
    stem: Column,
    candidates: DataFrame,
    value_col: str,
    weight: str,
) -> DataFrame:
    prefixes = materialize(
        keystrokes.select("prefix").distinct().withColumn("stem", stem)
    )
    completions = get_top_completions(prefixes, candidates, value_col, weight)
    return skew_aware_join(prefixes, completions, "stem", spread_by="prefix").select(
        "prefix", "rank", value_col, weight
    )


def suggest_terms(keystrokes: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``(prefix, rank, term, cf)`` for the most frequent terms completing the last word of each ``prefix``."""
    return _complete_prefixes(
        keystrokes, text.partial_term("prefix"), vocabulary, "term", "cf"
    )


def suggest_queries(keystrokes: DataFrame, searches: DataFrame) -> DataFrame:
    """Return ``(prefix, rank, suggestion, n_requests)`` for the most frequent queries starting with each ``prefix``."""
    query_counts = searches.groupBy(F.col("query").alias("suggestion")).agg(
        F.count("*").alias("n_requests")
    )
    return _complete_prefixes(
        keystrokes,
        text.joined_terms("prefix"),
        query_counts,
        "suggestion",
        "n_requests",
    )


def build_term_pairs(docs: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(term, next_term)``, pairing each occurrence with the next ``max_distance`` terms in its document."""
    next_term_cols = [f"follower_{offset}" for offset in range(max_distance)]
    return (
        docs.select(text.terms("text").alias("terms"))
        .select(
            F.inline(text.sliding_windows("terms", max_distance + 1)).alias(
                "term", *next_term_cols
            )
        )
        .select(
            "term", F.stack(F.lit(max_distance), *next_term_cols).alias("next_term")
        )
        .filter(F.col("next_term").isNotNull())
    )


def suggest_next_words(docs: DataFrame, k: int = MAX_SUGGESTIONS) -> DataFrame:
    """Return ``(term, rank, next_term, n_times)`` for the ``k`` most frequent bigrams starting with each term."""
    counts = (
        build_term_pairs(docs, 1)
        .groupBy("term", "next_term")
        .agg(F.count("*").alias("n_times"))
    )
    return top_k(counts, "term", [F.desc("n_times"), "next_term"], k).select(
        "term", "rank", "next_term", "n_times"
    )


def count_cooccurrences(
    docs: DataFrame, max_distance: int, min_count: int, compact: bool = False
) -> DataFrame:
    """Count co-occurrences of distinct terms within ``max_distance`` positions.

    Returns ``(term, related, n_near)`` in both directions. With ``compact``, pairs are grouped by one concatenated
    key instead of two columns, which reduces hash table and shuffle size. Only the output row order differs.
    """
    term = F.col("term")
    next_term = F.col("next_term")
    keys = [
        F.least(term, next_term).alias("low"),
        F.greatest(term, next_term).alias("high"),
    ]
    low = "low"
    high = "high"
    if compact:
        # Terms never contain spaces, so a space is a safe delimiter.
        keys = [F.concat_ws(" ", *keys).alias("pair")]
        low = F.substring_index("pair", " ", 1)
        high = F.substring_index("pair", " ", -1)
    symmetric_pairs = F.stack(F.lit(2), low, high, high, low).alias("term", "related")
    return (
        build_term_pairs(docs, max_distance)
        .filter(term != next_term)
        .groupBy(*keys)
        .agg(F.count("*").alias("n_near"))
        .filter(F.col("n_near") >= min_count)
        .select(symmetric_pairs, "n_near")
    )


def find_related_terms(
    docs: DataFrame, max_distance: int = 3, min_count: int = 5, k: int = 10
) -> DataFrame:
    """Return ``(term, rank, related, n_near, strength)`` for each term's top ``k`` co-occurring terms by strength.

    ``strength`` is ``n_near`` divided by the sum of both terms' frequencies, so common words do not dominate.
    Term pairs are much larger than the source text, so the partition count scales with the word count.
    """
    term_counts, n_words = materialize_with_metric(
        count_term_occurrences(docs), F.sum("cf")
    )
    spark = docs.sparkSession
    n_partitions = max(
        estimate_partition_count(docs), math.ceil(max_distance * n_words / TASK_PAIRS)
    )
    with override_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                max(n_partitions, get_shuffle_partitions(spark))
            )
        },
    ):
        pairs = materialize(
            count_cooccurrences(
                docs.repartition(n_partitions, "doc"),
                max_distance,
                min_count,
                compact=True,
            )
        )
    pairs = skew_aware_join(pairs, term_counts, "term", spread_by="related")
    pairs = skew_aware_join(
        pairs, term_counts.toDF("related", "related_cf"), "related", spread_by="term"
    )
    pairs = pairs.withColumn(
        "strength", F.col("n_near") / (F.col("cf") + F.col("related_cf"))
    )
    top_pairs = top_k(pairs, "term", [F.desc("strength"), "related"], k)
    return top_pairs.select("term", "rank", "related", "n_near", "strength")
