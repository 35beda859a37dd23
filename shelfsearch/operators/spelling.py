"""Spelling correction: find the nearest indexed term within two edits of an out-of-vocabulary word.

Words and terms are joined on signatures (blocking keys) that any two strings within two edits must share. Edit
distance is computed only for these candidate pairs, which finds every match without a cross join.

* Short words use symmetric deletion: two strings within two edits become equal after deleting at most two
  characters from each.
* The number of deletion variants grows quickly with length, so long words are split into three segments
  instead. Two edits leave at least one segment intact and shift it by at most two positions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsearch.functions import text
from shelfsearch.plans.joins import skew_aware_join
from shelfsearch.plans.scratch import materialize
from shelfsearch.plans.sizing import get_shuffle_partitions

MAX_EDITS = 2
MAX_SHORT_WORD_LENGTH = 17

_NUM_SEGMENTS = MAX_EDITS + 1


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _delete_char_at(word_col: str, position_col: str) -> Column:
    """Delete the character at the 1-based ``position_col`` from ``word_col``. Position 0 deletes nothing."""
    return F.concat(
        F.left(word_col, F.col(position_col) - 1),
        F.substr(word_col, F.col(position_col) + 1),
    )


def _generate_deletion_signatures(words: DataFrame, word_col: str) -> DataFrame:
    return (
        words.withColumn("later", _explode_range(0, F.length(word_col)))
        .withColumn("shortened", _delete_char_at(word_col, "later"))
        .withColumn(
            "earlier", _explode_range(0, F.greatest(F.col("later") - 1, F.lit(0)))
        )
        .select(
            *words.columns,
            F.xxhash64(_delete_char_at("shortened", "earlier")).alias("signature")
        )
    )


def _generate_segment_signatures(
    words: DataFrame, word_col: str, tolerance: int
) -> DataFrame:
    """Hash the segments of ``word_col``, varying the word length and segment offset by up to ``tolerance``."""
    length = F.col("length")
    segment_index = F.col("part")
    start, end = (
        F.floor(length * bound / _NUM_SEGMENTS).cast("int")
        for bound in (segment_index, segment_index + 1)
    )
    segment = F.substr(word_col, start + F.col("shift") + 1, end - start)
    return (
        words.withColumn(
            "length",
            _explode_range(
                F.length(word_col) - tolerance, F.length(word_col) + tolerance
            ),
        )
        .filter(length > MAX_SHORT_WORD_LENGTH)
        .withColumn("part", _explode_range(0, _NUM_SEGMENTS - 1))
        .withColumn("shift", _explode_range(-tolerance, tolerance))
        .filter(start + F.col("shift") >= 0)
        .select(
            *words.columns,
            F.xxhash64(length, segment_index, segment).alias("signature")
        )
    )


def find_nearest_terms(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``(term, correction, distance)`` for each term in ``words`` within ``MAX_EDITS`` of a vocabulary term.

    Candidates are ranked by lowest edit distance, then highest collection frequency ``cf``, then code point order.
    """
    words = words.select("term")
    candidates = vocabulary.select(F.col("term").alias("correction"), "cf")
    short_words = words.filter(F.length("term") <= MAX_SHORT_WORD_LENGTH)
    short_candidates = candidates.filter(
        F.length("correction") <= MAX_SHORT_WORD_LENGTH + MAX_EDITS
    )
    word_signatures = _generate_deletion_signatures(short_words, "term").union(
        _generate_segment_signatures(words, "term", 0)
    )
    candidate_signatures = _generate_deletion_signatures(
        short_candidates, "correction"
    ).union(_generate_segment_signatures(candidates, "correction", MAX_EDITS))
    distance = F.levenshtein("term", "correction", MAX_EDITS).cast("long")
    return (
        skew_aware_join(
            candidate_signatures,
            word_signatures.distinct(),
            "signature",
            spread_by="correction",
        )
        .withColumn("distance", distance)
        .filter(F.col("distance") >= 0)
        .groupBy("term")
        .agg(
            F.min(
                F.struct("distance", (-F.col("cf")).alias("rarity"), "correction")
            ).alias("best")
        )
        .select("term", "best.correction", "best.distance")
    )


def correct_spelling(requests: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``(term, n_requests, correction, distance)`` for every query term missing from ``vocabulary``."""
    # Each term explodes into dozens of signatures, so stop Spark coalescing the small vocabulary into few partitions.
    vocabulary = materialize(
        vocabulary.repartition(get_shuffle_partitions(requests.sparkSession), "term")
    )
    unknown_terms = materialize(
        requests.select("request_id", "query_text")
        .distinct()
        .select(F.explode(F.array_distinct(text.terms("query_text"))).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n_requests"))
        .join(vocabulary, "term", "left_anti")
    )
    return unknown_terms.join(
        find_nearest_terms(unknown_terms, vocabulary), "term", "left"
    )
