"""Quality filtering that compares each document with the reference distribution of its language.

Each document has two histograms, one of character classes and one of its language's most frequent words. Both are
compared with the language's reference by Jensen-Shannon distance. Symbol-heavy tables, all-caps text, keyword lists
and text in another language all have large distances. References are computed from the corpus itself, so no word
lists are needed. Only built-in expressions are used, and document text is not shuffled for scoring.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsearch.llm.arrays import let, filter_duplicates_by_key, total
from shelfsearch.llm.rows import filter_kept_rows, row_key, text_or_empty
from shelfsearch.plans.joins import skew_aware_join
from shelfsearch.plans.ordering import top_k
from shelfsearch.plans.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 5

# The characters that make up most prose: lowercase or caseless letters, combining marks and whitespace.
_PLAIN_CHARS_PATTERN = r"[a-z\x20\x09-\x0D]+|[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
# The other character classes: markup symbols, uppercase letters, digits and sentence punctuation.
_SPECIAL_CHAR_CLASSES = (SYMBOLS, r"[\p{Lu}\p{Lt}]", r"\p{N}", r"[\p{P}&&[^#*%&]]")
_POSITION_BITS = 32
# Tokens whose average length exceeds this are not treated as single words.
_LONG_WORD_CHARS = 20


class QualityRules(NamedTuple):
    """Thresholds that a document must meet to pass the quality filter.

    Both histograms are scored for texts with at least ``min_sample_words`` words. Regardless of word count, the
    character histogram is scored for texts with at least ``min_sample_chars`` characters, roughly the length of
    that many short words. A language needs ``min_reference_size`` distinct histograms of such texts for a reference.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.15
    max_word_distance: float = 0.25
    n_common_words: int = 16
    min_sample_words: int = 50
    min_reference_size: int = 10
    min_sample_chars: int = 200


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics for each row of ``docs``, which must have ``doc_id``, ``text`` and ``lang``.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of tokens delimited by ASCII whitespace, of their code
      points, and of the markup symbols among those.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.
    - ``base_failed``: the text has too few words or too many repeated ones.
    - ``char_distance``, ``word_distance``: from 0 to 1, or null if the histogram is not scored.
    - ``kept``: the base rules pass and neither distance exceeds its threshold. Thresholds are relaxed for short
      texts to allow for sampling noise.

    Null text is treated as empty and fails. If ``lang`` is null or has no reference, characters are compared with
    the whole corpus and words are not scored. Duplicate rows get the same result and count once in the references.
    Word frequency ties are broken alphabetically. Empty input returns no rows.
    """
    texts = docs.select("doc_id", row_key("text", "lang"), "lang", text_or_empty())
    common_words = _common_words(texts, rules.n_common_words)
    profiles = materialize(
        _build_profiles(
            skew_aware_join(texts, common_words, "lang", "row_key", how="left"), rules
        )
    )

    has_enough_words = F.col("n_words") >= rules.min_sample_words
    is_scored = {
        "char": has_enough_words | (F.col("n_chars") >= rules.min_sample_chars),
        "word": has_enough_words,
    }
    valid_profiles = {
        unit: profiles.filter(is_scored[unit] & ~F.col("base_failed"))
        for unit in is_scored
    }
    references = _build_reference_histograms(valid_profiles["char"], "char", rules)
    references = references.join(
        _build_reference_histograms(valid_profiles["word"], "word", rules),
        "lang",
        "left",
    )
    global_row = _build_reference_histograms(
        valid_profiles["char"].withColumn("lang", F.lit("")), "char", rules
    ).first()
    global_char_reference = F.lit(global_row and global_row["char_reference"]).cast(
        "array<double>"
    )
    scored = (
        skew_aware_join(profiles, references, "lang", "row_key", how="left")
        .withColumn(
            "char_reference", F.coalesce("char_reference", global_char_reference)
        )
        .withColumns(
            {
                f"{unit}_distance": F.when(
                    is_scored[unit], _distance_to_reference(unit)
                )
                for unit in is_scored
            }
        )
    )
    is_outlier = _exceeds_distance_limit(
        "char", rules.max_char_distance
    ) | _exceeds_distance_limit("word", rules.max_word_distance)
    return scored.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        (~F.col("base_failed") & ~is_outlier).alias("kept"),
        *("char_distance", "word_distance", "row_key"),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns."""
    return filter_kept_rows(docs, row_key("text", "lang"), assess_quality(docs, rules))


def jensen_shannon(p_dist: Column, q_dist: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance between two arrays that each sum to 1."""

    def half_kl_term(prob: Column, other_prob: Column) -> Column:
        return F.when(
            prob > 0, prob * F.log2(2 * prob / (prob + other_prob)) / 2
        ).otherwise(0.0)

    return F.sqrt(
        F.abs(
            total(
                F.zip_with(
                    p_dist, q_dist, lambda p, q: half_kl_term(p, q) + half_kl_term(q, p)
                ),
                "double",
            )
        )
    )


def _split_words() -> Column:
    # Splitting on a single literal character avoids regex matching.
    return F.array_remove(
        F.split(F.regexp_replace("text", r"[\x09-\x0D]", " "), " "), ""
    )


def _common_words(texts: DataFrame, n_words: int) -> DataFrame:
    """Return ``(lang, common, longest)``: each language's top alphabetic words and their maximum byte length."""
    counts = (
        texts.select("lang", F.explode(_split_words()).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    # Tying the regex check to the count makes it run once per distinct word instead of once per occurrence.
    counts = counts.withColumn(
        "count", F.when(F.col("word").rlike(r"^[\p{L}\p{M}]+\z"), F.col("count"))
    )
    top_words = top_k(counts, "lang", [F.desc("count"), "word"], n_words).filter(
        F.col("count").isNotNull()
    )
    return top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list("word")).alias("common"),
        F.max(F.octet_length("word")).alias("longest"),
    )


def _build_profiles(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the counts and the character and word histograms for each text."""
    words = F.col("words")
    special_chars = F.col("marked")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    counts = texts.withColumns(
        {
            "words": _split_words(),
            "marked": F.regexp_replace("text", _PLAIN_CHARS_PATTERN, ""),
        }
    ).select(
        *("doc_id", "row_key", "lang"),
        F.length("text").alias("n_chars"),
        F.length(special_chars).alias("n_marked"),
        F.size(words).cast("long").alias("n_words"),
        F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
        let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))
        .cast("long")
        .alias("n_dup_lines"),
        _n_repeat_words(words).alias("n_repeat_words"),
        F.array(
            *(
                F.regexp_count(special_chars, F.lit(pattern))
                for pattern in _SPECIAL_CHAR_CLASSES
            )
        ).alias("by_class"),
        _common_word_counts(words).alias("by_word"),
    )
    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    n_special = F.col("n_marked")
    class_counts = F.col("by_class")
    word_counts = F.col("by_word")
    other_char_counts = F.array(
        n_special - total(class_counts),
        word_chars - n_special,
        F.col("n_chars") - word_chars,
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    return counts.select(
        *(
            "doc_id",
            "row_key",
            "lang",
            "n_chars",
            "n_words",
            "word_chars",
            "n_dup_lines",
            "n_repeat_words",
        ),
        class_counts[_SPECIAL_CHAR_CLASSES.index(SYMBOLS)]
        .cast("long")
        .alias("n_symbols"),
        ((n_words < rules.min_words) | is_repetitive).alias("base_failed"),
        F.concat(class_counts, other_char_counts).alias("char_histogram"),
        F.concat(word_counts, F.array(n_words - total(word_counts))).alias(
            "word_histogram"
        ),
    )


def _common_word_counts(words: Column) -> Column:
    """Count occurrences of each of the row's ``common`` words, or return null if its language has none."""
    matches = F.filter(
        words,
        lambda word: (F.octet_length(word) <= F.col("longest"))
        & F.array_contains("common", word),
    )
    return let(
        matches,
        lambda arr: F.transform(
            "common", lambda word: F.size(arr) - F.size(F.array_remove(arr, word))
        ),
    )


def _n_repeat_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    N-grams are first sorted as packed longs, with a hash of every other word in the high bits and the position in
    the low bits. Only those with a duplicate hash are built as strings and compared in full, so the count is exact
    and ordinary prose allocates very few strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def pack_ngram_key(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)[::2]), _POSITION_BITS) + start

    def resolve_ngram(key: Column) -> Column:
        start = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return total(gaps)

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))
    )
    keys = F.transform(start_words, pack_ngram_key)
    candidates = F.transform(
        filter_duplicates_by_key(keys, lambda key: F.shiftright(key, _POSITION_BITS)),
        resolve_ngram,
    )
    return let(
        F.sort_array(
            filter_duplicates_by_key(candidates, lambda ngram: ngram["window"])["start"]
        ),
        count_covered_words,
    )


def _normalize_counts(counts: Column) -> Column:
    return let(
        total(counts, "double"),
        lambda n_total: F.transform(counts, lambda count: F.try_divide(count, n_total)),
    )


def _build_reference_histograms(
    profiles: DataFrame, unit: str, rules: QualityRules
) -> DataFrame:
    """Compute each bin's median share per language, normalized to sum to 1. Medians are robust to outliers.

    Shares are rounded to three decimals and pre-aggregated, so each median buffers at most 1001 values.
    """
    histogram = F.col(f"{unit}_histogram")
    samples = profiles.select("lang", histogram).distinct()
    medians = (
        samples.select(
            "lang", F.posexplode(_normalize_counts(histogram)).alias("bin", "share")
        )
        .groupBy("lang", "bin", F.round("share", 3).alias("share"))
        .count()
        .groupBy("lang", "bin")
        .agg(
            F.percentile("share", 0.5, F.col("count")).alias("median"),
            F.sum("count").alias("size"),
        )
        .filter(F.col("size") >= rules.min_reference_size)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("bin", "median")))["median"].alias(
                "medians"
            )
        )
    )
    return medians.select(
        "lang", _normalize_counts(F.col("medians")).alias(f"{unit}_reference")
    )


def _distance_to_reference(unit: str) -> Column:
    return jensen_shannon(
        _normalize_counts(F.col(f"{unit}_histogram")), F.col(f"{unit}_reference")
    )


def _exceeds_distance_limit(unit: str, limit: float) -> Column:
    """Check whether the squared distance exceeds ``limit**2`` by more than twice the expected sampling divergence.

    The sample size is the word count for both histograms, since characters within a word are not independent. For
    text with few spaces, the character sample size is the equivalent number of ``_LONG_WORD_CHARS``-long words.
    """
    sample_size = (
        F.greatest("n_words", F.col("word_chars") / _LONG_WORD_CHARS)
        if unit == "char"
        else F.col("n_words")
    )
    expected_divergence = F.try_divide(
        F.size(f"{unit}_histogram") - 1, 8 * math.log(2) * sample_size
    )
    return F.coalesce(
        F.col(f"{unit}_distance") ** 2 > limit**2 + 2 * expected_divergence,
        F.lit(False),
    )
