"""Readers and writers for the legacy text formats used to exchange indexes, term counts and scores.

=========== ==========================================================
Index line  ``TERM NAME COUNT NAME COUNT``, a space after every field
Count line  ``NAME TERM<tab>COUNT``, or ``(URI TERM ,COUNT)``
Score line  ``NAME<tab>SCORE``
=========== ==========================================================
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch.functions import text
from shelfsearch.functions.numbers import COUNT_PATTERN, parse_count
from shelfsearch.operators.indexing import Index, build_posting_lists
from shelfsearch.sources.folders import scan_text_files

# The two count line formats. Capture groups: document name or URI, term (possibly empty) and count.
TABBED_COUNT_LINE_PATTERN = rf"\A(\S+) (\S*)\t({COUNT_PATTERN})\z"
BRACKETED_COUNT_LINE_PATTERN = rf"\A\((\S+) (\S*) ,({COUNT_PATTERN})\)\z"


class ParsedLines(NamedTuple):
    """The ``postings`` parsed from valid lines, and the ``rejected`` input rows, each with a ``reason``."""

    postings: DataFrame
    rejected: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as ``(source_file, line)`` rows."""
    return scan_text_files(spark, path).withColumnRenamed("doc", "source_file")


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line").rlike(r"\S"))


def _deduplicate_postings(postings: DataFrame) -> DataFrame:
    """Keep the highest count per term and document, since legacy files contain duplicate and stale entries."""
    return postings.groupBy("term", "doc").agg(F.max("tf").alias("tf"))


def parse_index_lines(lines: DataFrame) -> ParsedLines:
    """Parse the ``line`` column as index lines.

    Fields are positional, so one malformed field makes the rest unreliable and the entire line is rejected.
    """
    fields = F.col("fields")
    invalid_counts = F.filter(
        fields,
        lambda field, pos: (pos > 0) & (pos % 2 == 0) & parse_count(field).isNull(),
    )
    reason = (
        F.when(F.size(fields) == 1, "term_alone")
        .when(F.size(fields) % 2 == 0, "unpaired_field")
        .when(F.size(invalid_counts) > 0, "bad_count")
    )
    validated_lines = (
        _drop_blank_lines(lines)
        .withColumn("fields", text.tokens("line"))
        .withColumn("reason", reason)
    )
    postings = (
        validated_lines.filter(F.col("reason").isNull())
        .select(
            F.get(fields, 0).alias("term"),
            F.posexplode(text.sliding_windows(fields, 2)).alias("place", "pair"),
        )
        .filter(F.col("place") % 2 == 1)
        .select("term", "pair.*")
        .toDF("term", "doc", "tf")
        .withColumn("tf", F.col("tf").try_cast("long"))
    )
    return ParsedLines(
        _deduplicate_postings(postings),
        validated_lines.filter(F.col("reason").isNotNull()).drop("fields"),
    )


def parse_count_lines(lines: DataFrame) -> ParsedLines:
    """Parse the ``line`` column as count lines in either format.

    Legacy tools also counted tokens that normalize to an empty term. Those lines are well-formed, so they are
    skipped rather than rejected.
    """
    line = F.col("line")
    is_tabbed = line.rlike(TABBED_COUNT_LINE_PATTERN)
    is_bracketed = line.rlike(BRACKETED_COUNT_LINE_PATTERN)

    def extract_field(group: int) -> Column:
        bracketed_field = F.regexp_extract(line, BRACKETED_COUNT_LINE_PATTERN, group)
        return F.when(
            is_tabbed, F.regexp_extract(line, TABBED_COUNT_LINE_PATTERN, group)
        ).otherwise(bracketed_field)

    postings = lines.filter(is_tabbed | is_bracketed).select(
        extract_field(2).alias("term"),
        F.when(is_tabbed, extract_field(1))
        .otherwise(text.document_name(extract_field(1)))
        .alias("doc"),
        extract_field(3).try_cast("long").alias("tf"),
    )
    ends_with_count = line.rlike(rf"(\t{COUNT_PATTERN}| ,{COUNT_PATTERN}\))\z")
    reason = F.when(ends_with_count, "shifted_fields").otherwise("bad_count")
    rejected = (
        _drop_blank_lines(lines)
        .filter(~is_tabbed & ~is_bracketed)
        .withColumn("reason", reason)
    )
    return ParsedLines(
        _deduplicate_postings(postings.filter(F.col("term") != "")), rejected
    )


def summarize_rejections_by_file(lines: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rejection count and rate per file and reason as ``(source_file, reason, n_lines, share)``."""
    line_counts = lines.groupBy("source_file").agg(F.count("*").alias("n_all"))
    return (
        rejected.groupBy("source_file", "reason")
        .agg(F.count("*").alias("n_lines"))
        .join(line_counts, "source_file")
        .select(
            "source_file",
            "reason",
            "n_lines",
            (F.col("n_lines") / F.col("n_all")).alias("share"),
        )
    )


def _doc_name_has_whitespace() -> Column:
    return F.col("doc").rlike(text.WHITESPACE_PATTERN)


def _find_unexportable_docs(index: Index) -> DataFrame:
    return index.docs.filter(_doc_name_has_whitespace()).select(
        "doc", F.lit("white_space_in_name").alias("reason")
    )


def _write_lines(df: DataFrame, line: Column, path: str) -> None:
    df.select(line).write.mode("overwrite").text(path)


def write_index_lines(postings: DataFrame, path: str, whole: bool = True) -> None:
    """Write one index line per term, overwriting existing output. Document names must not contain whitespace.

    If ``whole`` is false, frequent terms are split across multiple lines, which ``import_index`` also supports.
    """
    _write_lines(
        build_posting_lists(postings, whole=whole),
        F.concat_ws(" ", "term", "postings", F.lit("")),
        path,
    )


def export_index(
    index: Index, path: str, rejected_path: str, whole: bool = True
) -> None:
    """Export ``index`` as index lines. Documents with whitespace in their names are listed at ``rejected_path``."""
    write_index_lines(index.postings.filter(~_doc_name_has_whitespace()), path, whole)
    _find_unexportable_docs(index).write.parquet(rejected_path, mode="overwrite")


def export_term_counts(index: Index, path: str, rejected_path: str) -> None:
    """Export ``index`` as tabbed count lines. Documents with unsupported names are listed at ``rejected_path``."""
    line = F.concat("doc", F.lit(" "), "term", F.lit("\t"), F.col("tf").cast("string"))
    _write_lines(index.postings.filter(~_doc_name_has_whitespace()), line, path)
    _find_unexportable_docs(index).write.parquet(rejected_path, mode="overwrite")


def write_score_lines(scores: DataFrame, path: str) -> None:
    """Write one score line per hit, overwriting existing output."""
    _write_lines(scores, F.concat_ws("\t", "doc", "score"), path)


def import_index(spark: SparkSession, path: str, quarantine_path: str) -> DataFrame:
    """Read postings from the index files at ``path``. Malformed lines are written to ``quarantine_path``."""
    postings, rejected = parse_index_lines(read_lines(spark, path))
    rejected.write.parquet(quarantine_path, mode="overwrite")
    return postings


def invert_term_counts(
    spark: SparkSession,
    path: str,
    index_path: str,
    quarantine_path: str,
    whole: bool = True,
) -> DataFrame:
    """Convert the count files at ``path`` to index files. Malformed lines are written to ``quarantine_path``.

    Returns the written index as ``(term, n_docs, postings)``. If ``whole`` is false, frequent terms span multiple rows.
    """
    postings, rejected = parse_count_lines(read_lines(spark, path))
    rejected.write.parquet(quarantine_path, mode="overwrite")
    write_index_lines(postings, index_path, whole)
    term_and_postings = F.split(F.rtrim("value"), " ", 2)
    n_docs = (F.regexp_count("value", F.lit(" ")) / 2).cast("long")
    written_index = spark.read.text(index_path).select(
        term_and_postings[0], n_docs, term_and_postings[1]
    )
    return written_index.toDF("term", "n_docs", "postings")
