"""Reports on corpus statistics, vocabulary and index consistency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsearch.functions import text
from shelfsearch.functions.times import utc_month
from shelfsearch.operators.indexing import (
    count_terms_per_document,
    normalize_tokens,
    compute_term_stats,
)
from shelfsearch.plans.joins import skew_aware_join
from shelfsearch.plans.ordering import add_running_sums
from shelfsearch.plans.scratch import materialize, materialize_with_metric

# Key columns that identify a group of books in a report.
GROUP = ("group_kind", "group_value")


def token_report(docs: DataFrame) -> DataFrame:
    """Return ``(token, term, n_tokens, n_docs)``: each token's counts and normalized term, null if it has none."""
    token_stats = compute_term_stats(
        count_terms_per_document(docs, text.tokens("text"))
    ).toDF("token", "n_docs", "n_tokens")
    return normalize_tokens(token_stats).select("token", "term", "n_tokens", "n_docs")


def term_dictionary(postings: DataFrame) -> DataFrame:
    """Return ``(term, df, cf, rank, cum_share)``: all terms by frequency, with the cumulative share of occurrences."""
    term_stats, n_terms = materialize_with_metric(
        compute_term_stats(postings), F.sum("cf")
    )
    ranked = add_running_sums(
        term_stats, [], [-F.col("cf"), "term"], rank=F.lit(1), covered=F.col("cf")
    )
    return ranked.select(
        "term",
        "df",
        "cf",
        "rank",
        F.try_divide("covered", F.lit(n_terms)).alias("cum_share"),
    )


def _book_and_term_rows(books: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` and ``term`` for each distinct term in a book, plus one book-level row with a null term.

    Aggregating both row types together scans the text only once. ``columns`` may reference the book's ``terms``.
    """
    projected = books.withColumn("terms", text.terms("text")).select(*columns, "terms")
    terms_with_null = F.array_append(
        F.array_distinct("terms"), F.lit(None).cast("string")
    )
    return projected.withColumn("term", F.explode(terms_with_null)).drop("terms")


def vocabulary_growth(books: DataFrame) -> DataFrame:
    """Return ``n_docs``, ``n_postings``, ``new_terms`` and running ``total_terms`` per UTC month of ``modified_at``."""
    is_term = F.col("term").isNotNull()
    month = F.col("month_start")
    dated_books = books.filter(F.col("modified_at").isNotNull())
    monthly_stats = (
        _book_and_term_rows(dated_books, utc_month("modified_at").alias("month_start"))
        .groupBy("term", month)
        .count()
        .withColumn(
            "is_new", is_term & (month == F.min(month).over(Window.partitionBy("term")))
        )
        .groupBy(month)
        .agg(
            F.sum(F.when(~is_term, F.col("count"))).alias("n_docs"),
            F.sum(F.when(is_term, F.col("count")).otherwise(0)).alias("n_postings"),
            F.count_if("is_new").alias("new_terms"),
        )
    )
    return add_running_sums(monthly_stats, [], [month], total_terms=F.col("new_terms"))


def ensure_total_row(report: DataFrame) -> DataFrame:
    """Ensure that a ``report`` of counts by ``GROUP`` has an ``all`` row, zero-filled if the corpus is empty."""
    total_row = (
        report.sparkSession.range(1, numPartitions=1)
        .select(F.lit("all"), F.lit(""))
        .toDF(*GROUP)
    )
    counts = (
        F.zeroifnull(F.max(name)).alias(name) for name in report.drop(*GROUP).columns
    )
    return (
        report.unionByName(total_row, allowMissingColumns=True)
        .groupBy(*GROUP)
        .agg(*counts)
    )


def corpus_summary(books: DataFrame) -> DataFrame:
    """Summarize size, vocabulary and unsearchable books per ``account``, per ``shelf`` and overall (``all``).

    Returns ``(group_kind, group_value, n_docs, n_unsearchable, n_bytes, n_terms, n_distinct)``. A null account
    or shelf is treated as ''.
    """
    measures = {
        "n_docs": F.lit(1),
        "n_unsearchable": (F.size("terms") == 0).cast("int"),
        "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)),
        "n_terms": F.size("terms"),
    }
    groups = F.stack(
        F.lit(3),
        F.lit("account"),
        "account",
        F.lit("shelf"),
        "shelf",
        F.lit("all"),
        F.lit(""),
    )
    measure_cols = (value.alias(name) for name, value in measures.items())
    return ensure_total_row(
        _book_and_term_rows(
            books.fillna("", ["account", "shelf"]), "account", "shelf", *measure_cols
        )
        .select(groups.alias("group_kind", "group_value"), "term", *measures)
        .groupBy("group_kind", "group_value")
        .agg(
            *(
                F.sum(F.when(F.col("term").isNull(), F.col(name))).alias(name)
                for name in measures
            ),
            F.count_distinct("term").alias("n_distinct"),
        )
    )


def audit_postings(index_postings: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Return ``(term, doc, index_tf, count_tf, problem)`` for mismatches between an index and its source term counts.

    ``problem`` is ``missing`` (not in the index), ``extra`` (only in the index) or ``differs``. Only documents
    present in both inputs are audited.
    """
    joined = materialize(
        index_postings.withColumnRenamed("tf", "index_tf").join(
            term_counts.withColumnRenamed("tf", "count_tf"), ["term", "doc"], "full"
        )
    )
    in_both_inputs = (F.count("index_tf") > 0) & (F.count("count_tf") > 0)
    shared_docs = (
        joined.groupBy("doc")
        .agg(in_both_inputs.alias("shared"))
        .filter("shared")
        .select("doc")
    )
    mismatches = joined.filter(~F.col("index_tf").eqNullSafe(F.col("count_tf")))
    problem = (
        F.when(F.isnull("index_tf"), "missing")
        .when(F.isnull("count_tf"), "extra")
        .otherwise("differs")
    )
    return skew_aware_join(
        mismatches, shared_docs, "doc", spread_by="term", how="left_semi"
    ).select("term", "doc", "index_tf", "count_tf", problem.alias("problem"))
