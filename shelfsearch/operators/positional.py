"""Phrase and proximity search over positional postings ``(term, doc, positions)``.

Positions are grouped per query and document, so group size is bounded by the document length.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsearch.functions import text
from shelfsearch.operators.indexing import build_positional_postings
from shelfsearch.operators.scoring import match_postings
from shelfsearch.sources.keyed import read_keyed, write_keyed


def write_positional_index(docs: DataFrame, path: str) -> None:
    """Write the positional postings of ``docs`` to a table keyed by term, overwriting any existing table."""
    write_keyed(build_positional_postings(docs), path, "term")


def read_positional_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the positional postings written by ``write_positional_index``."""
    return read_keyed(spark, path, "term string, doc string, positions array<int>")


def _match_all_terms(
    postings: DataFrame, queries: DataFrame, terms: Column
) -> DataFrame:
    """Collect each term's ``offset`` and ``positions`` as ``places``, per query and document matching all ``terms``."""
    query_terms = queries.select(
        "query_id",
        F.size(terms).alias("n_terms"),
        F.posexplode(terms).alias("offset", "term"),
    )
    return (
        match_postings(postings, query_terms)
        .groupBy("query_id", "doc", "n_terms")
        .agg(F.collect_list(F.struct("offset", "positions")).alias("places"))
        .filter(F.size("places") == F.col("n_terms"))
    )


def score_phrase_queries(postings: DataFrame, queries: DataFrame) -> DataFrame:
    """Return ``(query_id, doc, score, first_at)``: the number of phrase matches and the position of the first.

    Overlapping matches are all counted.
    """
    candidate_starts = F.transform(
        "places",
        lambda term: F.transform(
            term["positions"], lambda position: position - term["offset"]
        ),
    )
    phrase_starts = F.aggregate(
        candidate_starts,
        F.lit(None).cast("array<int>"),
        lambda acc, starts: F.coalesce(F.array_intersect(acc, starts), starts),
    )
    return (
        _match_all_terms(postings, queries, text.terms("query_text"))
        .select("query_id", "doc", F.explode(phrase_starts).alias("start"))
        .groupBy("query_id", "doc")
        .agg(F.count("*").alias("score"), F.min("start").cast("long").alias("first_at"))
    )


def find_proximity_spans(postings: DataFrame, queries: DataFrame) -> DataFrame:
    """Return ``(query_id, doc, span, first_at)``: the shortest span covering all query terms, the earliest on ties.

    A span starting at a given occurrence must extend to every term's first occurrence, and to the same-term successor
    of every occurrence before its start. Its end is therefore a running maximum, so each occurrence is visited once.
    """
    end_sentinel = F.lit(2**31 - 1)

    def pair_with_successors(term: Column) -> Column:
        positions = term["positions"]
        return F.transform(
            positions,
            lambda position, i: F.struct(
                position.alias("first_at"),
                F.coalesce(F.get(positions, i + 1), end_sentinel).alias("successor"),
            ),
        )

    max_first_position = F.array_max(
        F.transform("places", lambda term: F.get(term["positions"], 0))
    )
    preceding_rows = (
        Window.partitionBy("query_id", "doc")
        .orderBy("first_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct((F.col("end") - F.col("first_at") + 1).alias("span"), "first_at")
    return (
        _match_all_terms(postings, queries, F.array_distinct(text.terms("query_text")))
        .withColumn("all_seen", max_first_position)
        .select(
            "query_id",
            "doc",
            "all_seen",
            F.inline(F.flatten(F.transform("places", pair_with_successors))),
        )
        .withColumn(
            "end", F.greatest("all_seen", F.max("successor").over(preceding_rows))
        )
        .filter(F.col("end") < end_sentinel)
        .groupBy("query_id", "doc")
        .agg(F.min(span).cast("struct<span: long, first_at: long>").alias("shortest"))
        .select("query_id", "doc", "shortest.*")
    )
