"""Convert documents ``(doc, text)`` into tokens, terms and postings ``(term, doc, tf)``."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsearch.functions import text
from shelfsearch.plans.ordering import concat_ordered_items
from shelfsearch.plans.scratch import materialize


class Index(NamedTuple):
    """Search index holding postings for scoring and documents for snippets."""

    docs: DataFrame
    postings: DataFrame


def build_index(docs: DataFrame) -> Index:
    """Build a lazily evaluated full index of ``docs``."""
    return Index(docs.select("doc", "text"), compute_term_frequency(docs))


def build_scan_index(docs: DataFrame) -> Index:
    """Like ``build_index``, but for scanning raw text: Spark pushes the search's term filter below the aggregation."""
    postings = _explode_terms(docs).groupBy("term", "doc").agg(F.count("*").alias("tf"))
    return Index(docs.select("doc", "text"), postings)


def _explode_terms(docs: DataFrame) -> DataFrame:
    return docs.select("doc", F.explode(text.terms("text")).alias("term"))


def index_from_postings(postings: DataFrame) -> Index:
    """Build an index from precomputed postings without document text. Its hits have no snippets."""
    postings = materialize(postings)
    return Index(
        postings.select("doc")
        .distinct()
        .withColumn("text", F.lit(None).cast("string")),
        postings,
    )


def tokenize(docs: DataFrame) -> DataFrame:
    """Return ``(doc, token)`` for every token occurrence, without normalization."""
    return docs.select("doc", F.explode(text.tokens("text")).alias("token"))


def normalize_tokens(tokens: DataFrame) -> DataFrame:
    """Add each token's normalized ``term``, which is null if the token has no searchable characters."""
    return tokens.withColumn("term", F.nullif(text.normalize("token"), F.lit("")))


def drop_empty_terms(normalized: DataFrame) -> DataFrame:
    """Return ``(doc, term)`` for tokens with a non-null term."""
    return normalized.filter(F.col("term").isNotNull()).select("doc", "term")


def compute_term_frequency(docs: DataFrame) -> DataFrame:
    """Return the postings of ``docs``: the frequency of each term in each document."""
    return count_terms_per_document(docs, text.terms("text"))


def count_terms_per_document(docs: DataFrame, terms: Column) -> DataFrame:
    """Return ``(term, doc, tf)`` for each distinct element of a document's ``terms`` array."""
    starts = F.col("bounds")
    ends = F.slice("bounds", 2, F.size("bounds"))
    runs = F.arrays_zip(
        F.transform(starts, lambda start: F.get("in_order", start)), starts, ends
    )
    return (
        _group_sorted_items(docs, terms, word_of=lambda term: term)
        .select("doc", F.inline(runs).alias("term", "start", "end"))
        .filter(F.col("end").isNotNull())
        .select("term", "doc", (F.col("end") - F.col("start")).cast("long").alias("tf"))
    )


def build_positional_postings(docs: DataFrame) -> DataFrame:
    """Return ``(term, doc, positions)``, with each term's 1-based positions in ascending order."""

    def build_posting(end: Column, run_index: Column) -> Column:
        start = F.get("bounds", run_index)
        return F.struct(
            F.get("in_order", start)["term"],
            F.slice("in_order", start + 1, end - start)["at"],
        )

    occurrences = F.transform(
        text.terms("text"),
        lambda term, i: F.struct(term.alias("term"), (i + 1).alias("at")),
    )
    postings = F.transform(F.slice("bounds", 2, F.size("bounds")), build_posting)
    return (
        _group_sorted_items(
            docs, occurrences, word_of=lambda occurrence: occurrence["term"]
        )
        .select("doc", F.inline(postings).alias("term", "positions"))
        .select("term", "doc", "positions")
    )


def _group_sorted_items(
    docs: DataFrame, items: Column, word_of: Callable[[Column], Column]
) -> DataFrame:
    """Return ``(doc, in_order, bounds)``: the sorted ``items`` and the boundary offsets of each run of equal terms.

    Each document is a single row, so its terms can be grouped within that row. This needs no shuffle or hash table,
    and frequent terms cannot cause task skew.
    """

    def is_boundary(offset: Column) -> Column:
        return ~word_of(F.get("in_order", offset - 1)).eqNullSafe(
            word_of(F.get("in_order", offset))
        )

    bounds = F.filter(F.sequence(F.lit(0), F.size("in_order")), is_boundary)
    return docs.select("doc", F.sort_array(items).alias("in_order")).withColumn(
        "bounds", bounds
    )


def scan_positional_postings(docs: DataFrame) -> DataFrame:
    """Like ``build_positional_postings``, but for scanning raw text: only the queried terms are aggregated."""
    return (
        docs.select("doc", F.posexplode(text.terms("text")).alias("offset", "term"))
        .groupBy("term", "doc")
        .agg(F.sort_array(F.collect_list(F.col("offset") + 1)).alias("positions"))
    )


def build_posting_lists(
    postings: DataFrame,
    pair_separator: str = " ",
    separator: str = " ",
    whole: bool = True,
) -> DataFrame:
    """Return ``(term, n_docs, postings)``, with each term's documents and counts as one string, sorted by ``doc``.

    This is an interchange format; searches use the flat postings. If ``whole`` is false, long lists are split across
    several rows and have no length limit.
    """
    entry = F.concat_ws(pair_separator, "doc", "tf")
    posting_lists = concat_ordered_items(
        postings.select("term", "doc", "tf"), "term", "doc", entry, separator, whole
    )
    return posting_lists.withColumnsRenamed({"n_items": "n_docs", "items": "postings"})


def compute_term_stats(postings: DataFrame) -> DataFrame:
    """Compute each term's document frequency (``df``) and collection frequency (``cf``)."""
    return postings.groupBy("term").agg(
        F.count("*").alias("df"), F.sum("tf").alias("cf")
    )


def count_term_occurrences(docs: DataFrame) -> DataFrame:
    """Compute ``(term, cf)`` directly from the text, for jobs that need the vocabulary but no postings."""
    return _explode_terms(docs).groupBy("term").agg(F.count("*").alias("cf"))


def compute_document_lengths(postings: DataFrame) -> DataFrame:
    """Count term occurrences (``n_terms``) and distinct terms (``n_distinct``) for each document that has terms."""
    return postings.groupBy("doc").agg(
        F.sum("tf").alias("n_terms"), F.count("*").alias("n_distinct")
    )


def compute_all_document_lengths(index: Index) -> DataFrame:
    """Like ``compute_document_lengths``, but for every document in ``index``, with zeros for those without terms."""
    lengths = index.docs.select("doc").join(
        compute_document_lengths(index.postings), "doc", "left"
    )
    return lengths.fillna(0, ["n_terms", "n_distinct"])
