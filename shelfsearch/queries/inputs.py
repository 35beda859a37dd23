"""Input loaders shared across jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch.functions.text import has_terms, terms
from shelfsearch.operators.indexing import (
    compute_term_frequency,
    count_term_occurrences,
    build_scan_index,
)
from shelfsearch.operators.relevance import TermWeights, term_weights
from shelfsearch.operators.scoring import extract_query_terms, score_documents
from shelfsearch.plans.scratch import create_scratch_folder
from shelfsearch.plans.sizing import TEXT_TASK_BYTES, estimate_bounded_partition_count
from shelfsearch.sources.tables import read_books, read_table
from shelfsearch.store.index_store import IndexStore


def load_book_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the books and compute their postings on the fly."""
    return compute_term_frequency(read_books(spark, data_dir))


def load_search_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load postings like ``load_book_postings``, for jobs that only need a subset of terms."""
    return build_scan_index(read_books(spark, data_dir)).postings


def load_postings_for_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load postings like ``load_search_postings``, but bound the text per task since a full log queries most terms."""
    books = read_table(spark, data_dir, "books")
    return build_scan_index(
        books.repartition(
            estimate_bounded_partition_count(books, TEXT_TASK_BYTES), "doc"
        )
    ).postings


def load_book_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collection frequency of each term in the books as ``(term, cf)``."""
    return count_term_occurrences(read_books(spark, data_dir))


def build_book_store(spark: SparkSession, data_dir: str) -> IndexStore:
    """Index the books into a new store in the shared scratch folder."""
    store = IndexStore(spark, create_scratch_folder(spark, "store"))
    store.build(read_table(spark, data_dir, "books"))
    return store


def saved_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved queries as ``(query_id, query_text)``."""
    return read_table(spark, data_dir, "saved_queries")


def load_saved_query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(query_id, term_no, term)`` for the saved queries, including duplicate terms."""
    return extract_query_terms(saved_queries(spark, data_dir))


def score_saved_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the books against the saved queries and return ``(query_id, doc, score)`` for each hit."""
    return score_documents(
        load_search_postings(spark, data_dir), load_saved_query_terms(spark, data_dir)
    )


def compute_saved_query_weights(spark: SparkSession, data_dir: str) -> TermWeights:
    """Compute corpus statistics for weighting the saved query terms, without indexing any other terms."""
    doc_lengths = (
        read_books(spark, data_dir)
        .filter(has_terms("text"))
        .withColumn("n_terms", F.size(terms("text")))
    )
    return term_weights(
        load_search_postings(spark, data_dir),
        load_saved_query_terms(spark, data_dir),
        doc_lengths,
    )


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the search request log."""
    return read_table(spark, data_dir, "search_requests")


def result_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the result click log."""
    return read_table(spark, data_dir, "result_opens")
