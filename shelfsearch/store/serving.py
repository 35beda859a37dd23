"""Run searches against an index store and publish the results as files or tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsearch.functions.text import terms, tokens
from shelfsearch.operators.requests import MATCH_MODES, VERBATIM, request_words
from shelfsearch.operators.scoring import (
    PAGE_SIZE,
    get_top_postings,
    add_padded_scores,
    rank_results,
    score_documents,
)
from shelfsearch.operators.search import batch_search, search
from shelfsearch.operators.snippets import find_hit_contexts, with_contexts
from shelfsearch.plans.scratch import checkpoint, materialize
from shelfsearch.sources.index_text import write_score_lines
from shelfsearch.sources.keyed import read_keyed, write_keyed
from shelfsearch.sources.result_json import write_answers, write_result_file
from shelfsearch.store.index_store import IndexStore


def publish_search(
    store: IndexStore,
    query: str,
    result_file: str,
    normalize: bool = True,
    scores_path: str | None = None,
    offset: int = 0,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Write a page of ``size`` hits for ``query`` as JSON, skipping the first ``offset``, and return that page.

    Scores in ``result_file`` are zero-padded only in verbatim mode. If ``scores_path`` is set, every hit is also
    written there as a score line.
    """
    scores, page = search(store.open(), query, normalize, offset + size)
    if scores_path:
        write_score_lines(scores, scores_path)
    page = checkpoint(page.filter(F.col("rank") > offset))
    write_result_file(
        page if normalize else page.withColumn("score", F.col("score_text")),
        result_file,
        padded=False,
    )
    return page


def publish_batch(
    store: IndexStore,
    queries: DataFrame,
    path: str,
    normalize: bool = True,
    offset: int = 0,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Overwrite the table at ``path`` with the requested result page for each query, and return the table."""
    pages = batch_search(store.open(), queries, normalize, offset + size).filter(
        F.col("rank") > offset
    )
    pages.write.parquet(path, mode="overwrite")
    return queries.sparkSession.read.schema(pages.schema).parquet(path)


def publish_answers(store: IndexStore, queries: DataFrame, path: str) -> None:
    """Write a result document with all hits for each query and match mode, so that any page can be served."""
    index = store.open()
    requests = queries.withColumn("match_mode", F.explode(F.lit(MATCH_MODES)))
    query_terms = materialize(_get_search_terms(requests))
    hits, lines = find_hit_contexts(
        rank_results(score_documents(index.postings, query_terms)),
        query_terms,
        index.docs,
    )
    search_mode = F.col("query_id.match_mode")
    modes = F.when(search_mode.isNull(), F.lit(MATCH_MODES)).otherwise(
        F.array(search_mode)
    )
    verbatim_score = F.when(F.col("match_mode") == VERBATIM, F.col("score_text"))
    score_text = F.coalesce(verbatim_score, F.col("score").cast("string")).alias(
        "score_text"
    )
    results = with_contexts(
        add_padded_scores(hits), lines, spread_by="rank"
    ).withColumn("match_mode", F.explode(modes))
    write_answers(
        results.select(
            "query_id.query_id", "match_mode", "rank", "doc", score_text, "context"
        ),
        requests,
        path,
    )


def _get_search_terms(requests: DataFrame) -> DataFrame:
    """Return ``((query_id, match_mode), term)``. Modes with identical terms share one search with a null mode."""
    is_shared = F.bool_and(terms("query_text") == tokens("query_text")).over(
        Window.partitionBy("query_id")
    )
    searches = requests.withColumn("own_mode", F.when(~is_shared, F.col("match_mode")))
    searches = searches.filter(
        F.isnotnull("own_mode") | (F.col("match_mode") == VERBATIM)
    )
    search_key = F.struct("query_id", F.col("own_mode").alias("match_mode")).alias(
        "query_id"
    )
    return searches.select(search_key, F.explode(request_words()).alias("term"))


def write_term_pages(postings: DataFrame, path: str, k: int = PAGE_SIZE) -> None:
    """Write the top ``k`` hits of every single-term query to a table keyed by term, overwriting existing output."""
    write_keyed(
        get_top_postings(postings, k).withColumnRenamed("tf", "score"), path, "term"
    )


def read_term_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``(term, rank, doc, score)`` table written by ``write_term_pages``, ready for ``lookup`` by term."""
    return read_keyed(spark, path, "term string, rank long, doc string, score long")
