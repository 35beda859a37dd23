"""Machine learning jobs that train on book text, shelf labels and relevance judgments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch.models import latent, neighbours, ranking, shelves, topics
from shelfsearch.operators.indexing import build_scan_index
from shelfsearch.operators.relevance import TermWeights, graded_pairs
from shelfsearch.operators.scoring import score_documents, get_top_results
from shelfsearch.plans.scratch import materialize, create_scratch_folder
from shelfsearch.queries.inputs import (
    saved_queries,
    load_saved_query_terms,
    compute_saved_query_weights,
)
from shelfsearch.sources.tables import read_books, read_table

# One in this many labelled examples is held out from training and used to evaluate accuracy.
HOLD_OUT_EVERY = 5


def cluster_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the books into twelve clusters using only their text, so results can be browsed by theme."""
    return latent.cluster_documents(read_books(spark, data_dir))


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most semantically similar books for each saved query, even those with no term overlap."""
    return latent.semantic_search(
        build_scan_index(read_books(spark, data_dir)), saved_queries(spark, data_dir)
    )


def learn_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit twelve topics and return each book's topic distribution as ``(doc, topic_id, share, leading_terms)``."""
    fitted_topics = topics.fit_topics(read_books(spark, data_dir))
    doc_topics = fitted_topics.mixes.join(
        F.broadcast(fitted_topics.leading_terms), "topic_id"
    )
    return doc_topics.select("doc", "topic_id", "share", "leading_terms")


def learn_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most contextually similar terms for each sufficiently frequent term, for query expansion."""
    return neighbours.learn_synonyms(read_books(spark, data_dir))


def classify_shelves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a shelf for unlabelled books and for the ``held_out`` labelled books."""
    is_held_out = F.col("shelf").isNotNull() & (F.length("doc") % HOLD_OUT_EVERY == 0)
    books = read_books(spark, data_dir).withColumn("held_out", is_held_out)
    predictions = shelves.predict_shelves(
        books.filter(~is_held_out), books.filter(is_held_out | F.col("shelf").isNull())
    )
    return predictions.select("doc", "held_out", "predicted_shelf")


def _build_labeled_features(
    spark: SparkSession, data_dir: str, weights: TermWeights
) -> DataFrame:
    judgments = read_table(spark, data_dir, "judgments")
    books = read_table(spark, data_dir, "books")
    grades = graded_pairs(judgments, saved_queries(spark, data_dir), books)
    return materialize(ranking.ranking_features(grades, weights))


def learn_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a ranking model, then predict ``relevance`` for the judged books of held-out queries."""
    labeled_features = _build_labeled_features(
        spark, data_dir, compute_saved_query_weights(spark, data_dir)
    )
    is_held_out = F.col("query_id") % HOLD_OUT_EVERY == 0
    model_path = f"{create_scratch_folder(spark, 'model')}/ranker"
    ranking.train_ranker(labeled_features.filter(~is_held_out), model_path)
    return ranking.predict_relevance(
        labeled_features.filter(is_held_out), model_path
    ).select("query_id", "doc", "relevance")


def rerank_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all judgments and rerank each saved query's page as ``(query_id, rank, doc, score, relevance)``."""
    weights = compute_saved_query_weights(spark, data_dir)
    model_path = f"{create_scratch_folder(spark, 'model')}/ranker"
    ranking.train_ranker(_build_labeled_features(spark, data_dir, weights), model_path)
    top_hits = get_top_results(
        score_documents(weights.postings, load_saved_query_terms(spark, data_dir))
    )
    return ranking.rerank(top_hits, weights, model_path)
