"""Topic modelling with probabilistic latent semantic analysis (Hofmann, 1999), for browsing the corpus.

Counts are IDF-weighted, so common terms are downweighted but never dropped. Each EM iteration scans the full corpus.
Several restarts, each initialized from a different clustering, are trained together, and the one with the highest
likelihood is kept.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsearch.functions.numbers import idf
from shelfsearch.models.features import SparseEntries, TermMatrix, vector_sum
from shelfsearch.models.latent import (
    N_RESTARTS,
    compute_unit_embeddings,
    fit_centroids,
    fit_latent_basis,
)
from shelfsearch.operators.indexing import compute_term_frequency
from shelfsearch.plans.joins import broadcast_if_small
from shelfsearch.plans.ordering import top_k

PASSES = 4
# Number of updates to a document's topic mixture per EM iteration, and the prior weight of each topic in it.
REFINEMENTS = 5
PRIOR_WEIGHT = 0.1
# Fraction of each topic's probability mass spread uniformly over all terms, to avoid zero probabilities.
SMOOTHING = 0.01


class Topics(NamedTuple):
    """``leading_terms``: ``(topic_id, leading_terms)``, highest weight first. ``mixes``: ``(doc, topic_id, share)``."""

    leading_terms: DataFrame
    mixes: DataFrame


def fit_topics(docs: DataFrame, k: int = 12, n_terms: int = 10) -> Topics:
    """Fit ``k`` topics and infer the topic mixture of each document that has terms. Each mixture sums to 1."""
    matrix = TermMatrix(docs)
    mixtures = matrix.per_document(
        _infer_topic_mixtures,
        _fit_topic_distributions(matrix, k) if matrix.n_docs else np.empty((k, 0)),
    )
    weights = (
        compute_term_frequency(docs)
        .join(broadcast_if_small(mixtures), "doc")
        .groupBy("term")
        .agg(
            vector_sum("vector", F.col("tf"), k).alias("counts"),
            idf(matrix.n_docs + 1, F.count("*")).alias("rarity"),
        )
        .select("term", "rarity", F.posexplode("counts").alias("topic_id", "count"))
    )
    top_terms = top_k(
        weights,
        "topic_id",
        [F.desc(F.round(F.col("count") * F.col("rarity"), 6)), "term"],
        n_terms,
    )
    terms_by_rank = F.array_join(
        F.sort_array(F.collect_list(F.struct("rank", "term")))["term"], " "
    )
    return Topics(
        top_terms.groupBy("topic_id").agg(terms_by_rank.alias("leading_terms")),
        mixtures.select("doc", F.posexplode("vector").alias("topic_id", "share")),
    )


def _fit_topic_distributions(matrix: TermMatrix, k: int) -> np.ndarray:
    """Fit ``k`` topic distributions over the columns of ``matrix``."""
    basis = fit_latent_basis(matrix, N_RESTARTS * k)
    embeddings = matrix.per_document(compute_unit_embeddings, basis)
    centroids = [
        np.array(fit_centroids(embeddings, k, restart).clusterCenters())
        for restart in range(N_RESTARTS)
    ]
    topics = _smoothed_distributions(
        matrix.summed(partial(_weights_by_cluster, centroids, k), basis)
    )
    for _ in range(PASSES):
        topics = _smoothed_distributions(matrix.summed(_expected_weights, topics))
    log_likelihoods = (
        matrix.per_document(_log_likelihoods, topics)
        .agg(vector_sum("vector", F.lit(1.0), N_RESTARTS))
        .first()[0]
    )
    return np.split(topics, N_RESTARTS)[np.round(log_likelihoods, 3).argmax()]


def _smoothed_distributions(weights: np.ndarray) -> np.ndarray:
    probs = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1e-12)
    return (1 - SMOOTHING) * probs + SMOOTHING / weights.shape[1]


def _weights_by_cluster(
    centroids: list[np.ndarray], k: int, entries: SparseEntries, basis: np.ndarray
) -> np.ndarray:
    """For each restart, assign documents to their nearest centroid and sum the column weights per cluster."""
    embeddings = compute_unit_embeddings(entries, basis)
    weights = entries.count * entries.rarity
    assignments = [
        (2 * c @ embeddings - (c**2).sum(axis=1, keepdims=True)).argmax(axis=0)[
            entries.row
        ]
        for c in centroids
    ]
    return np.array(
        [
            entries.by_column(weights * (labels == cluster))
            for labels in assignments
            for cluster in range(k)
        ]
    )


def _joint_probabilities(
    entries: SparseEntries, topics: np.ndarray, mixtures: np.ndarray
) -> np.ndarray:
    """Compute ``P(topic | doc) * P(term | topic)`` for each topic and entry."""
    return topics.take(entries.column, axis=1) * mixtures.astype(topics.dtype).take(
        entries.row, axis=1
    )


def _weighted_responsibilities(
    entries: SparseEntries, topics: np.ndarray, mixtures: np.ndarray
) -> np.ndarray:
    """Split each entry's weight across topics in proportion to their posterior probabilities (the E-step)."""
    joint = _joint_probabilities(entries, topics, mixtures)
    return joint * (entries.count * entries.rarity / joint.sum(axis=0))


def _infer_topic_mixtures(entries: SparseEntries, topics: np.ndarray) -> np.ndarray:
    mixtures = np.ones((len(topics), entries.n_rows))
    for _ in range(REFINEMENTS):
        mixtures = PRIOR_WEIGHT + np.array(
            [
                entries.by_row(weights)
                for weights in _weighted_responsibilities(entries, topics, mixtures)
            ]
        )
    return mixtures / mixtures.sum(axis=0)


def _expected_weights(entries: SparseEntries, stacked_topics: np.ndarray) -> np.ndarray:
    responsibilities = (
        _weighted_responsibilities(
            entries, topics, _infer_topic_mixtures(entries, topics)
        )
        for topics in np.split(stacked_topics, N_RESTARTS)
    )
    return np.array(
        [
            entries.by_column(weights)
            for restart_weights in responsibilities
            for weights in restart_weights
        ]
    )


def _log_likelihoods(entries: SparseEntries, stacked_topics: np.ndarray) -> np.ndarray:
    probs_by_restart = (
        _joint_probabilities(
            entries, topics, _infer_topic_mixtures(entries, topics)
        ).sum(axis=0)
        for topics in np.split(stacked_topics, N_RESTARTS)
    )
    return np.array(
        [
            entries.by_row(entries.count * entries.rarity * np.log(probs))
            for probs in probs_by_restart
        ]
    )
