"""Document embeddings from latent semantic analysis (Deerwester et al., 1990), for clustering and search.

The top singular vectors of the TF-IDF matrix are computed by subspace iteration (Halko, Martinsson and Tropp,
2011), with one pass over the documents per iteration.
"""

import json
import math

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsearch.functions.numbers import idf
from shelfsearch.models.features import SEED, SparseEntries, TermMatrix, vector_sum
from shelfsearch.operators.indexing import Index
from shelfsearch.operators.scoring import (
    PAGE_SIZE,
    extract_query_terms,
    get_top_results,
)
from shelfsearch.plans.joins import skew_aware_join, fanout_join
from shelfsearch.plans.scratch import materialize, get_measured_size
from shelfsearch.sources.keyed import lookup_table

DIMENSIONS = 32
PASSES = 4
N_RESTARTS = 3
MAX_CELLS = 4096
# Each query initially probes at least this many cells, and enough to expect this many candidates per hit.
PROBED_CELLS = 16
CANDIDATES_PER_HIT = 10
# Rounding tolerance when pruning cells, so that tied results are not missed.
_ROUNDING_SLACK = 1e-6


def fit_latent_basis(matrix: TermMatrix, dimensions: int) -> np.ndarray:
    """Estimate the top right singular vectors of ``matrix``, one per row. Rows beyond its column count are zero."""

    def multiply_by_gram(entries: SparseEntries, basis: np.ndarray) -> np.ndarray:
        weights = _normalized_tfidf(entries)
        projected = _project(entries, weights, basis)
        return np.array(
            [
                entries.by_column(weights * projection[entries.row])
                for projection in projected
            ]
        )

    basis = np.random.default_rng(SEED).standard_normal((dimensions, matrix.n_columns))
    for _ in range(PASSES):
        components = np.linalg.qr(matrix.summed(multiply_by_gram, basis).T).Q.T
        basis = np.pad(components, [(0, dimensions - len(components)), (0, 0)])
    return basis


def compute_unit_embeddings(entries: SparseEntries, basis: np.ndarray) -> np.ndarray:
    """Project each document onto ``basis`` and normalize it to unit length."""
    projected = _project(entries, _normalized_tfidf(entries), basis)
    return projected / np.maximum(np.linalg.norm(projected, axis=0), 1e-12)


def _normalized_tfidf(entries: SparseEntries) -> np.ndarray:
    """Compute sublinear TF-IDF weights, L2-normalized per document."""
    weights = (1 + np.log(entries.count)) * entries.rarity
    return weights / np.sqrt(entries.by_row(weights**2))[entries.row]


def _project(
    entries: SparseEntries, weights: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    return np.array(
        [entries.by_row(weights * component[entries.column]) for component in basis]
    )


def embed_documents(docs: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Return ``(doc, vector)`` with a unit embedding per document with terms. Equal term counts give equal vectors."""
    matrix = TermMatrix(docs)
    return matrix.per_document(
        compute_unit_embeddings, fit_latent_basis(matrix, dimensions)
    )


def fit_centroids(embeddings: DataFrame, k: int, start: int) -> KMeansModel:
    """Fit k-means with at most ``k`` centroids to ``embeddings``, using ``start`` as the random seed offset."""
    return _k_means(k, start).fit(_with_features(embeddings))


def fit_cells(embeddings: DataFrame, k: int) -> KMeansModel:
    """Fit k-means like ``fit_centroids``, but for a ``k`` that grows with the corpus.

    In every iteration the row solver collects all pairwise centroid distances, while the block solver collects only
    the centroids. The block solver needs ``k`` distinct initial centroids, so these are sampled and counted first.
    """
    kmeans = _k_means(k, start=0)
    points = _with_features(embeddings)
    n_initial_centroids = len(kmeans.fit(points, {kmeans.maxIter: 0}).clusterCenters())
    return kmeans.setSolver("block" if n_initial_centroids == k else "row").fit(points)


def _k_means(k: int, start: int) -> KMeans:
    # Unlike the default, the row solver handles inputs with fewer distinct documents than clusters.
    return KMeans(
        predictionCol="cluster_id", k=k, tol=0.01, solver="row", seed=SEED + start
    )


def _with_features(embeddings: DataFrame) -> DataFrame:
    return embeddings.withColumn("features", array_to_vector(F.col("vector")))


def cluster_documents(docs: DataFrame, k: int = 12) -> DataFrame:
    """Return ``(doc, cluster_id)`` for at most ``k`` term-based clusters, using the lowest-cost k-means restart."""
    embeddings = embed_documents(docs, dimensions=2 * k)
    if not get_measured_size(embeddings).n_rows:
        return embeddings.select("doc", F.lit(0).alias("cluster_id"))
    models = (fit_centroids(embeddings, k, start) for start in range(N_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(_with_features(embeddings)).select("doc", "cluster_id")


def embed_queries(
    embeddings: DataFrame, postings: DataFrame, query_terms: DataFrame
) -> DataFrame:
    """Return ``(query_id, asked)``, embedding each query with a known term as the IDF-weighted sum of its terms.

    A term's embedding is the weighted mean of the documents containing it, so even the rarest terms are searchable.
    """
    tf_weight = F.log1p("tf")
    term_embeddings = (
        skew_aware_join(postings, embeddings, "doc", spread_by="term")
        .groupBy("term")
        .agg(
            vector_sum("vector", tf_weight, DIMENSIONS).alias("vector"),
            (
                idf(get_measured_size(embeddings).n_rows + 1, F.count("*"))
                / F.sum(tf_weight)
            ).alias("weight"),
        )
    )
    by_query = skew_aware_join(
        query_terms, term_embeddings, "term", spread_by="query_id"
    ).groupBy("query_id")
    return materialize(
        by_query.agg(vector_sum("vector", F.col("weight"), DIMENSIONS).alias("asked"))
    )


def semantic_search(index: Index, queries: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Return ``(query_id, rank, doc, similarity, shares_term)`` for each query's ``k`` most similar documents.

    Results come from ``nearest_documents``. ``shares_term`` is false for those that keyword search would miss.
    """
    embeddings = embed_documents(index.docs)
    query_terms = extract_query_terms(queries)
    postings = materialize(lookup_table(index.postings, "term", query_terms))
    neighbors = nearest_documents(
        embeddings, embed_queries(embeddings, postings, query_terms), k
    )
    ranked = materialize(neighbors.filter(F.col("similarity") > 0))
    term_matches = ranked.join(query_terms, "query_id").join(
        postings, ["term", "doc"], "left_semi"
    )
    term_matches = term_matches.select(
        "query_id", "doc", F.lit(True).alias("shares_term")
    ).distinct()
    return (
        ranked.join(term_matches, ["query_id", "doc"], "left")
        .select(*ranked.columns, "shares_term")
        .fillna(False)
    )


def nearest_documents(embeddings: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return ``(query_id, rank, doc, similarity)`` for each query's exact top ``k`` documents by cosine similarity.

    Documents are partitioned into cells by k-means. Probing a query's nearest cells gives a lower bound on its
    ``k``-th best similarity. Other cells are then searched unless the triangle inequality puts them below that bound.
    """
    n_docs, queries = get_measured_size(embeddings).n_rows, queries.withColumn(
        "length", F.sqrt(_dot("asked", "asked"))
    )
    if not n_docs:
        return get_top_results(
            _cosine_similarities(
                embeddings.unionByName(queries, allowMissingColumns=True)
            ),
            k,
            by="similarity",
        )
    cell_model = fit_cells(embeddings, min(MAX_CELLS, math.isqrt(n_docs) + 1))
    clustered = materialize(
        cell_model.transform(_with_features(embeddings)).drop("features")
    )
    centroid_list = [centroid.tolist() for centroid in cell_model.clusterCenters()]
    centroids = F.from_json(F.lit(json.dumps(centroid_list)), "array<array<double>>")

    def search_cells(probes: DataFrame) -> DataFrame:
        return _cosine_similarities(
            fanout_join(
                clustered,
                probes.select(*queries.columns, "cluster_id"),
                "cluster_id",
                "doc",
            )
        )

    cell_scores = F.transform(
        centroids,
        lambda centroid, cell: F.struct(_dot(centroid, "asked"), cell.alias("cell")),
    )
    ranked_cells = F.sort_array(cell_scores, asc=False)["cell"]
    n_probes = max(
        PROBED_CELLS, math.ceil(CANDIDATES_PER_HIT * k * len(centroid_list) / n_docs)
    )
    initial_probes = queries.withColumn(
        "cluster_id", F.explode(F.slice(ranked_cells, 1, n_probes))
    )
    initial_hits = materialize(
        get_top_results(search_cells(initial_probes), k, by="similarity")
    )
    if n_probes >= len(centroid_list):
        return initial_hits

    cell_centroid = centroids[F.col("cluster_id")]
    radii = clustered.groupBy("cluster_id").agg(
        F.max(_distance("vector", cell_centroid)).alias("radius")
    )
    unit_query = F.transform("asked", lambda x: F.try_divide(x, "length"))
    min_distance = F.greatest(
        _distance(unit_query, cell_centroid) - F.col("radius"), F.lit(0.0)
    )
    extra_probes = (
        queries.join(
            initial_hits.filter(F.col("rank") == k).select("query_id", "similarity"),
            "query_id",
            "left",
        )
        .withColumn(
            "cluster_id",
            F.explode(F.slice(ranked_cells, n_probes + 1, len(centroid_list))),
        )
        .join(F.broadcast(radii), "cluster_id")
        .filter(
            1 - min_distance**2 / 2
            >= F.coalesce("similarity", F.lit(-1.0)) - _ROUNDING_SLACK
        )
    )
    return get_top_results(
        initial_hits.drop("rank").unionByName(search_cells(extra_probes)),
        k,
        by="similarity",
    )


def _cosine_similarities(pairs: DataFrame) -> DataFrame:
    cosine = F.round(F.try_divide(_dot("vector", "asked"), "length"), 9).alias(
        "similarity"
    )
    return pairs.select("query_id", "doc", cosine)


def _distance(left: Column | str, right: Column | str) -> Column:
    squared_diffs = F.zip_with(left, right, lambda x, y: (x - y) * (x - y))
    return F.sqrt(
        F.aggregate(squared_diffs, F.lit(0.0), lambda acc, square: acc + square)
    )


def _dot(left: Column | str, right: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y),
        F.lit(0.0),
        lambda acc, product: acc + product,
    )
