"""Learning-to-rank model trained on relevance judgments, used to rerank search results."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsearch.operators.relevance import TermWeights, bm25_matches
from shelfsearch.operators.scoring import PAGE_SIZE, get_top_results
from shelfsearch.plans.joins import skew_aware_join

FEATURES = [
    "log_score",
    "bm25_share",
    "term_coverage",
    "rarity_coverage",
    "density",
    "log_length",
]
RIDGE_PENALTY = 1e-3


def ranking_features(pairs: DataFrame, weights: TermWeights) -> DataFrame:
    """Add the ``FEATURES`` columns to ``(query_id, doc)`` pairs, scaled to be comparable across queries."""
    query_stats = weights.qterms.groupBy("query_id").agg(
        F.count("*").alias("n_wanted"),
        F.sum(F.col("repeats") * F.col("rarity")).alias("rarity_wanted"),
    )
    match_stats = (
        bm25_matches(weights)
        .groupBy("query_id", "doc")
        .agg(
            F.count("*").alias("n_found"),
            F.sum(F.col("repeats") * F.col("rarity")).alias("rarity_found"),
            F.sum(F.col("repeats") * F.col("tf")).alias("plain"),
            F.sum("bm25").alias("bm25"),
        )
    )
    return (
        skew_aware_join(pairs, query_stats, "query_id", spread_by="doc", how="left")
        .join(match_stats, ["query_id", "doc"], "left")
        .join(weights.lengths, "doc", "left")
        .select(
            *pairs.columns,
            F.log1p("plain").alias("log_score"),
            F.try_divide("bm25", "rarity_wanted").alias("bm25_share"),
            F.try_divide("n_found", "n_wanted").alias("term_coverage"),
            F.try_divide("rarity_found", "rarity_wanted").alias("rarity_coverage"),
            F.sqrt(F.try_divide("plain", "n_terms")).alias("density"),
            F.log1p("n_terms").alias("log_length"),
        )
        .fillna(0.0, FEATURES)
    )


def train_ranker(training_data: DataFrame, path: str) -> None:
    """Train a model to predict ``grade`` from ``FEATURES`` and save it to ``path``, overwriting any existing model.

    If ``training_data`` is empty, the saved model falls back to ranking by BM25.
    """
    if training_data.isEmpty():
        stages = [
            SQLTransformer(statement="SELECT *, bm25_share AS relevance FROM __THIS__")
        ]
    else:
        stages = [
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LinearRegression(
                labelCol="grade",
                predictionCol="relevance",
                regParam=RIDGE_PENALTY,
                solver="normal",
            ),
        ]
    Pipeline(stages=stages).fit(training_data).write().overwrite().save(path)


def predict_relevance(features: DataFrame, path: str) -> DataFrame:
    """Replace the ``FEATURES`` columns with the ``relevance`` predicted by the model saved at ``path``."""
    passthrough_cols = [name for name in features.columns if name not in FEATURES]
    return (
        PipelineModel.load(path)
        .transform(features)
        .select(*passthrough_cols, "relevance")
    )


def rerank(
    results: DataFrame, weights: TermWeights, path: str, k: int = PAGE_SIZE
) -> DataFrame:
    """Rerank search results with the model saved at ``path``, keeping their columns and adding ``relevance``."""
    predictions = predict_relevance(
        ranking_features(results.drop("rank"), weights), path
    )
    return get_top_results(predictions, k, by="relevance")
