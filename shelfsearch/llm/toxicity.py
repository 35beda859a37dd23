"""Toxicity scoring based on the clauses matched by a weighted finite-state grammar.

The grammar needs no labels. When labels are available, the model learns two things: additional words that
indicate toxicity in this corpus, and the mapping from a document's clause weights to a probability.
"""

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfsearch.llm.arrays import total
from shelfsearch.llm.clause_grammar import ABUSE, CODED_ABUSE, THREAT, Grammar
from shelfsearch.llm.rows import decodable_text
from shelfsearch.plans.joins import broadcast_if_small
from shelfsearch.plans.scratch import materialize, get_measured_size

# Default coefficients for ``_features``: an untargeted insult scores well below 0.5, while a targeted insult
# or a threat scores well above it.
PRIOR_COEFFICIENTS = (-3.0, 3.5, 7.0, 1.0, 1.0)

_PRIOR_STRENGTH = 0.05
# Known positives added to the training set, so the grammar's built-in cases stay toxic even if no label covers them.
_ANCHOR_EXAMPLES = ("you idiot", "I will hurt you")
# Prior odds that a word is a toxicity marker, and the assumed fraction of documents containing one that are toxic.
_MARKER_ODDS = 0.002
_MARKER_PRECISION = 0.97
_MIN_MARKER_LOG_ODDS = -3.0
_WORD = r"[\p{L}\p{N}_]+(?:'[\p{L}\p{N}_]+)?"
_CLAUSES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "weight": pa.float64(),
        }
    )
)


class ToxicityModel(NamedTuple):
    """Learned marker words (weighted 0 to 1) that extend the grammar's lexicon, and the scoring coefficients."""

    learned: Mapping[str, float] = {}
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return ``(doc_id, score, clauses)`` for each row of ``docs``; a clause is ``(kind, start, end, weight)``.

    The score is between 0 and 1 and depends only on the text. Null or empty text has no clauses and gets the same
    score as any other harmless text. Duplicate rows are each scored, and empty input returns no rows.
    """
    matched = _with_clauses(docs.select("doc_id", decodable_text()), model.learned)
    log_odds = sum(
        coefficient * feature
        for coefficient, feature in zip(model.coefficients, _features())
    )
    return matched.select(
        "doc_id", (1 / (1 + F.exp(-log_odds))).alias("score"), "clauses"
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_learned_words: int = 100_000,
) -> ToxicityModel:
    """Fit a model on the ``docs`` that have a ``(doc_id, toxic)`` row in ``labels``, where ``toxic`` is 0 or 1.

    At most ``max_examples`` labels are used, sampled by a hash of their ids. Null ids and null labels are ignored.
    Duplicate texts are merged into one example, which is toxic if any of its labels is. Returns the default model
    if there are no examples.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_examples)
    labelled = docs.select("doc_id", decodable_text()).join(
        broadcast_if_small(sample), "doc_id"
    )
    examples = materialize(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))
    if not get_measured_size(examples).n_rows:
        return ToxicityModel()

    markers = _Markers(examples, max_learned_words)
    # Use leave-one-out lexicon weights to avoid label leakage: each example is featurized as if it were unseen.
    anchors = docs.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit([*_ANCHOR_EXAMPLES])), F.lit(1)
    )
    toxic = _with_clauses(
        examples.where(F.col("toxic") == 1).union(anchors),
        markers.weights(less_toxic=1),
    )
    clean = _with_clauses(
        examples.where(F.col("toxic") == 0), markers.weights(less_clean=1)
    )
    training_data = np.column_stack(
        toxic.unionByName(clean).select("toxic", *_features()).toArrow().columns
    )
    return ToxicityModel(
        markers.weights(),
        _fit_logistic_regression(training_data[:, 1:], training_data[:, 0]),
    )


class _Markers:
    """Candidate marker words: those most predictive of the toxic examples that the seed lexicon misses."""

    def __init__(self, examples: DataFrame, max_words: int):
        is_unmatched = (F.col("toxic") == 1) & (F.size("clauses") == 0)
        toxic = materialize(
            _with_clauses(examples.where(F.col("toxic") == 1), {})
            .where(is_unmatched)
            .drop("clauses")
        )
        clean = examples.where(F.col("toxic") == 0)
        n_toxic, n_clean = toxic.count(), clean.count()
        self._base_rate = min(0.5, (n_toxic + 1) / (n_toxic + n_clean + 2))

        words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0))
        counts = (
            toxic.unionByName(clean)
            .select("toxic", F.explode(words).alias("word"))
            .groupBy("word")
            .agg(
                F.sum("toxic").alias("n_toxic"),
                F.sum(1 - F.col("toxic")).alias("n_clean"),
            )
        )
        max_log_odds = self._log_odds(
            F.col("n_toxic"), F.greatest(F.col("n_clean") - 1, F.lit(0))
        )
        candidates = counts.where(max_log_odds > _MIN_MARKER_LOG_ODDS)
        self._counts = (
            candidates.orderBy(max_log_odds.desc(), "word").limit(max_words).collect()
        )

    def weights(self, less_toxic: int = 0, less_clean: int = 0) -> dict[str, float]:
        """Return each word's marker probability, with its counts reduced by ``less_toxic`` and ``less_clean``."""
        return dict(self._weighted(less_toxic, less_clean))

    def _weighted(
        self, less_toxic: int, less_clean: int
    ) -> Iterator[tuple[str, float]]:
        for word, n_toxic, n_clean in self._counts:
            log_odds = self._log_odds(
                n_toxic - less_toxic, max(0, n_clean - less_clean)
            )
            if log_odds > _MIN_MARKER_LOG_ODDS:
                yield word, 1 / (1 + math.exp(-log_odds))

    def _log_odds(self, n_toxic: Column | int, n_clean: Column | int) -> Column | float:
        toxic_log_ratio = math.log(_MARKER_PRECISION / self._base_rate)
        clean_log_ratio = math.log((1 - _MARKER_PRECISION) / (1 - self._base_rate))
        return (
            math.log(_MARKER_ODDS)
            + n_toxic * toxic_log_ratio
            + n_clean * clean_log_ratio
        )


def _with_clauses(texts: DataFrame, marker_weights: Mapping[str, float]) -> DataFrame:
    """Add a ``clauses`` column with the grammar's matches in each text."""
    grammar = Grammar(marker_weights)

    @F.arrow_udf(from_arrow_type(_CLAUSES_TYPE))
    def match_clauses(batch: pa.Array) -> pa.Array:
        return pa.array(
            [list(grammar.matches(text.as_py())) for text in batch], _CLAUSES_TYPE
        )

    return texts.withColumn("clauses", match_clauses("text"))


def _features() -> list[Column]:
    """Build the features: intercept, and log1p of weight per clause kind and of marker weight per 1,000 characters."""

    def total_weight(kind: str) -> Column:
        return total(
            F.filter("clauses", lambda clause: clause["kind"] == kind)["weight"],
            "double",
        )

    density = total_weight(CODED_ABUSE) * 1000 / (F.length("text") + 100)
    raw = {
        "abuse": total_weight(ABUSE),
        "threat": total_weight(THREAT),
        "coded": total_weight(CODED_ABUSE),
        "density": density,
    }
    return [
        F.lit(1.0).alias("constant"),
        *(F.log1p(value).alias(name) for name, value in raw.items()),
    ]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit logistic regression with damped Newton steps. Coefficients unconstrained by the data stay at the prior."""
    prior = np.array(PRIOR_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(50):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (probs - labels) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return tuple(coefficients.tolist())
