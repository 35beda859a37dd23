"""A sparse document-term matrix over hashed terms, used as input to the dense models.

No terms are dropped. Feature hashing limits the matrix to ``N_HASH_FEATURES`` columns in a deterministic order, so
model size is bounded regardless of vocabulary size. In each pass over the matrix, tasks apply the current model to
their own partitions and Spark sums the partial results.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsearch.functions import text
from shelfsearch.plans.scratch import materialize, get_measured_size

N_HASH_FEATURES = 2**18
SEED = 20
# Approximate entries per batch. Bounds memory use, since a pass holds several values per entry and dimension.
MAX_BATCH_ENTRIES = 2**18


class SparseEntries(NamedTuple):
    """The non-zero entries of a batch of rows in COO format. ``rarity`` is the IDF of each entry's column."""

    row: np.ndarray
    column: np.ndarray
    count: np.ndarray
    rarity: np.ndarray
    n_rows: int
    n_columns: int

    def by_row(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-entry ``values`` by row."""
        return np.bincount(self.row, values, self.n_rows)

    def by_column(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-entry ``values`` by column."""
        return np.bincount(self.column, values, self.n_columns)


# Maps entries and a (dimensions, n_columns) model to a (dimensions, n_rows) or (dimensions, n_columns) array.
MatrixPass = Callable[[SparseEntries, np.ndarray], np.ndarray]


def vector_sum(vector_col: str, weight: Column, dimensions: int) -> Column:
    """Build an aggregate expression for the weighted element-wise sum of an array column."""
    return F.array(
        *(F.sum(weight * F.col(vector_col)[dim]) for dim in range(dimensions))
    )


class TermMatrix:
    """A term count matrix with a row for each of the ``n_docs`` documents with terms and a column per used bucket."""

    def __init__(self, docs: DataFrame):
        tokenized = docs.filter(text.has_terms("text")).select(
            "doc", text.terms("text").alias("terms")
        )
        hashed = HashingTF(
            inputCol="terms", outputCol="counts", numFeatures=N_HASH_FEATURES
        ).transform(tokenized)
        sparse = hashed.select("doc", F.unwrap_udt("counts").alias("counts"))
        self._rows = materialize(
            sparse.select("doc", "counts.indices", "counts.values")
        )
        self.n_docs = get_measured_size(self._rows).n_rows
        doc_freqs = (
            self._rows.select(F.explode("indices").alias("axis"))
            .groupBy("axis")
            .count()
            .toArrow()
            .sort_by("axis")
        )
        self._axes = doc_freqs["axis"].to_numpy()
        self._rarity = np.log((self.n_docs + 1) / doc_freqs["count"].to_numpy())
        self.n_columns = len(self._axes)

    def summed(self, pass_fn: MatrixPass, model: np.ndarray) -> np.ndarray:
        """Sum the per-column output of ``pass_fn`` over all documents. The result has the shape of ``model``."""
        apply_pass = self._applier(pass_fn, model)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.atleast_2d(sum(map(apply_pass, _split_batches(batches)), 0.0))
            nonzero_columns = np.flatnonzero(total.any(axis=0))
            yield pa.record_batch(
                {
                    "column": nonzero_columns,
                    "vector": _to_list_array(total[:, nonzero_columns]),
                }
            )

        partial_sums = self._rows.mapInArrow(
            sum_partition, "column long, vector array<double>"
        )
        sums = (
            partial_sums.groupBy("column")
            .agg(vector_sum("vector", F.lit(1.0), len(model)).alias("vector"))
            .toArrow()
        )
        total = np.zeros(model.shape)
        total.T[sums["column"]] = (
            sums["vector"].combine_chunks().flatten().to_numpy().reshape(-1, len(model))
        )
        return total

    def per_document(self, pass_fn: MatrixPass, model: np.ndarray) -> DataFrame:
        """Return the per-row output of ``pass_fn`` as ``(doc, vector)``."""
        apply_pass = self._applier(pass_fn, model)

        def transform_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches):
                yield pa.record_batch(
                    {"doc": batch["doc"], "vector": _to_list_array(apply_pass(batch))}
                )

        return materialize(
            self._rows.mapInArrow(
                transform_partition, "doc string, vector array<double>"
            )
        )

    def _applier(
        self, pass_fn: MatrixPass, model: np.ndarray
    ) -> Callable[[pa.RecordBatch], np.ndarray]:
        broadcast = self._rows.sparkSession.sparkContext.broadcast(
            (self._axes, self._rarity, model.astype("f4", "C"))
        )

        def apply_pass(batch: pa.RecordBatch) -> np.ndarray:
            buckets, idf, local_model = broadcast.value
            bucket_to_column = np.zeros(N_HASH_FEATURES, int)
            bucket_to_column[buckets] = np.arange(len(buckets))
            row = batch["indices"].value_parent_indices().to_numpy()
            column = bucket_to_column[batch["indices"].flatten()]
            count = batch["values"].flatten().to_numpy()
            return pass_fn(
                SparseEntries(
                    row, column, count, idf[column], len(batch), len(buckets)
                ),
                local_model,
            )

        return apply_pass


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``MAX_BATCH_ENTRIES`` entries, excluding its first row."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(batch["indices"].value_lengths().to_numpy()) // MAX_BATCH_ENTRIES
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
        ):
            yield batch.take(np.arange(start, end))


def _to_list_array(columns: np.ndarray) -> pa.ListArray:
    offsets = np.arange(columns.shape[1] + 1, dtype=np.int32) * len(columns)
    return pa.ListArray.from_arrays(offsets, columns.T.ravel())
