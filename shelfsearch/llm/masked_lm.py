"""Score documents by masked pseudo-likelihood, predicting each word from its left and right context.

A word's probability is factored as P(class | context) * P(word | class). The most frequent words each get their
own class, and the rest are grouped by word shape: capitalization, punctuation and suffix. The first factor comes
from a context window network and the second from exact counts over the whole corpus. This gives every word in an
unbounded vocabulary its own probability while keeping the softmax small.

The network is trained on the full corpus with parameter averaging. In each of a few steps, tasks train replicas
of the network on their shards of one part of the corpus, and the replicas' weights are averaged.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsearch.llm.rows import text_bytes
from shelfsearch.llm.window_network import PAD_SYMBOL, SYMBOL_TYPE, WindowNetwork
from shelfsearch.llm.words import (
    VERBATIM_BYTE_MAP,
    WordCounts,
    Words,
    count_words,
    offsets,
    segment_ids,
    slice_batches,
    split_words,
)
from shelfsearch.plans.scratch import write_scratch_table

N_WORD_CLASSES = 24
N_SHAPE_CLASSES = 24
N_WORD_SYMBOLS = 1024
N_SHAPES = 1024

_FIRST_SHAPE_SYMBOL = PAD_SYMBOL + 1
_FIRST_WORD_SYMBOL = _FIRST_SHAPE_SYMBOL + N_SHAPES
# A word shape uses one bit for an initial capital, two for the last byte's kind, and the rest for a suffix hash.
_N_ENDINGS = N_SHAPES // 8
_LAST_BYTE_KINDS = {1: b".!?", 2: b",;:", 3: b"0123456789"}


class TrainingConfig(NamedTuple):
    """Training settings. Each epoch splits the corpus into ``n_parts``, each with shards of about ``shard_words`` words."""

    epochs: int = 1
    n_parts: int = 4
    shard_words: int = 2**20
    rate: float = 0.02
    seed: int = 0


class MaskedLanguageModel:
    """A masked language model trained on ``docs``. Words are split on ASCII whitespace and are not normalized."""

    def __init__(self, docs: DataFrame, config: TrainingConfig = TrainingConfig()):
        self._counts = count_words(
            docs, lambda texts: _hash_with_shapes(split_words(texts, VERBATIM_BYTE_MAP))
        )
        symbol_counts = _symbol_counts(self._counts)
        self._class_of = _assign_symbol_classes(
            symbol_counts, self._counts.frequent_words[:N_WORD_SYMBOLS]
        )
        self._class_counts = np.bincount(self._class_of, symbol_counts)
        self._corpus = self._encoded(docs)
        self._weights = WindowNetwork.untrained(
            self._class_of, self._class_counts, config.seed
        ).weights
        for step in range(config.epochs * config.n_parts):
            self._train(step, config)

    def score(self, docs: DataFrame | None = None) -> DataFrame:
        """Return ``(doc_id, n_words, log_likelihood, pseudo_perplexity)`` per row of ``docs`` (default: the corpus).

        ``log_likelihood`` is the sum of the words' natural log probabilities. An out-of-vocabulary word is treated
        as having a count of 1. Null or empty text has 0 words, a log-likelihood of 0 and a null perplexity.
        Duplicate rows are scored separately, and empty input returns no rows.
        """
        encoded_df = self._corpus if docs is None else self._encoded(docs)
        symbol_classes = self._class_of
        weights = self._weights

        @F.arrow_udf("double")
        def sum_class_log_probs(encoded_texts: pa.Array) -> pa.Array:
            network = WindowNetwork(symbol_classes, weights)
            sums = []
            for batch in slice_batches(
                [pa.record_batch({"symbols": encoded_texts})], "symbols"
            ):
                sequences = batch.column("symbols").to_pylist()
                bounds = offsets(
                    [len(sequence) // SYMBOL_TYPE.itemsize for sequence in sequences]
                )
                sums.extend(
                    np.bincount(
                        segment_ids(bounds),
                        network.log_chances(sequences),
                        len(sequences),
                    )
                )
            return pa.array(sums, pa.float64())

        # Rare words were encoded with a count of 1. Join their actual counts to correct the score.
        rare_counts_df = self._counts.rare.where(F.col("count") > 1)
        rare_words_df = encoded_df.select(
            "row_no", F.explode("rare_words").alias("word")
        ).join(rare_counts_df, "word")
        corrections_df = rare_words_df.groupBy("row_no").agg(
            F.sum(F.log("count")).alias("correction")
        )
        uncorrected = (sum_class_log_probs("symbols") + F.col("log_shares")).alias(
            "uncorrected"
        )
        scored_df = encoded_df.select("row_no", "doc_id", "n_words", uncorrected).join(
            corrections_df, "row_no", "left"
        )
        log_likelihood = F.col("uncorrected") + F.coalesce("correction", F.lit(0.0))
        perplexity = F.exp(F.try_divide(-log_likelihood, "n_words")).alias(
            "pseudo_perplexity"
        )
        return scored_df.select(
            "doc_id", "n_words", log_likelihood.alias("log_likelihood"), perplexity
        )

    def _encoded(self, docs: DataFrame) -> DataFrame:
        """Encode each text as ``symbols``, with its ``rare_words`` and the sum of log P(word | class) as ``log_shares``."""
        vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
            (self._counts.frequent_words, self._counts.frequent_counts)
        )
        # Add one to each class count to reserve probability mass for out-of-vocabulary words.
        log_class_count = np.log(self._class_counts + 1)[self._class_of]

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocab, counts = vocab_broadcast.value
            vocab_index = pd.Index(vocab)
            log_count = np.log(np.append(counts, 1))
            for batch in slice_batches(batches, "text"):
                words = split_words(batch.column("text").to_pylist(), VERBATIM_BYTE_MAP)
                word_hashes = _hash_with_shapes(words)
                ranks = vocab_index.get_indexer(word_hashes)
                symbols, rare_indices = _encode_symbols(
                    word_hashes, ranks
                ), np.flatnonzero(ranks < 0)
                log_shares = np.bincount(
                    segment_ids(words.bounds),
                    log_count[ranks] - log_class_count[symbols],
                    len(batch),
                )
                columns = {
                    "doc_id": batch.column("doc_id"),
                    "n_words": np.diff(words.bounds),
                    "symbols": [
                        symbols[start:end].tobytes()
                        for start, end in pairwise(words.bounds)
                    ],
                    "log_shares": log_shares.astype(float),
                    "rare_words": pa.ListArray.from_arrays(
                        np.searchsorted(rare_indices, words.bounds),
                        word_hashes[rare_indices],
                    ),
                }
                yield pa.record_batch(columns)

        schema = "doc_id long, n_words long, symbols binary, log_shares double, rare_words array<long>"
        encoded_df = docs.select(F.col("doc_id").cast("long"), text_bytes()).mapInArrow(
            encode, schema
        )
        return write_scratch_table(
            encoded_df.withColumn("row_no", F.monotonically_increasing_id())
        )

    def _train(self, step: int, config: TrainingConfig) -> None:
        """Train on one part of the corpus. Texts are deduplicated, which also keeps duplicates from skewing a shard."""
        symbol_classes = self._class_of
        weights = self._weights
        learning_rate = config.rate * (1 - step / (config.epochs * config.n_parts))

        def train_shard(shard: pa.Table) -> pa.Table:
            network = WindowNetwork(symbol_classes, weights)
            n_words = network.train(
                sorted(shard.column("symbols").to_pylist()),
                learning_rate,
                config.seed + step,
            )
            return pa.table({"n_words": [n_words], "weights": [network.weights]})

        n_shards = max(
            1, math.ceil(self._counts.total / (config.n_parts * config.shard_words))
        )
        shard_id = F.pmod(F.xxhash64("symbols"), F.lit(config.n_parts * n_shards))
        part_df = self._corpus.where(
            (F.col("n_words") > 0)
            & (shard_id % config.n_parts == step % config.n_parts)
        )
        averaged_weights = (
            part_df.select("symbols")
            .distinct()
            .groupBy(shard_id.alias("shard"))
            .applyInArrow(train_shard, "n_words long, weights array<float>")
            .select("n_words", F.posexplode("weights").alias("place", "weight"))
            .groupBy("place")
            .agg(
                (
                    F.sum(F.col("n_words") * F.col("weight").cast("double"))
                    / F.sum("n_words")
                ).alias("weight")
            )
            .toArrow()
        )
        if len(averaged_weights):
            self._weights = (
                averaged_weights.sort_by("place").column("weight").to_numpy()
            )


def _hash_with_shapes(words: Words) -> np.ndarray:
    """Return word hashes with the shape in the low bits, so counting by shape does not need the original text."""
    byte_kinds = np.zeros(256, np.uint16)
    for kind, byte_values in _LAST_BYTE_KINDS.items():
        byte_kinds[list(byte_values)] = kind
    first, last, second_last = (
        words.content[indices]
        for indices in (words.starts, words.ends - 1, words.ends - 2)
    )
    is_capitalized = (first >= ord("A")) & (first <= ord("Z"))
    suffix_hash = (last * np.uint8(31) + second_last) % _N_ENDINGS
    return (words.hashes & -N_SHAPES) | (
        (2 * byte_kinds[last] + is_capitalized) * _N_ENDINGS + suffix_hash
    )


def _encode_symbols(word_hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Map words to the network's input symbols: a word symbol for the most frequent, otherwise a shape symbol."""
    has_word_symbol = (ranks >= 0) & (ranks < N_WORD_SYMBOLS)
    shape_symbols = _FIRST_SHAPE_SYMBOL + (word_hashes & (N_SHAPES - 1))
    return np.where(has_word_symbol, _FIRST_WORD_SYMBOL + ranks, shape_symbols).astype(
        SYMBOL_TYPE
    )


def _symbol_counts(counts: WordCounts) -> np.ndarray:
    symbols = _encode_symbols(
        counts.frequent_words, np.arange(len(counts.frequent_words))
    )
    totals = np.bincount(
        symbols, counts.frequent_counts, _FIRST_WORD_SYMBOL + N_WORD_SYMBOLS
    )
    for shape, count in (
        counts.rare.groupBy(F.pmod("word", F.lit(N_SHAPES))).sum("count").collect()
    ):
        totals[_FIRST_SHAPE_SYMBOL + shape] += count
    return totals


def _assign_symbol_classes(
    symbol_counts: np.ndarray, top_words: np.ndarray
) -> np.ndarray:
    """Return each symbol's class. Symbols without a dedicated class go into equal-frequency bins, ordered by shape."""
    symbol_shapes = np.zeros(len(symbol_counts), int)
    symbol_shapes[_FIRST_SHAPE_SYMBOL:_FIRST_WORD_SYMBOL] = np.arange(N_SHAPES)
    symbol_shapes[_FIRST_WORD_SYMBOL:][: len(top_words)] = top_words % N_SHAPES
    top_symbols = _FIRST_WORD_SYMBOL + np.arange(N_WORD_CLASSES)
    shape_counts = np.bincount(
        np.delete(symbol_shapes, top_symbols), np.delete(symbol_counts, top_symbols)
    )
    symbol_classes = (
        N_SHAPE_CLASSES * offsets(shape_counts) // (shape_counts.sum() + 1)
    ).astype(int)[symbol_shapes]
    symbol_classes[top_symbols] = N_SHAPE_CLASSES + np.arange(N_WORD_CLASSES)
    return symbol_classes
