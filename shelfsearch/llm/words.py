"""Vectorized tokenization of text batches into 64-bit word hashes, and corpus-level word counts."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfsearch.llm.rows import text_bytes
from shelfsearch.plans.scratch import materialize_with_metric

# Translation tables that map each byte to its normalized value, or to 0 if it is a word delimiter.
VERBATIM_BYTE_MAP = bytes(0 if bytes([byte]).isspace() else byte for byte in range(256))
LOWER_ALPHANUMERIC_BYTE_MAP = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()

SLICE_BYTES = 4 * 2**20
MAX_FREQUENT_WORDS = 2**21

_COUNT_BATCH_BYTES = 8 * SLICE_BYTES
_LANE_BYTES = 8
_LONG_WORD_BYTES = 4 * _LANE_BYTES
# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words in text order. Text ``i`` has words ``bounds[i]:bounds[i + 1]``; each word is ``content[start:end]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    content: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class WordCounts(NamedTuple):
    """Exact word counts: frequent words as arrays sorted by descending count, and ``rare`` words as a DataFrame."""

    frequent_words: np.ndarray
    frequent_counts: np.ndarray
    rare: DataFrame
    rare_below: int
    total: int


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to bound memory use. Each slice exceeds ``n_bytes`` of ``column`` by at most one row."""
    for batch in batches:
        row_offsets = offsets(pc.binary_length(batch.column(column)).to_numpy())[:-1]
        _, slice_starts, n_rows = np.unique(
            row_offsets // n_bytes, return_index=True, return_counts=True
        )
        yield from map(batch.slice, slice_starts, n_rows)


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets in ``bounds``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def split_words(texts: Sequence[bytes], byte_map: bytes) -> Words:
    """Tokenize UTF-8 ``texts`` and hash each word in full, eight bytes at a time."""
    content = np.frombuffer(
        b" ".join(texts).translate(byte_map) + bytes(_LANE_BYTES), np.uint8
    )
    starts, ends = (
        np.flatnonzero(np.diff(content != 0, prepend=False)).reshape(-1, 2).T.copy()
    )
    lanes = np.ndarray(len(content) - _LANE_BYTES + 1, "<u8", content, strides=1)
    lengths = ends - starts
    hashes, pending = lengths.astype(np.uint64) * _HASH_MULTIPLIER, slice(None)
    for offset in range(0, _LONG_WORD_BYTES, _LANE_BYTES):
        bits_past_end = 8 * np.maximum(offset + _LANE_BYTES - lengths[pending], 0).view(
            np.uint64
        )
        hashes[pending] = _mix_hash_bits(
            hashes[pending] ^ (lanes[starts[pending] + offset] << bits_past_end)
        )
        pending = np.flatnonzero(lengths > offset + _LANE_BYTES)
    hashes[pending] = [xxh64_intdigest(content[starts[i] : ends[i]]) for i in pending]
    bounds = np.searchsorted(starts, offsets([len(text) + 1 for text in texts]))
    return Words(hashes.view(np.int64), bounds, content, starts, ends)


def count_words(
    docs: DataFrame, tokenize: Callable[[list[bytes]], np.ndarray]
) -> WordCounts:
    """Count the word hashes that ``tokenize`` returns across all texts, pre-aggregating before the shuffle.

    A word is frequent if its relative frequency is at least ``1 / MAX_FREQUENT_WORDS``. This bounds the size of the
    arrays and ensures that no rare word can be a hot key.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _COUNT_BATCH_BYTES):
            hashes = [
                tokenize(chunk.column("text").to_pylist())
                for chunk in slice_batches([batch], "text")
            ]
            words, counts = np.unique(np.concatenate(hashes), return_counts=True)
            yield pa.record_batch({"word": words, "count": counts})

    partial = docs.select(text_bytes()).mapInArrow(
        count_partition, "word long, count long"
    )
    counts, total = materialize_with_metric(
        partial.groupBy("word").agg(F.sum("count").alias("count")), F.sum("count")
    )
    min_count = max(1, math.ceil(total / MAX_FREQUENT_WORDS))
    is_rare = F.col("count") < min_count
    frequent = (
        counts.filter(~is_rare)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    return WordCounts(
        *(column.to_numpy() for column in frequent.columns),
        counts.filter(is_rare),
        min_count,
        total
    )


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values *= _HASH_MULTIPLIER
        values ^= values >> 32
    return values
