"""Pack documents into training sequences so that each context window contains related text.

The first document in a window is its seed. An inverted index ranks the unused documents by BM25, using all the
seed's terms as the query, and the top results fill the window. The document that overflows is split, and its
remainder seeds the next window, which avoids padding.

The index is sharded by topic. Each document is routed by its most informative term, so related documents are
co-located in one shard. Term weights use exact counts over the whole corpus, even for rare terms. Each task
streams through its buckets one small shard at a time, regardless of how many documents share a term.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsearch.llm.byte_pairs import (
    ID_TYPE,
    BytePairEncoder,
    split_to_binary_array,
    read_tokenizer,
)
from shelfsearch.llm.rows import decodable_text
from shelfsearch.llm.words import (
    LOWER_ALPHANUMERIC_BYTE_MAP,
    WordCounts,
    count_words,
    offsets,
    segment_ids,
    slice_batches,
    split_words,
)
from shelfsearch.plans.sizing import get_shuffle_partitions

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

POSTING = np.dtype([("term", "<u4"), ("impact", "<f2")])

_HALF_BITS = 32
_LOW_HALF_MASK = 2**_HALF_BITS - 1
_SHARD_BYTES = 16 * 2**20
# Larger encoding batches have a smaller fraction of previously unseen words.
_ENCODE_BATCH_BYTES = 8 * 2**20
# A term found in more than 1/N of a shard's documents is stored as a dense row instead of a posting list.
_DENSE_THRESHOLD = 16
# Target number of other documents that share a routing term.
_ROUTE_NEIGHBORS = 256
# Replaces the neighbor count for a term found in no other document. It only ranks such terms against each other.
_FALLBACK_WEIGHT = 2**-20


class PackingConfig(NamedTuple):
    """Packing settings. Sequences hold ``window`` tokens, and ``end_id`` is appended to each document.

    An index shard holds up to ``shard_docs`` documents. Shards are packed sequentially within buckets of about
    ``bucket_postings`` (document, term) pairs, and only a bucket's last sequence can be shorter than the window.
    """

    window: int = 1024
    end_id: int = 0
    shard_docs: int = 1024
    bucket_postings: int = 2**19


class _Document(NamedTuple):
    bucket: int
    doc_id: int | None
    copy_no: int
    content: int
    ids: bytes
    postings: bytes


def pack_sequences(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack ``docs``, returning one row per piece: ``(doc_id, copy_no, start, length, doc_tokens, sequence_id, offset, ids)``.

    A piece is a slice of ``length`` tokens from position ``start`` of a document with ``doc_tokens`` tokens, placed
    at ``offset`` in its sequence. ``ids`` holds the token ids as little-endian uint32. Every token belongs to
    exactly one piece.

    Null or empty text is encoded as just ``end_id``. Duplicate rows are each packed, numbered from 0 by ``copy_no``,
    and identical texts share a window only if their shard has no other documents left. Ties between neighbors, and
    documents with no neighbors, are ordered by routing term and document id. The result does not depend on
    partitioning. Empty input returns no rows.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)
    id_dtype = _smallest_id_dtype(tokenizer, config)
    routed_df, weights = _route_documents(docs, config)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _encode_documents(
            batches, weights, tokenizer_broadcast.value, config
        )
        for _, bucket_docs in groupby(documents, attrgetter("bucket")):
            bucket_offset = 0
            for shard in _iter_shards(bucket_docs, config.shard_docs):
                lengths = np.array([len(doc.ids) // id_dtype.itemsize for doc in shard])
                index = ShardIndex([doc.postings for doc in shard])
                content_hashes = np.array([doc.content for doc in shard])
                order = list(
                    retrieval_order(
                        index,
                        lengths,
                        content_hashes,
                        bucket_offset % config.window,
                        config.window,
                    )
                )
                ordered_docs = [shard[i] for i in order]
                ids = np.frombuffer(b"".join(doc.ids for doc in ordered_docs), id_dtype)
                yield _split_into_pieces(
                    ordered_docs, lengths[order], ids, bucket_offset, config.window
                )
                bucket_offset += len(ids)

    long_columns = (
        "doc_id",
        "copy_no",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    schema = ", ".join([*(f"{name} long" for name in long_columns), "ids binary"])
    return routed_df.mapInArrow(pack_partition, schema)


def assemble_sequences(
    pieces_df: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assemble ``pack_sequences`` output into training sequences: ``(sequence_id, n_tokens, doc_ids, offsets, ids)``.

    ``offsets`` gives the start of each document in ``doc_ids``, for building attention masks. A short sequence is
    right-padded to the window size with ``end_id``, unless its ``n_tokens`` is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_ids = F.rpad(
        ids,
        config.window * ID_TYPE.itemsize,
        F.lit(np.array(config.end_id, ID_TYPE).tobytes()),
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
    )


class ShardIndex:
    """An inverted index over one shard of documents, each given as serialized ``POSTING`` records.

    Common terms appear in nearly every query, so they are stored as dense rows and their score contributions are
    precomputed for all seeds in one matrix product. The other terms' posting lists are traversed at query time.
    """

    def __init__(self, documents: Sequence[bytes]):
        postings = np.frombuffer(b"".join(documents), POSTING)
        bounds = offsets([len(doc) // POSTING.itemsize for doc in documents])
        sorted_keys = np.sort(
            (postings["term"].astype(np.int64) << _HALF_BITS) | np.arange(len(postings))
        )
        order = sorted_keys & _LOW_HALF_MASK
        term_bounds = _run_bounds(sorted_keys >> _HALF_BITS)
        self._holders = segment_ids(bounds)[order]
        self._impacts = postings["impact"].astype(float)[order]
        doc_freqs = np.diff(term_bounds)
        terms = segment_ids(term_bounds)

        is_dense = doc_freqs > max(1, len(documents) / _DENSE_THRESHOLD)
        dense = np.zeros((is_dense.sum(), len(documents)), np.float32)
        dense_indices = np.flatnonzero(is_dense[terms])
        dense[offsets(is_dense)[terms[dense_indices]], self._holders[dense_indices]] = (
            self._impacts[dense_indices]
        )
        self._from_dense = np.sign(dense).T @ dense

        doc_terms = np.empty_like(terms)
        doc_terms[order] = terms
        sparse_indices = np.flatnonzero((~is_dense & (doc_freqs > 1))[doc_terms])
        self._list_sizes = doc_freqs[doc_terms[sparse_indices]]
        self._list_ends = term_bounds[doc_terms[sparse_indices] + 1]
        self._lists_of = [
            slice(*span)
            for span in pairwise(np.searchsorted(sparse_indices, bounds).tolist())
        ]

    def scores(self, seed_doc: int) -> np.ndarray:
        """Return the other documents' BM25 scores, using the terms of ``seed_doc`` as the query."""
        sizes = self._list_sizes[self._lists_of[seed_doc]]
        indices = (self._list_ends[self._lists_of[seed_doc]] - sizes.cumsum()).repeat(
            sizes
        )
        indices += np.arange(len(indices))
        return self._from_dense[seed_doc] + np.bincount(
            self._holders[indices], self._impacts[indices], len(self._lists_of)
        )


def retrieval_order(
    index: ShardIndex,
    lengths: np.ndarray,
    content_hashes: np.ndarray,
    filled: int,
    window: int,
) -> Iterator[int]:
    """Yield document indices in packing order, given that the first window already holds ``filled`` tokens.

    Documents with equal ``content_hashes`` are duplicates, and rank last once one of them is in the window.
    """
    # Additive mask: 0 for unused documents and -inf for used ones, so that only unused documents are ranked.
    mask = np.zeros(len(lengths))
    scores = mask.copy()
    has_duplicates = pd.Index(content_hashes).duplicated(keep=False)
    for n_placed in range(len(lengths)):
        best = int(scores.argmax())
        yield best
        mask[best] = scores[best] = -np.inf
        n_full_windows, filled = divmod(filled + int(lengths[best]), window)
        if n_full_windows or not n_placed:
            scores = mask + index.scores(best)
        if has_duplicates[best]:
            is_duplicate = content_hashes == content_hashes[best]
            scores[is_duplicate] = mask[is_duplicate] - 1


class _TermWeights:
    """BM25 term weighting on executors. Only frequent terms' counts are broadcast; rare terms' are joined to the rows.

    Document length is measured in distinct terms.
    """

    def __init__(self, doc_freqs: WordCounts, n_docs: int):
        frequent = doc_freqs.frequent_words, doc_freqs.frequent_counts
        self._frequent = doc_freqs.rare.sparkSession.sparkContext.broadcast(frequent)
        self._n_docs = n_docs
        self._mean_length = max(1.0, doc_freqs.total / n_docs)

    def offers(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's candidate routing terms: all its rare terms, plus a default in case none is shared."""
        vocab_index = pd.Index(self._frequent.value[0])
        counts = np.append(self._frequent.value[1], 1)
        for batch in slice_batches(batches, "text"):
            bounds, terms, tf_weights = self._saturations(
                batch.column("text").to_pylist()
            )
            vocab_ids = vocab_index.get_indexer(terms)
            doc_freqs = counts[vocab_ids]
            rare_indices = np.flatnonzero(vocab_ids < 0)
            n_neighbors = np.clip(doc_freqs - 1, _FALLBACK_WEIGHT, _ROUTE_NEIGHBORS)
            indices = np.append(
                _segment_argmax(
                    _idf(doc_freqs, self._n_docs) * tf_weights * n_neighbors, bounds
                ),
                rare_indices,
            )
            # Texts with no terms share a sentinel routing term, which may cover any fraction of the corpus.
            columns = {
                "key": batch["key"].take(
                    np.append(np.arange(len(batch)), segment_ids(bounds)[rare_indices])
                ),
                "is_default": np.arange(len(indices)) < len(batch),
                "term": np.append(terms, 0)[indices],
                "saturation": np.append(tf_weights, np.float32(0))[indices],
                "n_holders": pa.array(
                    np.append(doc_freqs, self._n_docs)[indices],
                    mask=np.append(vocab_ids, 0)[indices] < 0,
                ),
            }
            yield pa.record_batch(columns)

    def weigher(self) -> Callable[[Sequence[bytes], np.ndarray], list[bytes]]:
        """Return a function that builds each text's postings, given the ``recurring`` terms from ``_select_routing_terms``."""
        vocab_index = pd.Index(self._frequent.value[0])
        vocab_idf = _idf(np.append(self._frequent.value[1], 1), self._n_docs)

        def build_postings(
            texts: Sequence[bytes], recurring_terms: np.ndarray
        ) -> list[bytes]:
            bounds, terms, tf_weights = self._saturations(texts)
            vocab_ids = vocab_index.get_indexer(terms)
            idf = vocab_idf[vocab_ids]
            rare_indices = np.flatnonzero(vocab_ids < 0)
            packed_terms = pd.unique(recurring_terms)
            doc_freqs = np.append(packed_terms >> _HALF_BITS, 1)
            idf[rare_indices] = _idf(
                doc_freqs[
                    pd.Index(packed_terms & _LOW_HALF_MASK).get_indexer(
                        terms[rare_indices]
                    )
                ],
                self._n_docs,
            )
            postings = np.rec.fromarrays([terms, idf * tf_weights], dtype=POSTING).view(
                np.ndarray
            )
            return [postings[start:stop].tobytes() for start, stop in pairwise(bounds)]

        return build_postings

    def _saturations(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``_term_counts`` with each count replaced by the saturated term frequency that BM25 multiplies by IDF."""
        bounds, terms, counts = _term_counts(texts)
        lengths = np.diff(bounds)
        length_norm = (
            (K1 * (1 - B + B * lengths / self._mean_length))
            .astype(np.float32)
            .repeat(lengths)
        )
        return bounds, terms, (K1 + 1) * counts / (counts + length_norm)


def _idf(doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
    return np.log((n_docs + 1) / (doc_freqs + 0.5))


def _route_documents(
    docs: DataFrame, config: PackingConfig
) -> tuple[DataFrame, _TermWeights]:
    """Return the texts, partitioned by bucket and sorted by routing term within each, and their term weights."""
    texts_df = docs.select(F.col("doc_id").cast("long"), decodable_text())
    n_rows, n_distinct_ids = texts_df.agg(
        F.count("*"), F.count_distinct("doc_id")
    ).first()
    doc_freqs = count_words(texts_df, lambda texts: _term_counts(texts)[1])
    n_docs = max(1, n_rows)
    weights = _TermWeights(doc_freqs, n_docs)
    binary_text = F.col("text").cast("binary")
    # A hash collision only makes rows share a routing term: each is still packed once, with its own weights.
    join_key = F.xxhash64("doc_id", "text").alias("key")
    candidates_df = texts_df.select(join_key, binary_text).mapInArrow(
        weights.offers,
        "key long, is_default boolean, term long, saturation float, n_holders long",
    )
    # Deduplicate rows before routing, then number the copies so they can be distinguished and split across buckets.
    deduped_df = texts_df.withColumn("count", F.lit(1).cast("long"))
    if n_distinct_ids < n_rows:
        deduped_df = texts_df.groupBy("doc_id", "text").count()
        candidates_df = candidates_df.distinct()
    copies_df = (
        deduped_df.select("*", join_key)
        .join(_select_routing_terms(candidates_df, doc_freqs.rare, n_docs), "key")
        .withColumn("content", F.xxhash64("text"))
        .withColumn("copy_no", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
    )
    # To avoid skew, salt routing terms that appear in more than one bucket's share of the documents.
    n_buckets = math.ceil((doc_freqs.total + n_docs) / config.bucket_postings)
    salt = F.pmod(
        F.xxhash64("doc_id", "content", "copy_no"),
        F.ceil(F.col("route_share") * n_buckets),
    )
    bucket = F.pmod(F.xxhash64("route", salt), F.lit(n_buckets)).cast("int")
    routed_df = copies_df.select(
        bucket.alias("bucket"),
        "route",
        "doc_id",
        "copy_no",
        "content",
        "recurring",
        binary_text,
    )
    partitioned_df = routed_df.repartitionById(
        min(n_buckets, get_shuffle_partitions(texts_df.sparkSession)), "bucket"
    )
    return (
        partitioned_df.sortWithinPartitions(
            "bucket", "route", "doc_id", "content", "copy_no"
        ),
        weights,
    )


def _select_routing_terms(
    candidates_df: DataFrame, rare_counts_df: DataFrame, n_docs: int
) -> DataFrame:
    """Return each text's ``route`` term, the fraction of documents containing it, and its ``recurring`` rare terms.

    The routing term is the one that could add most to the scores of the text's nearest neighbors: a high-impact
    term shared by enough other documents. A term found in no other document has no neighbors, so it is a last resort.
    Each recurring term is bit-packed into one long, with its document frequency in the upper 32 bits.
    """
    # Frequent terms already have counts and may be hot keys, so give them a salted join key that matches no term.
    salted_key = F.col("key").bitwiseOR(2**_HALF_BITS)
    candidate_freqs_df = (
        candidates_df.withColumn(
            "word",
            F.when(F.col("n_holders").isNull(), F.col("term")).otherwise(salted_key),
        )
        .join(rare_counts_df.where(F.col("count") > 1), "word", "left")
        .where(F.col("is_default") | F.col("count").isNotNull())
        .withColumns(
            {
                "n_holders": F.coalesce("n_holders", "count", F.lit(1)),
                "recurs": F.col("count").isNotNull(),
            }
        )
        # A text's terms are spread across partitions here, so partial aggregation would only enlarge the shuffle.
        .repartition("key")
    )
    doc_freq = F.col("n_holders")
    n_neighbors = F.least(
        F.greatest(doc_freq - 1, F.lit(_FALLBACK_WEIGHT)), F.lit(_ROUTE_NEIGHBORS)
    )
    routing_score = (
        F.log((n_docs + 1) / (doc_freq + 0.5)) * F.col("saturation") * n_neighbors
    )
    best_terms_df = candidate_freqs_df.groupBy("key").agg(
        F.min(F.struct(-routing_score, "term", "n_holders")).alias("best"),
        F.collect_list(
            F.when(F.col("recurs"), F.shiftleft(doc_freq, _HALF_BITS) + F.col("term"))
        ).alias("recurring"),
    )
    route_share = (F.col("best.n_holders") / n_docs).alias("route_share")
    return best_terms_df.select(
        "key", F.col("best.term").alias("route"), route_share, "recurring"
    )


def _smallest_id_dtype(
    tokenizer: tuple[str, dict[bytes, int]], config: PackingConfig
) -> np.dtype:
    """Return the smallest dtype that fits every token id, used to buffer ids in a shard."""
    return np.min_scalar_type(max(config.end_id, *tokenizer[1].values()))


def _encode_documents(
    batches: Iterable[pa.RecordBatch],
    weights: _TermWeights,
    tokenizer: tuple[str, dict[bytes, int]],
    config: PackingConfig,
) -> Iterator[_Document]:
    """Build token ids and postings for routed texts. This runs after the shuffle because they are larger than the text."""
    encoder = BytePairEncoder(*tokenizer)
    build_postings = weights.weigher()
    id_dtype = _smallest_id_dtype(tokenizer, config)
    end_token = np.array([config.end_id], id_dtype).tobytes()
    for batch in slice_batches(batches, "text", _ENCODE_BATCH_BYTES):
        texts = batch.column("text").to_pylist()
        ids, bounds = encoder.encode(texts)
        encoded = [
            ids[start:stop].astype(id_dtype).tobytes() + end_token
            for start, stop in pairwise(bounds)
        ]
        metadata = (
            batch.select(["bucket", "doc_id", "copy_no", "content"])
            .to_pydict()
            .values()
        )
        yield from map(
            _Document,
            *metadata,
            encoded,
            build_postings(texts, batch["recurring"].flatten().to_numpy()),
        )


def _term_counts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the boundary offsets between texts, each text's distinct terms as 32-bit hashes, and their counts."""
    words = split_words(texts, LOWER_ALPHANUMERIC_BYTE_MAP)
    occurrences = np.sort(
        (segment_ids(words.bounds) << _HALF_BITS) | (words.hashes & _LOW_HALF_MASK)
    )
    runs = _run_bounds(occurrences)
    return (
        np.searchsorted(runs, words.bounds),
        occurrences[runs[:-1]] & _LOW_HALF_MASK,
        np.diff(runs).astype(np.float32),
    )


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``values``, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _segment_argmax(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the index of the maximum value in each segment delimited by ``bounds``, or -1 for an empty segment."""
    return np.array(
        [
            start + values[start:stop].argmax() if stop > start else -1
            for start, stop in pairwise(bounds)
        ]
    )


def _iter_shards(
    documents: Iterable[_Document], max_docs: int
) -> Iterator[list[_Document]]:
    shard, n_bytes = [], 0
    for doc in documents:
        shard.append(doc)
        n_bytes += len(doc.ids) + len(doc.postings)
        if len(shard) == max_docs or n_bytes >= _SHARD_BYTES:
            yield shard
            shard, n_bytes = [], 0
    if shard:
        yield shard


def _split_into_pieces(
    docs: list[_Document],
    lengths: np.ndarray,
    ids: np.ndarray,
    bucket_offset: int,
    window: int,
) -> pa.RecordBatch:
    """Split consecutive documents at window boundaries, starting ``bucket_offset`` tokens into their bucket."""
    bounds = offsets(lengths)
    split_points = np.union1d(
        bounds, np.arange(-bucket_offset % window, len(ids), window)
    )
    doc_indices = np.searchsorted(bounds, split_points[:-1], side="right") - 1
    sequence, offset = np.divmod(bucket_offset + split_points[:-1], window)
    columns = {
        "doc_id": pa.array([doc.doc_id for doc in docs], pa.int64()).take(doc_indices),
        "copy_no": np.array([doc.copy_no for doc in docs])[doc_indices],
        "start": split_points[:-1] - bounds[doc_indices],
        "length": np.diff(split_points),
        "doc_tokens": lengths[doc_indices],
        "sequence_id": (docs[0].bucket << _HALF_BITS) + sequence,
        "offset": offset,
        "ids": split_to_binary_array(ids.astype(ID_TYPE), split_points).cast(
            pa.binary()
        ),
    }
    return pa.record_batch(columns)
