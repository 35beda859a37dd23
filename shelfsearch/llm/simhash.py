"""Near-duplicate detection using SimHash fingerprints and the pigeonring principle (Qin and Xiao, 2018).

A fingerprint's 64 bits are split into a ring of segments. If two fingerprints differ in few bits, the ring has a
chain of consecutive segments in which every prefix stays within its proportional share of the distance budget.
Only a few segments of such a chain can differ, so the others form a blocking key that both fingerprints share.
Candidate pairs are pruned by the chain's exact budgets before their full Hamming distance is computed.

Identical fingerprints are deduplicated first. Oversized buckets are split recursively on the bits that vary
within them, so comparisons are limited to small buckets and no near-duplicate pair is missed.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations, islice, pairwise, repeat
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfsearch.llm.arrays import let
from shelfsearch.llm.rows import filter_kept_rows, row_key, text_bytes
from shelfsearch.plans.graphs import connected_components, merge_components
from shelfsearch.plans.joins import skew_aware_join, broadcast_if_small
from shelfsearch.plans.scratch import materialize, materialize_with_metric

BITS = 64
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of UTF-8 text as a signed long. A bit is set if over half of the shingle hashes set it.

    ASCII letters are lowercased. Text shorter than a shingle counts as one shingle, and text with no words returns 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_votes = np.zeros(BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_votes += 2 * np.unpackbits(batch.view(np.uint8)).reshape(-1, BITS).sum(
            axis=0, dtype=np.int32
        ) - len(batch)
    return int(np.packbits(bit_votes > 0).view(np.int64)[0])


class Ring:
    """Pigeonring filter with chains of ``chain_length`` segments, for Hamming distances up to ``max_distance``.

    At a distance of 3 there are eight one-byte segments. A chain length of 5 then gives 24 keys of 32 bits, and a
    length of 7 gives 40-bit keys, which suits corpora of tens of billions of documents.
    """

    def __init__(self, max_distance: int, chain_length: int):
        n_segments = 2 * (max_distance + 1)
        if not 0 < n_segments <= BITS or chain_length < 1:
            raise ValueError(
                f"The distance must be from 0 to {BITS // 2 - 1}, and a chain needs a segment."
            )
        length = min(chain_length, n_segments)
        boundaries = [BITS * i // n_segments for i in range(n_segments + 1)]
        segments = [
            _to_signed(2**end - 2**start) for start, end in pairwise(boundaries)
        ]
        self.max_distance = max_distance
        self._chains = [
            (segments * 2)[start : start + length] for start in range(n_segments)
        ]
        self._budgets = [
            prefix_length * max_distance // n_segments
            for prefix_length in range(1, length + 1)
        ]

    def key_masks(self) -> list[int]:
        """Return bit masks such that two fingerprints with a viable chain are equal under at least one mask."""
        wildcard_sets = [
            wildcards
            for wildcards in combinations(range(len(self._budgets)), self._budgets[-1])
            if all(
                n_mismatches <= self._budgets[i]
                for n_mismatches, i in enumerate(wildcards, 1)
            )
        ]
        masks = {
            reduce(
                or_, (segment for i, segment in enumerate(chain) if i not in wildcards)
            )
            for chain in self._chains
            for wildcards in wildcard_sets
        }
        return sorted(masks)

    def has_viable_chain(self, differences: np.ndarray) -> np.ndarray:
        """Check, for each XOR of two fingerprints, whether any chain stays within all of its prefix budgets."""
        is_viable = np.zeros(len(differences), bool)
        for chain in self._chains:
            candidates = np.flatnonzero(~is_viable)
            for prefix_mask, budget in zip(accumulate(chain, or_), self._budgets):
                candidates = candidates[
                    _popcount(differences[candidates] & prefix_mask) <= budget
                ]
            is_viable[candidates] = True
        return is_viable


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    chain_length: int = 5,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, component_size, kept, row_key)`` for each row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked into connected components.
    Each component is identified by its smallest ``doc_id``, whose row is kept. Null ids sort last, and only one row
    is kept if ids tie. Null and empty texts have fingerprint 0 and are matched like any other text. Empty input
    returns no rows.
    """
    ring = Ring(max_distance, chain_length)

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (fingerprint(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    # The generated id only breaks ties between identical rows. The checkpoint fixes its value before it is used.
    sort_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        row_key("text"),
        F.monotonically_increasing_id().alias("no"),
    )
    rows = materialize(
        docs.select(
            sort_key.alias("claim"),
            compute_fingerprints(text_bytes()).alias("fingerprint"),
        )
    )
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(
            F.min("claim").alias("first"), F.count("*").alias("n_rows")
        )
    )

    component_ids = connected_components(find_spanning_edges(fingerprints, ring)).toDF(
        "fingerprint", "component"
    )
    duplicates = materialize(
        fingerprints.join(broadcast_if_small(component_ids), "fingerprint", "left")
        .filter(F.isnotnull("component") | (F.col("n_rows") > 1))
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    components = duplicates.groupBy("component").agg(
        F.min("first").alias("keeper"), F.sum("n_rows").alias("size")
    )
    labels = skew_aware_join(
        duplicates.select("fingerprint", "component"),
        components,
        "component",
        "fingerprint",
    )
    canonical_key = F.coalesce("keeper", "claim")
    return skew_aware_join(
        rows, labels, "fingerprint", spread_by="claim", how="left"
    ).select(
        "claim.row_key.doc_id",
        "fingerprint",
        canonical_key["row_key"]["doc_id"].alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
        (canonical_key == F.col("claim")).alias("kept"),
        "claim.row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    chain_length: int = 5,
) -> DataFrame:
    """Return the row that ``find_near_duplicates`` keeps for each component, preserving all columns."""
    return filter_kept_rows(
        docs,
        row_key("text"),
        find_near_duplicates(docs, shingle_words, max_distance, chain_length),
    )


def find_spanning_edges(
    fingerprints: DataFrame, ring: Ring, bucket_size: int = 256
) -> DataFrame:
    """Return ``(source, target)`` edges that span each near-duplicate component of the distinct ``fingerprints``."""

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_spanning_forest(batch.column("members"), ring) for batch in batches)

    return _build_candidate_buckets(fingerprints, ring, bucket_size).mapInArrow(
        build_edges, "source long, target long"
    )


def _build_candidate_buckets(
    fingerprints: DataFrame, ring: Ring, bucket_size: int
) -> DataFrame:
    """Group distinct fingerprints into small ``members`` arrays so that every near-duplicate pair shares one.

    In an oversized bucket, the varying bits are split into ``max_distance + 1`` parts, so any near-duplicate pair
    matches on a whole part. Each part keys a smaller bucket with fewer varying bits, until none is oversized.
    """
    is_oversized = F.col("size") > max(bucket_size, 2**ring.max_distance)
    varying_mask = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    members = _assign_buckets(fingerprints, _long_array(ring.key_masks()))
    bucket_dfs = []
    n_oversized = 1
    while n_oversized:
        buckets = (
            members.groupBy("bucket")
            .agg(F.count("*").alias("size"), varying_mask.alias("varying"))
            .filter(F.col("size") > 1)
            .select(
                "bucket",
                F.when(
                    is_oversized, _refine_masks(F.col("varying"), ring.max_distance + 1)
                ).alias("masks"),
            )
        )
        assignments, n_oversized = materialize_with_metric(
            skew_aware_join(members, buckets, "bucket", "fingerprint"), F.count("masks")
        )
        final_buckets = assignments.filter(F.isnull("masks")).groupBy("bucket")
        bucket_dfs.append(
            final_buckets.agg(F.collect_list("fingerprint").alias("members"))
        )
        members = _assign_buckets(assignments, F.col("masks")).distinct()
    return reduce(DataFrame.union, bucket_dfs).select("members")


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    return exploded.select("fingerprint", bucket.alias("bucket"))


def _refine_masks(varying_mask: Column, n_parts: int) -> Column:
    """Split the varying bits round-robin into ``n_parts`` masks, each of which also includes all constant bits."""

    def build_mask(bits: Column, part: int) -> Column:
        part_bits = F.filter(bits, lambda _, i: i % n_parts == part)
        return F.aggregate(
            part_bits, F.bitwise_not(varying_mask), lambda acc, bit: acc.bitwiseOR(bit)
        )

    single_bit_masks = _long_array([_to_signed(2**i) for i in range(BITS)])
    varying_bits = F.filter(
        single_bit_masks, lambda bit: varying_mask.bitwiseAND(bit) != 0
    )
    return let(
        varying_bits,
        lambda bits: F.array(*(build_mask(bits, part) for part in range(n_parts))),
    )


def _spanning_forest(buckets: pa.ListArray, ring: Ring) -> pa.RecordBatch:
    """Return at most one edge per fingerprint, to the smallest fingerprint in its component within these buckets."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    nodes, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    left_indices = np.arange(len(members))
    for offset in range(1, sizes.max(initial=0)):
        left_indices = left_indices[left_indices + offset < bucket_ends[left_indices]]
        pairs = node_ids[np.stack([left_indices, left_indices + offset])]
        pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
        pairs = pairs[:, ring.has_viable_chain(np.bitwise_xor(*nodes[pairs]))]
        roots = merge_components(
            roots,
            pairs[:, _popcount(np.bitwise_xor(*nodes[pairs])) <= ring.max_distance],
        )
    is_merged = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"source": nodes[is_merged], "target": nodes[roots[is_merged]]}
    )


def _to_signed(bits: int) -> int:
    return bits - 2**BITS if bits >= 2 ** (BITS - 1) else bits


def _long_array(values: list[int]) -> Column:
    return F.lit(values).cast("array<long>")


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))
