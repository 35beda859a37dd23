"""Tests that SimHash fingerprints and connected components match a brute-force reference, even with skewed buckets."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfsearch.llm import queries, simhash
from shelfsearch.llm.simhash import (
    Ring,
    drop_near_duplicates,
    fingerprint,
    find_spanning_edges,
)
from tests import samples
from tests.llm import corpora
from tests.llm.corpora import generate_prose
from tests.support import assert_rows, data_dir, collect_sorted_rows


def reference_fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest()
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def is_within_hamming_distance(left, right, max_distance=3):
    return ((left ^ right) % 2**64).bit_count() <= max_distance


def generate_bit_masks(n_bits):
    return np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), n_bits)],
        np.uint64,
    ).view(int)


def test_fingerprints_match_reference():
    texts = [
        *corpora.EDGE_CASE_TEXTS[1:],
        "Two WORDS",
        "a b c d",
        "a a a a b",
        generate_prose(1, 70_000),
    ]
    assert [fingerprint(text.encode()) % 2**64 for text in texts] == list(
        map(reference_fingerprint, texts)
    )


@pytest.mark.parametrize(
    ("max_distance", "chain_length"),
    [(0, 5), (1, 5), (2, 4), (3, 1), (3, 5), (3, 7), (4, 5)],
)
def test_blocking_keys_and_chain_filter_have_no_false_negatives(
    max_distance, chain_length
):
    ring = Ring(max_distance, chain_length)
    bit_diffs = generate_bit_masks(max_distance)
    assert ring.has_viable_chain(bit_diffs).all()
    assert np.any([bit_diffs & mask == 0 for mask in ring.key_masks()], axis=0).all()


def test_chain_filter_prunes_candidates_with_same_blocking_key():
    ring, rng = Ring(3, 5), np.random.default_rng(0)
    candidates = rng.integers(-(2**63), 2**63 - 1, 10_000) & ~rng.choice(
        ring.key_masks(), 10_000
    )
    assert ring.has_viable_chain(candidates).mean() < 0.1


def test_splitting_oversized_buckets_preserves_components(spark, no_broadcasts):
    rng, ring = random.Random(5), Ring(3, 5)
    base_fingerprint = rng.getrandbits(63) - 2**63
    variable_bits = rng.sample(range(63), 22)
    fingerprints = sorted(
        {
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randrange(4, 9)))
            for _ in range(500)
        }
    )
    fingerprints_df = samples.make_df(spark, "fingerprint long", zip(fingerprints))
    expected = find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if is_within_hamming_distance(*pair)
        ),
    )
    assert 20 < len(set(expected.values())) < 400
    assert (
        find_connected_components(
            fingerprints,
            collect_sorted_rows(
                find_spanning_edges(fingerprints_df, ring, bucket_size=8)
            ),
        )
        == expected
    )
    assert (
        simhash._build_candidate_buckets(fingerprints_df, ring, 8)
        .agg(F.max(F.size("members")))
        .first()[0]
        <= 8
    )


def test_sample_data_matches_reference(spark):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in corpora.read_sample_texts("sf0.01").items()
    }
    component_ids = find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if is_within_hamming_distance(*map(fingerprints.get, pair))
        ),
    )
    actual = queries.simhash_components(spark, data_dir("sf0.01")).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_rows(
        actual,
        [
            (doc_id, f"{bits:016x}", component_ids[doc_id])
            for doc_id, bits in fingerprints.items()
        ],
    )


def test_keeps_one_row_per_component(spark):
    long_text = generate_prose(1, 50_000)
    rows = [
        (1, None),
        (2, " "),
        (4, long_text),
        (3, long_text.upper() + " more"),
        (5, generate_prose(2)),
        (5, generate_prose(2)),
        (5, generate_prose(3)),
    ]
    rows += [
        (None, generate_prose(2)),
        (None, generate_prose(4), None, None),
        *((doc_id, "hot") for doc_id in range(10, 3000)),
    ]
    assert corpora.collect_verified_ids(
        drop_near_duplicates(corpora.make_docs_from_rows(spark, rows))
    ) == [1, 3, 5, 5, 10, None]


def test_handles_empty_input(spark):
    assert (
        corpora.collect_verified_ids(
            drop_near_duplicates(corpora.make_docs_from_texts(spark, []))
        )
        == []
    )
