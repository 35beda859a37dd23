"""Tests that sequence packing preserves token IDs, fills context windows and groups related documents."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfsearch.llm import queries, words
from shelfsearch.llm.byte_pairs import BytePairEncoder, read_tokenizer
from shelfsearch.llm.packing import (
    POSTING,
    PackingConfig,
    ShardIndex,
    assemble_sequences,
    pack_sequences,
    retrieval_order,
)
from shelfsearch.plans.scratch import materialize
from tests.llm import corpora
from tests.llm.corpora import generate_prose
from tests.support import assert_rows, data_dir, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x1c",
    "'s",
    "'",
    "a",
    "1",
    "…",
    "<|endoftext|>",
]


@cache
def reference_tokenizer():
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def encoder():
    return BytePairEncoder(*read_tokenizer(queries.tokenizer_path()))


def reference_token_ids(text):
    return [*reference_tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def assert_valid_packing(pieces, rows, window=1024):
    """Assert that each row's tokens are packed once, without gaps, and only a bucket's last sequence may be partial."""
    token_ids = {doc_id: reference_token_ids(text) for doc_id, text in rows}
    copy_counts = Counter(doc_id for doc_id, _ in rows)
    coverage = {
        doc_id: np.zeros((copy_counts[doc_id], len(tokens)), int)
        for doc_id, tokens in token_ids.items()
    }
    sequences = defaultdict(list)
    for piece in pieces:
        tokens, stop = token_ids[piece.doc_id], piece.start + piece.length
        assert piece.start < stop <= piece.doc_tokens == len(tokens)
        assert piece.ids_crc32 == zlib.crc32(
            np.array(tokens[piece.start : stop], "<u4")
        )
        coverage[piece.doc_id][piece.copy_no, piece.start : stop] += 1
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert all((counts == 1).all() for counts in coverage.values())
    for sequence_id, spans in sequences.items():
        offsets, lengths = zip(*sorted(spans))
        assert (0, *accumulate(lengths))[:-1] == offsets
        assert sum(lengths) == window or (
            sum(lengths) < window and sequence_id + 1 not in sequences
        )


def pack_with_checksums(docs, config):
    return queries.with_checksums(
        pack_sequences(docs, queries.tokenizer_path(), config)
    )


def encode_postings(impacts):
    return np.array(list(impacts.items()), POSTING).tobytes()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        max_size=8,
    )
)
def test_token_ids_match_reference_tokenizer(texts):
    token_ids, offsets = encoder().encode([text.encode() for text in texts])
    assert [
        [*token_ids[start:stop], 0] for start, stop in zip(offsets, offsets[1:])
    ] == list(map(reference_token_ids, texts))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(queries.tokenizer_path().replace("byte_bpe_50k", "word_bpe_49k"))


def test_index_scores_sum_impacts_of_all_seed_terms():
    rng = random.Random(11)
    docs = [
        {int(rng.paretovariate(0.5)) % 999: rng.randint(1, 9) for _ in range(n % 30)}
        for n in range(100)
    ]
    index = ShardIndex(list(map(encode_postings, docs)))
    for seed, terms in enumerate(docs):
        expected = [sum(doc.get(term, 0) for term in terms) for doc in docs]
        assert (
            np.delete(index.scores(seed), seed).tolist()
            == np.delete(expected, seed).tolist()
        )


def test_retrieval_order_ranks_by_seed_similarity_and_reseeds_on_overflow():
    docs = [{1: 1}, {9: 1}, {1: 2, 2: 1}, {1: 3, 9: 5}, {2: 4}, {1: 9}]
    lengths = np.array([4, 4, 4, 4, 4, 4])
    content_keys = np.array([0, 1, 2, 3, 4, 0])
    order = retrieval_order(
        ShardIndex(list(map(encode_postings, docs))),
        lengths,
        content_keys,
        filled=0,
        window=10,
    )
    assert list(order) == [0, 3, 2, 5, 4, 1]


def test_groups_by_topic_across_shards_regardless_of_partitioning(spark):
    rows = [(n, generate_prose(n, 60, theme="abcdef"[n % 6])) for n in range(600)]
    docs = corpora.make_docs_from_rows(spark, rows)
    config = PackingConfig(window=512, shard_docs=100, bucket_postings=10_000)
    pieces = pack_with_checksums(docs, config).collect()
    topics_by_sequence = defaultdict(set)
    assert_valid_packing(pieces, rows, 512)
    for piece in pieces:
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 6)
    assert np.mean([len(topics) == 1 for topics in topics_by_sequence.values()]) > 0.7
    assert_rows(
        pack_with_checksums(docs.repartition(7), config).drop("ids"),
        [piece[:-1] for piece in pieces],
    )


def test_packs_edge_case_rows(spark):
    rows = [
        *enumerate(corpora.EDGE_CASE_TEXTS),
        (None, "no id"),
        (8, " " * 50_000),
        (9, generate_prose(1, 100_000)),
    ]
    rows += [(10, "twice")] * 2
    assert_valid_packing(
        pack_with_checksums(
            corpora.make_docs_from_rows(spark, rows), PackingConfig()
        ).collect(),
        rows,
    )


@pytest.mark.parametrize("same_id", [False, True], ids=["copies", "repeated rows"])
def test_duplicates_do_not_skew_buckets(spark, same_id):
    rows = [(0 if same_id else n, "the same few words") for n in range(4000)]
    pieces = pack_with_checksums(
        corpora.make_docs_from_rows(spark, rows), PackingConfig(bucket_postings=1000)
    ).collect()
    assert_valid_packing(pieces, rows)
    assert max(
        Counter(piece.sequence_id >> 32 for piece in pieces).values()
    ) < 0.3 * len(pieces)


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(
            pack_with_checksums(
                corpora.make_docs_from_texts(spark, []), PackingConfig()
            )
        )
        == []
    )


def test_packs_sample_data(spark):
    pieces = queries.packed_sequences(spark, data_dir("sf0.01")).collect()
    assert_valid_packing(pieces, corpora.read_sample_texts("sf0.01").items())


@pytest.mark.parametrize(
    ("n_words", "last_length"), [(66, 4), (67, 16)], ids=["power of two", "short"]
)
def test_sequences_are_assembled_and_padded(spark, n_words, last_length):
    config = PackingConfig(window=16, end_id=7)
    pieces = materialize(
        pack_with_checksums(
            corpora.make_docs_from_rows(spark, [(None, None), (1, " cat" * n_words)]),
            config,
        )
    )
    sequences = assemble_sequences(pieces, config).orderBy("sequence_id").collect()
    assert [len(sequence.ids) // 4 for sequence in sequences] == [16] * 4 + [
        last_length
    ]
    sorted_pieces = pieces.orderBy("offset").collect()
    for sequence in sequences:
        sequence_pieces = [
            piece
            for piece in sorted_pieces
            if piece.sequence_id == sequence.sequence_id
        ]
        assert list(zip(sequence.doc_ids, sequence.offsets)) == [
            (piece.doc_id, piece.offset) for piece in sequence_pieces
        ]
        assert sequence.ids[: 4 * sequence.n_tokens] == b"".join(
            piece.ids for piece in sequence_pieces
        )
        assert set(np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :]) <= {7}


def test_colocates_related_documents_when_most_terms_are_rare(spark, monkeypatch):
    """Simulate a large corpus, where the frequency threshold for collecting term counts to the driver is well above 1."""
    monkeypatch.setattr(words, "MAX_FREQUENT_WORDS", 200)
    texts = [
        f"theme{n % 20} " + " ".join(f"own{n}x{i} " * 9 for i in range(9))
        for n in range(400)
    ]
    pieces = pack_with_checksums(
        corpora.make_docs_from_texts(spark, texts), PackingConfig(bucket_postings=256)
    ).collect()
    buckets_by_topic = defaultdict(set)
    for piece in pieces:
        buckets_by_topic[piece.doc_id % 20].add(piece.sequence_id >> 32)
    assert [len(buckets) for buckets in buckets_by_topic.values()] == [1] * 20


def test_colocates_documents_that_share_rare_terms(spark, monkeypatch):
    """Each topic term has a document frequency of 10; only the term in every document exceeds the threshold of 30."""
    monkeypatch.setattr(words, "MAX_FREQUENT_WORDS", 40)
    texts = [f"theme{n % 40} " * 9 + f"everywhere own{n}" for n in range(400)]
    pieces = pack_with_checksums(
        corpora.make_docs_from_texts(spark, texts), PackingConfig(bucket_postings=100)
    ).collect()
    buckets_by_topic = defaultdict(set)
    for piece in pieces:
        buckets_by_topic[piece.doc_id % 40].add(piece.sequence_id >> 32)
    assert [len(buckets) for buckets in buckets_by_topic.values()] == [1] * 40


def test_rare_term_threshold_does_not_affect_output(spark, monkeypatch, no_broadcasts):
    rng = random.Random(12)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.3)) % 2000}" for _ in range(n % 40))
        for n in range(300)
    ]
    docs = corpora.make_docs_from_rows(spark, [*enumerate(texts), (7, texts[7])])
    config = PackingConfig(window=256, bucket_postings=1000)
    expected = collect_sorted_rows(pack_with_checksums(docs, config).drop("ids"))
    monkeypatch.setattr(words, "MAX_FREQUENT_WORDS", 50)
    assert_rows(pack_with_checksums(docs, config).drop("ids"), expected)
