"""Test that the masked LM gives normalized probabilities, uses bidirectional context and generalizes to unseen text."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from shelfsearch.llm import queries, words
from shelfsearch.llm.masked_lm import MaskedLanguageModel, TrainingConfig
from shelfsearch.llm.window_network import SYMBOL_TYPE, WindowNetwork
from tests.llm import corpora
from tests.llm.corpora import generate_prose
from tests.support import assert_rows, data_dir, collect_sorted_rows


def encode_symbols(*symbols):
    return np.array(symbols, SYMBOL_TYPE).tobytes()


def test_word_hashes_match_iff_words_are_equal():
    rng = random.Random(8)
    texts = [
        bytes(rng.choices(b"aaaaaaaaaaaaaab\xc3 \n", k=rng.randrange(90)))
        for _ in range(3000)
    ]
    actual = words.split_words(texts, words.VERBATIM_BYTE_MAP)
    expected = [word for text in texts for word in text.split()]
    assert np.diff(actual.bounds).tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(expected, actual.hashes)))
        == len(set(expected))
        == len(set(actual.hashes))
    )


def test_gradient_matches_finite_differences():
    symbol_classes = np.arange(6) % 3
    rng = np.random.default_rng(0)
    weights = rng.normal(scale=0.3, size=len(WindowNetwork(symbol_classes).weights))
    windows = np.array([[0, 0, 2, 4], [0, 1, 4, 0], [1, 2, 0, 0]])
    gradient = WindowNetwork(symbol_classes, weights).gradient(
        windows, symbol_classes[[1, 2, 4]]
    )

    def loss(perturbed_weights):
        return (
            -WindowNetwork(symbol_classes, perturbed_weights)
            .log_chances([encode_symbols(1, 2, 4)])
            .mean()
        )

    for step in rng.normal(scale=1e-4, size=(10, len(weights))):
        assert (loss(weights + step) - loss(weights - step)) / 2 == pytest.approx(
            gradient @ step, abs=2e-6
        )


@pytest.mark.parametrize("place", [0, 1], ids=["from the right", "from the left"])
def test_predicts_from_bidirectional_context_without_target_leakage(place):
    rng = random.Random(9)
    network = WindowNetwork.untrained(np.arange(9), np.ones(9), seed=0)
    pairs = [
        encode_symbols(first := rng.randint(1, 4), first + 4) for _ in range(50_000)
    ]
    singletons = [encode_symbols(rng.randint(1, 4)) for _ in range(50_000)]
    network.train(pairs + singletons, rate=0.02, seed=0)
    assert np.exp(network.log_chances(pairs[:50])[place::2]).min() > 0.9
    assert np.exp(network.log_chances(singletons[:50])) == pytest.approx(0.25, abs=0.06)


def test_probabilities_sum_to_one_over_vocabulary(spark):
    texts = [
        generate_prose(seed, 2000, theme=theme) for seed in range(15) for theme in "ab"
    ]
    model = MaskedLanguageModel(corpora.make_docs_from_texts(spark, texts))
    single_word_scores = model.score(
        corpora.make_docs_from_texts(spark, set(" ".join(texts).split()))
    )
    assert (
        0.995
        < sum(math.exp(row.log_likelihood) for row in single_word_scores.collect())
        < 1
    )


def test_rare_word_counts_are_exact_regardless_of_partitioning(spark, monkeypatch):
    texts = [
        generate_prose(seed, 1500, theme=theme) for seed in range(15) for theme in "ab"
    ] + [generate_prose(99, 3000, theme="c")]
    expected = collect_sorted_rows(
        MaskedLanguageModel(
            corpora.make_docs_from_texts(spark, texts), TrainingConfig(shard_words=4000)
        ).score()
    )
    monkeypatch.setattr(words, "MAX_FREQUENT_WORDS", 10_000)
    actual = collect_sorted_rows(
        MaskedLanguageModel(
            corpora.make_docs_from_texts(spark, texts).repartition(5),
            TrainingConfig(shard_words=4000),
        ).score()
    )
    assert actual == [pytest.approx(row, rel=1e-5) for row in expected]


def test_outperforms_unigram_baseline_on_held_out_text(spark):
    texts = list(dict.fromkeys(corpora.read_sample_texts("sf0.01").values()))
    train_texts = texts[::2]
    counts = Counter(" ".join(texts[::2]).split())
    test_docs = [
        [word for word in text.split() if word in counts] for text in texts[1::2]
    ]
    test_words = [word for text in test_docs for word in text]
    shuffled_words = random.Random(10).sample(test_words, len(test_words))
    model = MaskedLanguageModel(corpora.make_docs_from_texts(spark, train_texts))
    scores = model.score(
        corpora.make_docs_from_texts(spark, map(" ".join, [*test_docs, shuffled_words]))
    )
    *test_scores, shuffled_score = (row[2] for row in collect_sorted_rows(scores))
    unigram_score = sum(math.log(counts[word]) for word in test_words) - len(
        test_words
    ) * math.log(counts.total())
    assert (
        sum(test_scores) > unigram_score + 0.2 * len(test_words)
        and shuffled_score < unigram_score
    )


def test_scores_edge_case_rows(spark):
    rows = [
        (None, "no id", None, None),
        (7, "a b"),
        (7, "a b"),
        (8, "go on " * 300_000),
        *enumerate(corpora.EDGE_CASE_TEXTS),
    ]
    actual = collect_sorted_rows(
        MaskedLanguageModel(corpora.make_docs_from_rows(spark, rows)).score()
    )
    assert actual[:3] == [(doc_id, 0, 0.0, None) for doc_id in range(3)]
    assert [row[:2] for row in actual[5:]] == [
        (5, 1),
        (7, 2),
        (7, 2),
        (8, 600_000),
        (None, 2),
    ]
    assert actual[6] == pytest.approx(actual[7]) and all(
        row[2] < 0 and row[3] > 1 for row in actual[3:]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        MaskedLanguageModel(corpora.make_docs_from_texts(spark, [])).score().isEmpty()
    )


def test_scores_every_word_in_sample_table(spark):
    actual = queries.pseudo_likelihoods(spark, data_dir("sf0.001")).select(
        "doc_id", "n_words"
    )
    assert_rows(
        actual,
        [
            (doc_id, len(text.split()))
            for doc_id, text in corpora.read_sample_texts("sf0.001").items()
        ],
    )
