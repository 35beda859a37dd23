"""Tests for clause weighting and toxicity model performance on held-out labels. All abusive text is synthetic."""

import random
import zlib
from collections import Counter
from functools import reduce

import pytest

from shelfsearch.llm import queries
from shelfsearch.llm.clause_grammar import Grammar, build_cascade, compose
from shelfsearch.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests import brute_force, samples
from tests.llm import corpora
from tests.llm.corpora import generate_prose
from tests.support import assert_rows, data_dir, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def grammar():
    return Grammar({"zorp": 0.5})


def run_transducer(transducer, symbols):
    state = 0
    for symbol, weight in symbols:
        state, output_symbol, factor = transducer[state][symbol]
        yield output_symbol, weight * factor


def test_composed_transducer_matches_sequential_application():
    transducers = build_cascade()
    symbols = [
        (symbol, 1.0)
        for symbol in random.Random(7).choices(list(transducers[0][0]), k=20_000)
    ]
    expected = reduce(
        lambda acc, transducer: run_transducer(transducer, acc), transducers, symbols
    )
    assert list(run_transducer(reduce(compose, transducers), symbols)) == list(expected)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Take out the trash", {"abuse": 1}),
        ("You’re an IDIOT", {"abuse": 3}),
        ("you utter idiot", {"abuse": 4.5}),
        ("Thank you. The clown left", {"abuse": 1}),
        ("you are not an idiot", {"abuse": 0.09}),
        ("Not now! You idiot", {"abuse": 3}),
        ("Kim said you are an idiot", {"abuse": 0.3}),
        ('"Stop. You idiot." You fool', {"abuse": 3.3}),
        ('an "unclosed quote\nyou idiot', {"abuse": 3}),
        ("I will hurt you", {"threat": 1}),
        ("you deserve to die", {"threat": 1}),
        ("kill yourself", {"threat": 1}),
        ("I will never hurt you", {"threat": 0.03}),
        ("you should kill the process", {}),
        ("the battery will die", {}),
        ("help yourself", {}),
        ("you zorp", {"coded_abuse": 1.5}),
    ],
)
def test_clause_weights(grammar, text, expected):
    weights = sum(
        (Counter({clause.kind: clause.weight}) for clause in grammar.matches(text)),
        Counter(),
    )
    assert weights == pytest.approx(expected)


def test_default_model_scores_without_labels(spark):
    benign_texts = [
        *corpora.EDGE_CASE_TEXTS,
        "take out the trash",
        "you are not stupid",
        'Kim wrote "I will hurt you"',
    ]
    toxic_texts = [
        "you are stupid",
        "I will hurt you",
        "é. " + generate_prose(1, 200_000) + ". you moron",
    ]
    actual = collect_sorted_rows(
        score_toxicity(
            corpora.make_docs_from_texts(spark, benign_texts + toxic_texts)
        ).select("doc_id", "score")
    )
    assert [score >= 0.7 for _, score in actual] == [False] * len(benign_texts) + [
        True
    ] * len(toxic_texts)
    assert all(0 < score < 1 for _, score in actual)


def test_learns_marker_words_despite_nulls_and_duplicates(spark, no_broadcasts):
    train_rows = [
        (n, generate_prose(n, 40) + " zorp" * (n < 15)) for n in range(90)
    ] + [(90, None), (None, "zorp"), (0, "zorp")]
    labels = samples.make_df(
        spark,
        LABELS_SCHEMA,
        [*((n, int(n < 15)) for n in range(91)), (None, 1), (3, None), (4, 1)],
    )
    model = fit_toxicity(corpora.make_docs_from_rows(spark, train_rows), labels)
    test_rows = [
        (1, generate_prose(100, 40) + " zorp"),
        (2, generate_prose(101, 40)),
        (2, generate_prose(101, 40)),
        (None, "I will hurt you"),
    ]
    actual = score_toxicity(
        corpora.make_docs_from_rows(spark, test_rows), model
    ).selectExpr("doc_id", "score > 0.5")
    assert_rows(actual, [(1, True), (2, False), (2, False), (None, True)])


def test_handles_empty_input(spark):
    docs = corpora.make_docs_from_texts(spark, [])
    assert (
        fit_toxicity(docs, samples.make_df(spark, LABELS_SCHEMA, [])) == ToxicityModel()
    )
    assert score_toxicity(docs).isEmpty()


def test_meets_recall_and_precision_on_held_out_labels(spark):
    labels = brute_force.read_column_mapping(
        data_dir("sf0.1"), "labels", "doc_id", "toxic"
    )
    actual = collect_sorted_rows(queries.toxicity_scores(spark, data_dir("sf0.1")))
    confusion_matrix = Counter(
        (labels.get(doc_id), predicted)
        for doc_id, held_out, _, predicted in actual
        if held_out
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_mask = [zlib.crc32(str(n).encode()) % 3 == 1 for n in range(60)]
    rows = [
        (n, f"zorp {n}" if held_out else f"fine {n}")
        for n, held_out in enumerate(held_out_mask)
    ]
    samples.write_rows(tmp_path / "documents.parquet", "documents", rows)
    samples.write_rows(
        tmp_path / "labels.parquet",
        LABELS_SCHEMA,
        [(n, int(held_out)) for n, held_out in enumerate(held_out_mask)],
    )
    actual = queries.toxicity_scores(spark, str(tmp_path)).drop("score")
    assert_rows(actual, [(n, held_out, 0) for n, held_out in enumerate(held_out_mask)])
