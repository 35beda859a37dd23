"""Tests that quality metrics match a reference implementation and Jensen-Shannon distances flag low-quality text."""

import base64
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfsearch.llm import queries
from shelfsearch.llm.quality import assess_quality, drop_low_quality, jensen_shannon
from tests import brute_force
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose
from tests.support import assert_rows, data_dir, get_executed_plan

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    words = re.findall("[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_counts_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "b ",
        "a\n",
        "A\r\n",
        "\n",
        " \n",
        "#é|",
        "\t",
        "\xa0",
        "\U0001f408 ",
    ]
    text_at_threshold = "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        text_at_threshold,
        text_at_threshold.replace(" 39", ""),
        "go on " * 100_000,
        generate_prose(1, 100_000),
    ]
    actual = assess_quality(corpora.make_docs_from_texts(spark, texts))
    assert_rows(
        actual.select(COUNT_COLUMNS),
        [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)],
    )
    assert "Python" not in get_executed_plan(actual)


@pytest.mark.parametrize(
    ("shares", "others", "distance"),
    [
        ([0.5, 0.5], [0.5, 0.5], 0),
        ([1.0, 0.0], [0.0, 1.0], 1),
        ([1.0, 0.0], [0.5, 0.5], math.sqrt(0.311278)),
    ],
)
def test_jensen_shannon_distance(spark, shares, others, distance):
    actual = (
        spark.range(1).select(jensen_shannon(F.lit(shares), F.lit(others))).first()[0]
    )
    assert actual == pytest.approx(distance, abs=1e-6)


def test_drops_low_quality_text_and_keeps_prose(spark, no_broadcasts):
    clean_rows = [
        (seed, generate_prose(seed, lang=lang), lang)
        for seed, lang in enumerate(["en", "de"] * 30)
    ]
    edge_case_rows = [
        (100, generate_prose(100), None),
        (101, generate_prose(101, lang="de"), "rare"),
        (102, "Call 555 0100 or 555 0199 by 9 on 3 May", "en"),
        (None, generate_prose(103), "en"),
        *[(104, generate_prose(104), "en")] * 2,
    ]
    low_quality_rows = [
        (200, generate_prose(200, 400, "de"), "en"),
        (201, generate_prose(201).upper(), "en"),
        (202, generate_prose(202).replace(" ", "## "), None),
        (203, None, None),
        (104, "too short", "en"),
        *(
            (doc_id, generate_prose(204).replace(" ", " | "), "en")
            for doc_id in range(300, 340)
        ),
    ]
    filtered = drop_low_quality(
        corpora.make_docs_from_rows(
            spark, clean_rows + edge_case_rows + low_quality_rows
        )
    )
    assert corpora.collect_verified_ids(filtered) == [
        *range(60),
        100,
        101,
        102,
        104,
        104,
        None,
    ]


def test_checks_character_distribution_at_low_word_counts(spark):
    rng = random.Random(2)
    clean_texts = [generate_prose(seed) for seed in range(30)] + [
        generate_prose(seed, 20) for seed in range(30, 40)
    ]
    # Synthetic examples: symbol runs, base64 data and corrupted prose.
    low_quality_texts = [
        " ".join("".join(rng.choices("#*$%&|<>", k=200)) for _ in range(12)),
        " ".join(base64.b64encode(rng.randbytes(300)).decode() for _ in range(10)),
        " ".join(f"{word}%%%" for word in generate_prose(40).split()[:27]),
    ]
    assert corpora.collect_verified_ids(
        drop_low_quality(
            corpora.make_docs_from_texts(spark, clean_texts + low_quality_texts)
        )
    ) == list(range(40))


def test_handles_empty_input(spark):
    assert (
        corpora.collect_verified_ids(
            drop_low_quality(corpora.make_docs_from_texts(spark, []))
        )
        == []
    )


def test_filter_results_agree_with_unseen_labels(spark):
    actual = queries.quality_results(spark, data_dir("sf0.01")).collect()
    labels = brute_force.read_column_mapping(
        data_dir("sf0.01"), "labels", "doc_id", "quality"
    )
    texts = corpora.read_sample_texts("sf0.01")
    assert sorted(row[:7] for row in actual) == [
        (doc_id, *reference_counts(texts[doc_id])) for doc_id in sorted(texts)
    ]
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in actual if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
