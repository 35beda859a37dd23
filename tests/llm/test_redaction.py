"""Tests that redaction replaces only the detected spans. All addresses, numbers and keys are synthetic."""

import random
import re

import pytest

from shelfsearch.llm.pii import find_pii, redact_pii
from shelfsearch.llm.secret_scan import redact_secrets
from tests.llm import corpora
from tests.support import assert_rows, get_executed_plan


def reference_redaction(text, spans):
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end, span.kind)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return text and "".join(parts) + text[cursor:]


def test_pii_redaction_matches_reference(spark):
    rng = random.Random(3)
    fragments = [
        "a@b.c",
        "1.2.3.4",
        "+1 ",
        " ",
        "\n",
        "@x.y",
        "4111 1111 1111 1111",
        "é\U0001f408" * 90,
        "\x00",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(300)]
    texts += [*corpora.EDGE_CASE_TEXTS, "é a@b.c 1.2.3.4" * 10_000]
    docs = corpora.make_docs_from_texts(spark, texts)
    detections = find_pii(docs).collect()
    redacted = redact_pii(docs).select("doc_id", "text")
    assert_rows(
        redacted,
        [
            (doc_id, reference_redaction(texts[doc_id], spans))
            for doc_id, spans in detections
        ],
    )
    assert not re.search("Python|Exchange", get_executed_plan(redacted))


@pytest.mark.parametrize(
    ("redact", "text", "expected"),
    [
        (redact_pii, "to 1.2.3.4@b.c or 10.0.0.1!", "to [EMAIL] or [IP]!"),
        (
            redact_secrets,
            f"é token={'0a' * 12} and {'1b' * 12}.",
            "é [ASSIGN] and [HEX].",
        ),
    ],
)
def test_merges_overlapping_spans_and_preserves_rows_and_columns(
    spark, redact, text, expected
):
    redacted = redact(
        corpora.make_docs_from_rows(
            spark, [(1, text), (1, text), (2, "clean"), (None, None, None, None)]
        )
    )
    assert corpora.collect_verified_ids(redacted) == [1, 1, 2, None]
    assert_rows(
        redacted.select("doc_id", "text"),
        [(1, expected), (1, expected), (2, "clean"), (None, None)],
    )
    assert redact(corpora.make_docs_from_texts(spark, [])).isEmpty()


def test_redactions_can_be_chained(spark):
    docs = corpora.make_docs_from_texts(
        spark, ["password=abcdef for a@b.c", "a@b.c", None]
    )
    redacted = redact_pii(redact_secrets(docs)).select("doc_id", "text")
    assert_rows(redacted, [(0, "[ASSIGN] for [EMAIL]"), (1, "[EMAIL]"), (2, None)])
