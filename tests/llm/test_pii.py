"""Tests for PII span detection. All addresses and numbers are synthetic or published test values."""

import random
import re
from hashlib import sha256

import pytest

from shelfsearch.llm import queries
from shelfsearch.llm.pii import find_pii
from tests.llm import corpora
from tests.support import assert_rows, data_dir, get_executed_plan


def extract_digits(match):
    return [int(char) for char in match if char in "0123456789"]


def passes_luhn_check(match):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19
        and passes_luhn_check(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_report(doc_id, text):
    spans = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]
    return (
        doc_id,
        *map(len, spans),
        sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def detect_pii_spans(spark, texts):
    detections = (
        find_pii(corpora.make_docs_from_texts(spark, texts)).orderBy("doc_id").collect()
    )
    return [
        [(kind, texts[doc_id][start:end], score) for kind, start, end, score in spans]
        for doc_id, spans in detections
    ]


def test_base_spans_match_reference(spark):
    rng = random.Random(2)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+1",
        "(",
        "0",
        "255",
        "256",
        "1.2.",
        "é\U0001f408",
        "\n",
        "9" * 11,
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+44 20 7946 0958",
        "10.0.0.00000000000255",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)
    ] + [None, "a@b.c_d@e.f"]
    report = queries.span_report(
        find_pii(corpora.make_docs_from_texts(spark, texts)), list(REFERENCE_RULES)
    )
    assert_rows(
        report.drop("spans"), [reference_report(*row) for row in enumerate(texts)]
    )
    assert not re.search("Python|Exchange", get_executed_plan(report))


def test_sample_data_matches_reference(spark):
    report = queries.pii_spans(spark, data_dir("sf0.01")).drop("spans")
    assert_rows(
        report,
        [reference_report(*row) for row in corpora.read_sample_texts("sf0.01").items()],
    )


def test_applies_validators_and_context_scoring(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.85)
        ],
        "IBAN: DE89370400440532013000.": [("iban", "DE89370400440532013000", 1.0)],
        "IBAN: DE89370400440532013001.": [],
        "BE68 5390 0754 7034 BIC": [("iban", "BE68 5390 0754 7034", 1.0)],
        "ES91 2100 0418 4502 0005 1332 1500 EUR": [
            ("iban", "ES91 2100 0418 4502 0005 1332", 0.85)
        ],
        "my amex 3782 822463 10005": [("short_card", "3782 822463 10005", 0.65)],
        "counted 378282246310005": [],
        "my amex 3782 822463 10006": [],
        "routing 011000015": [("routing_number", "011000015", 0.55)],
        "routing 011000016": [],
        "078-05-1120 is the SSN": [("ssn", "078-05-1120", 0.85)],
        "order 078-05-1120": [],
        "SSN 666-05-1120": [],
        "call (212) 555-0100": [("local_phone", "(212) 555-0100", 0.7)],
        "call +1 (212) 555-0100": [("phone", "+1 (212) 555-0100", 0.95)],
        "212-555-0100": [],
        "server 10.1.2.3": [("ip", "10.1.2.3", 0.95)],
        "version 10.1.2.3": [("ip", "10.1.2.3", 0.25)],
    }
    assert dict(zip(expected, detect_pii_spans(spark, list(expected)))) == expected


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "1" * 500_000,
        "1 " * 300_000,
        "a" * 500_000 + "@",
        "a@b" + ".c" * 200_000,
        "é a@b.c 1.2.3.4" * 20_000,
    ]
    actual = detect_pii_spans(spark, texts)
    assert list(map(len, actual)) == [0, 0, 0, 1, 40_000]
    assert {match for _, match, _ in actual[-1]} == {"a@b.c", "1.2.3.4"}


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "a@b.c")] * 2 + [(None, "a@b.c", None, None)]],
    ids=["empty", "repeated"],
)
def test_returns_one_row_per_input_row(spark, rows):
    actual = find_pii(corpora.make_docs_from_rows(spark, rows)).selectExpr(
        "doc_id", "size(spans)"
    )
    assert_rows(actual, [(row[0], 1) for row in rows])
