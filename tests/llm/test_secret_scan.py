"""Tests for secret span detection. All credentials are synthetic."""

import random
import re
import string
from base64 import encodebytes
from hashlib import sha256

import pytest

from shelfsearch.llm import queries
from shelfsearch.llm.secret_scan import (
    NoveltyScorer,
    common_identifiers,
    find_secrets,
    build_identifier_dictionary,
    scan,
)
from tests.llm import corpora
from tests.support import assert_rows, data_dir

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


@pytest.fixture(scope="module")
def meter():
    return NoveltyScorer(build_identifier_dictionary([]))


def reference_report(doc_id, text):
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    counts = (sum(span[1] == rule_index for span in spans) for rule_index in range(3))
    return (
        doc_id,
        *counts,
        sha256(",".join(span[2] for span in sorted(spans)).encode()).hexdigest(),
    )


def find_novel_secrets(text, scorer):
    return [
        text[start:end]
        for kind, start, end, _ in scan(text, scorer, 0.7)
        if kind == "novel"
    ]


def test_base_spans_match_reference(spark):
    rng = random.Random(3)
    fragments = [
        "PassWord",
        "api_key",
        "toKen",
        "secret",
        "=",
        " : ",
        '"',
        "AKIA",
        "A1B2C3D4",
        "0123456789ab",
        "x",
    ]
    fragments += ["é\U0001f408", "\n", " "]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)
    ] + corpora.EDGE_CASE_TEXTS
    report = queries.span_report(
        find_secrets(corpora.make_docs_from_texts(spark, texts)), list(REFERENCE_RULES)
    )
    assert_rows(
        report.drop("spans"), [reference_report(*row) for row in enumerate(texts)]
    )


def test_sample_data_matches_reference(spark):
    report = queries.secret_spans(spark, data_dir("sf0.01")).drop("spans")
    assert_rows(
        report,
        [reference_report(*row) for row in corpora.read_sample_texts("sf0.01").items()],
    )


@pytest.mark.parametrize(
    "setting",
    [
        "Authorization: Bearer {}",
        "signingKey('{}')",
        "postgres://admin:{}@host/db",
        "AWS_SECRET_KEY {} ok",
    ],
)
def test_detects_random_strings_after_sensitive_keywords(meter, setting):
    rng = random.Random(4)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randrange(20, 60))
        )
        for _ in range(50)
    ]
    assert [find_novel_secrets(setting.format(key), meter) for key in keys] == [
        [key] for key in keys
    ]


@pytest.mark.parametrize(
    "text",
    [
        "auth = get_user_access_token(request)",
        "set the key to YOUR_API_KEY_HERE",
        "credentials from config.database.password",
        "Bearer xxxxxxxxxxxxxxxxxxxxxxxx",
        "the key responsibilities of the session 2024-03-01T10",
        "the monkey typed q8ZtW3nLx0Pv7KcRj2Hd",
        "key\nq8ZtW3nLx0Pv7KcRj2Hd",
    ],
)
def test_ignores_identifiers_placeholders_and_benign_contexts(meter, text):
    assert find_novel_secrets(text, meter) == []


def test_ignores_declared_identifier_but_detects_repeated_key(meter):
    candidate = "zq9XvKpw_Jh7tRmc"
    assert find_novel_secrets(f"auth({candidate})", meter) == [candidate]
    assert (
        find_novel_secrets(f"def load({candidate}):\n    auth({candidate})", meter)
        == []
    )
    assert find_novel_secrets(f"auth('{candidate}')\nauth('{candidate}')", meter) == [
        candidate,
        candidate,
    ]


def test_ignores_corpus_identifiers_in_compression_dictionary(spark, meter):
    identifiers = common_identifiers(
        corpora.make_docs_from_texts(
            spark, ["qwixZyvoJukpaz k3y_9x7q2w", None] * 2 + ["only_once"]
        ),
        10,
    )
    assert identifiers == ["qwixZyvoJukpaz"]
    assert find_novel_secrets("auth = qwixZyvoJukpaz", meter)
    assert not find_novel_secrets(
        "auth = qwixZyvoJukpaz", NoveltyScorer(build_identifier_dictionary(identifiers))
    )


def test_detects_secret_at_end_of_long_text(meter):
    assert find_novel_secrets("key " * 200_000 + "q8ZtW3nLx0Pv7KcRj2Hd", meter) == [
        "q8ZtW3nLx0Pv7KcRj2Hd"
    ]


@pytest.mark.parametrize("doc_ids", [[], [1, 1, None]], ids=["empty", "repeated"])
def test_returns_one_row_per_input_row(spark, doc_ids):
    docs = corpora.make_docs_from_rows(
        spark, [(doc_id, "token=abcdef", None, None) for doc_id in doc_ids]
    )
    assert_rows(
        find_secrets(docs).selectExpr("doc_id", "size(spans)"),
        [(doc_id, 1) for doc_id in doc_ids],
    )


def test_handles_invalid_utf8(spark):
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "string(X'FF') || ' token=abcdef' AS text"
    )
    assert_rows(
        find_secrets(docs).selectExpr("inline(spans)"), [("assign", 2, 14, None)]
    )


@pytest.mark.parametrize(
    "line_end",
    ["\n", "\r\n", "\\n", "\n" + " " * 12],
    ids=["LF", "CRLF", "escaped", "indented"],
)
@pytest.mark.parametrize("n_bytes", [48, 1200])
def test_detects_private_key_body_as_single_span(meter, line_end, n_bytes):
    def make_pem_block(label, *lines):
        return line_end.join(
            [f"key: -----BEGIN {label}-----", *lines, f"-----END {label}-----"]
        )

    body = line_end.join(
        encodebytes(random.Random(5).randbytes(n_bytes)).decode().split()
    )
    assert body in find_novel_secrets(make_pem_block("PRIVATE KEY", body), meter)
    assert body in find_novel_secrets(
        make_pem_block("RSA PRIVATE KEY", "Proc-Type: 4,ENCRYPTED", "", body), meter
    )
    assert body not in find_novel_secrets(make_pem_block("CERTIFICATE", body), meter)
    assert (
        find_novel_secrets(make_pem_block("PRIVATE KEY", *["X" * 64] * 5), meter) == []
    )


@pytest.mark.parametrize(
    "setting",
    ["password:\n  {}", "secret: >-\r\n    {}\r\n", 'API_KEY = (\n    "{}"\n)'],
)
def test_detects_secret_on_continuation_line(meter, setting):
    assert find_novel_secrets(setting.format("q8ZtW3nLx0Pv7KcRj2Hd"), meter) == [
        "q8ZtW3nLx0Pv7KcRj2Hd"
    ]
    assert (
        find_novel_secrets(setting.format("default_user_password"), meter)
        == find_novel_secrets(setting.format(""), meter)
        == []
    )
