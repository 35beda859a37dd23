"""Test tokenization, term normalization and postings."""

import sys

import pytest

from shelfsearch.functions import text
from shelfsearch.operators import indexing
from shelfsearch.session import override_settings
from tests import brute_force, samples
from tests.support import assert_rows, get_executed_plan, collect_sorted_rows

EXPECTED_TERMS = {
    "Hello, WORLD!": ["hello", "world"],
    "don't well-known": ["dont", "wellknown"],
    "snake_case 3.14": ["snake_case", "314"],
    "café Straße": ["caf", "strae"],
    "日本語 ---": [],
    "a\xa0b": ["ab"],
    "a\x0bb": ["a", "b"],
    "a\tb\fc\r\nd": ["a", "b", "c", "d"],
    "İ\u212a": ["ik"],
    "  x  ": ["x"],
    "": [],
    None: [],
}


def test_extracts_normalized_terms(spark):
    texts = samples.make_df(spark, "text string", [(case,) for case in EXPECTED_TERMS])
    assert_rows(texts.select("text", text.terms("text")), EXPECTED_TERMS.items())
    assert_rows(
        texts.filter(text.has_terms("text")),
        [(case,) for case, terms in EXPECTED_TERMS.items() if terms],
    )


def test_tokenization_matches_python_reference_for_all_unicode_characters(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    texts = {
        str(start): "x".join(characters[start : start + 4096])
        for start in range(0, len(characters), 4096)
    }
    actual = samples.docs(spark, texts).select("doc", text.terms("text"))
    assert_rows(
        actual, [(doc, brute_force.tokenize(content)) for doc, content in texts.items()]
    )


def test_both_postings_implementations_match_python_reference(spark):
    texts = samples.PET_BOOKS | samples.EDGE_CASE_BOOKS
    docs = samples.docs(spark, texts)
    assert_rows(indexing.compute_term_frequency(docs), brute_force.postings(texts))
    assert_rows(indexing.build_scan_index(docs).postings, brute_force.postings(texts))
    assert_rows(
        indexing.build_positional_postings(docs),
        collect_sorted_rows(indexing.scan_positional_postings(docs)),
    )


@pytest.mark.parametrize("generated_code", ["true", "false"])
def test_long_document_is_fully_indexed_in_linear_time(spark, generated_code):
    words = [f"w{n}" for n in range(100_000)]
    docs = samples.docs(spark, {"long": " ".join(words * 2)})
    with override_settings(spark, {"spark.sql.codegen.wholeStage": generated_code}):
        assert_rows(
            indexing.compute_term_frequency(docs), [(word, "long", 2) for word in words]
        )
        expected = [
            (word, "long", [position, position + len(words)])
            for position, word in enumerate(words, 1)
        ]
        assert_rows(indexing.build_positional_postings(docs), expected)


def test_term_frequency_avoids_shuffle_and_tokenizes_once(spark, awkward_dir):
    postings = indexing.compute_term_frequency(
        spark.read.parquet(f"{awkward_dir}/books.parquet")
    )
    plan = get_executed_plan(postings.filter("term = 'cat' AND tf > 1"))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_replace") == 1
    assert "ReadSchema: struct<doc:string,text:string>" in plan
