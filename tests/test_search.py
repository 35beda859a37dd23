"""Test search on a small corpus with hand-computed results and on random corpora."""

import json
import random

import pytest

from shelfsearch.operators import matching, positional, snippets, spelling, suggest
from shelfsearch.operators.indexing import (
    compute_term_frequency,
    count_term_occurrences,
    build_scan_index,
)
from shelfsearch.operators.scoring import (
    extract_query_terms,
    score_documents,
    get_top_results,
)
from shelfsearch.operators.search import batch_search, search
from shelfsearch.sources.keyed import lookup
from shelfsearch.store import serving
from shelfsearch.store.index_store import IndexStore
from tests import brute_force, samples
from tests.support import assert_rows, get_executed_plan, collect_sorted_rows

QUOTED_CAT = '  "Cat," she said -- cat\'s cat.'
CAT_DOG_HITS = [
    (1, "a.txt", 3, "The cat sat."),
    (2, "c.txt", 2, "dog cat"),
    (3, "b.txt", 2, QUOTED_CAT),
    (4, "d.txt", 1, ""),
]
DOG_HITS = [(1, "a.txt", 2, "A dog, a DOG!"), (2, "c.txt", 1, "dog cat")]
EXPECTED_PAGES = {
    "cat dog": CAT_DOG_HITS,
    "DOG,  cat": CAT_DOG_HITS,
    "dog dog cat": [
        (1, "a.txt", 5, "The cat sat."),
        (2, "c.txt", 3, "dog cat"),
        *CAT_DOG_HITS[2:],
    ],
    "hot-dog": [(1, "c.txt", 1, "catalog hot-dog")],
    "zebra": [],
    "": [],
}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    pets_store = IndexStore(spark, str(tmp_path_factory.mktemp("pets")))
    pets_store.build(samples.docs(spark, samples.PET_BOOKS))
    return pets_store


@pytest.mark.parametrize("query", EXPECTED_PAGES)
def test_single_query_returns_expected_page(store, query):
    assert_rows(
        search(store.open(), query).page.drop("score_text"), EXPECTED_PAGES[query]
    )


def test_batch_search_matches_single_query_results(spark, store):
    expected = [
        (query_id, *hit)
        for query_id, page in enumerate(EXPECTED_PAGES.values(), 1)
        for hit in page
    ]
    assert_rows(
        batch_search(store.open(), samples.queries(spark, *EXPECTED_PAGES)), expected
    )


def test_verbatim_terms_are_not_normalized_or_interpreted_as_sql(store):
    page = search(store.open(), "CAT, dog ') OR ('1'='1 \\ ${x}", normalize=False).page
    assert_rows(page.drop("score_text"), DOG_HITS)


def test_publish_search_overwrites_previous_output(spark, store, tmp_path):
    result_file = tmp_path / "results.json"
    scores_path = str(tmp_path / "scores")
    serving.publish_search(
        store,
        "dog " * 5 + "cat",
        str(result_file),
        normalize=False,
        scores_path=scores_path,
    )
    assert json.loads(result_file.read_text())["results"] == [
        {"title": "a.txt", "occurances": "11", "context": "The cat sat."},
        {"title": "c.txt", "occurances": "06", "context": "dog cat"},
        {"title": "b.txt", "occurances": "02", "context": QUOTED_CAT},
        {"title": "d.txt", "occurances": "01", "context": ""},
    ]
    assert_rows(
        spark.read.text(scores_path),
        [("a.txt\t11",), ("b.txt\t2",), ("c.txt\t6",), ("d.txt\t1",)],
    )

    serving.publish_search(store, "zebra", str(result_file), scores_path=scores_path)
    assert json.loads(result_file.read_text()) == {"results": []}
    assert spark.read.text(scores_path).isEmpty()


def test_precomputed_term_page_matches_search_results(spark, store, tmp_path):
    serving.write_term_pages(store.open().postings, str(tmp_path))
    page = lookup(serving.read_term_pages(spark, str(tmp_path)), "term", ["dog", "dog"])
    assert_rows(page, [("dog", *hit[:3]) for hit in DOG_HITS])


def test_top_k_limit_is_applied_before_shuffle(spark, store):
    scores = score_documents(
        store.open().postings, extract_query_terms(samples.queries(spark, "cat"))
    )
    plan = get_executed_plan(get_top_results(scores))
    assert "100, Partial" in plan and "Python" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_phrase_and_proximity_search_on_stored_positional_index(spark, tmp_path):
    texts = {"x": "a a\n-- a b c", "y": "c z z b a c", "z": "a"}
    positional.write_positional_index(
        samples.docs(spark, {"old": "a a"}), str(tmp_path)
    )
    positional.write_positional_index(samples.docs(spark, texts), str(tmp_path))
    index = positional.read_positional_index(spark, str(tmp_path))
    queries = samples.queries(spark, "a a", "a b c")
    assert_rows(
        positional.score_phrase_queries(index, queries),
        [(1, "x", 2, 1), (2, "x", 1, 3)],
    )
    spans = [
        (1, "x", 1, 1),
        (1, "y", 1, 5),
        (1, "z", 1, 1),
        (2, "x", 3, 3),
        (2, "y", 3, 4),
    ]
    assert_rows(positional.find_proximity_spans(index, queries), spans)


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    docs = samples.docs(spark, {"miss": "a" * 300, "hit": "a" * 300 + "b"})
    queries = samples.queries(spark, "aa" + "*a" * 30 + "*b*")
    assert_rows(
        matching.score_wildcard_queries(
            build_scan_index(docs).postings, count_term_occurrences(docs), queries
        ),
        [(1, "hit", 1)],
    )


def test_snippets_highlight_whole_tokens_regardless_of_punctuation(spark):
    docs = samples.docs(spark, {"x": "cat\n (Cat)$1 cats\tc.t c.a.t \\dog\\ a-cat"})
    ranked = samples.make_df(
        spark, "query_id long, rank long, doc string", [(1, 1, "x")]
    )
    actual = snippets.select_best_snippets(
        ranked, extract_query_terms(samples.queries(spark, "cat cat1 dog dog")), docs
    )
    assert_rows(
        actual, [(1, 1, "x", 2, 3, " [(Cat)$1] cats\tc.t [c.a.t] [\\dog\\] a-cat")]
    )


def test_long_prefixes_are_compared_in_full(spark):
    prefix = "x" * 70
    candidates = samples.make_df(
        spark,
        "term string, cf long",
        [(prefix, 1), (prefix + "y", 2), (prefix[:-1] + "y", 9)],
    )
    actual = suggest.get_top_completions(
        samples.make_df(spark, "stem string", [(prefix,), ("",), (None,)]),
        candidates,
        "term",
        "cf",
    )
    assert_rows(actual, [(prefix, 1, prefix + "y", 2), (prefix, 2, prefix, 1)])


def test_spelling_corrections_match_brute_force_across_word_lengths(spark):
    rng = random.Random(1)
    counts = {
        "".join(rng.choices("abc", k=length)): rng.randrange(3)
        for length in range(1, 30)
        for _ in range(4)
    }

    def misspell(word: str) -> str:
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(word) + 1)
            word = (
                word[:position]
                + rng.choice(["", "a", "d"])
                + word[position + rng.randrange(2) :]
            )
        return word or "d"

    words = samples.make_df(
        spark, "term string", zip({misspell(word) for word in list(counts) * 10})
    )
    vocabulary = samples.make_df(spark, "term string, cf long", counts.items())
    expected = []
    for (word,) in collect_sorted_rows(words):
        distance, _, term = min(
            (brute_force.edit_distance(word, term, 2), -cf, term)
            for term, cf in counts.items()
        )
        if distance <= 2:
            expected.append((word, term, distance))
    assert_rows(spelling.find_nearest_terms(words, vocabulary), expected)


@pytest.fixture(scope="module")
def random_search(spark):
    rng = random.Random(2)
    words = [f"w{n}" for n in range(40)]
    weights = [1 / (n + 1) ** 1.5 for n in range(40)]
    texts = {
        f"d{n}": " ".join(rng.choices(words, weights, k=rng.randrange(30)))
        for n in range(150)
    }
    query_texts = [
        " ".join(rng.choices([*words, "unknown"], k=rng.randint(1, 8)))
        for _ in range(120)
    ]
    index = brute_force.build_inverted_index(texts)
    expected = {
        query_id: brute_force.rank_hits(index, query)
        for query_id, query in enumerate(query_texts, 1)
    }
    return (
        compute_term_frequency(samples.docs(spark, texts)),
        extract_query_terms(samples.queries(spark, *query_texts)),
        expected,
    )
