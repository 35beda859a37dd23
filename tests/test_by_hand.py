"""Test jobs against hand-computed results on small synthetic tables, covering ties and boundary cases."""

from datetime import date, timedelta
from math import log, log2

import pytest

from shelfsearch.queries import advanced_search, exchange, keyword_search, maintenance
from shelfsearch.queries.suggestions import suggestion_success
from shelfsearch.queries.visitors import query_success, trending_terms, zero_hit_queries
from shelfsearch.sources.tables import SCHEMAS
from tests import samples
from tests.samples import timestamp_at, naive_timestamp_at
from tests.support import assert_rows

SECONDS_PER_DAY = 86_400
BOOKS = [
    ("a", "cat cat dog", None, None, "pets"),
    ("b", "Cat, dog dog", None, None, "pets"),
    ("c", "cat emu", None, None, "Pets"),
    ("d", "dog emu fox yak", None, None, None),
    ("e", "?!", None, None, ""),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on the given tables. Books default to ``BOOKS`` and other tables to empty."""

    def run_job(job, *queries, **tables):
        tables = {
            "books": BOOKS,
            "saved_queries": list(enumerate(queries, 1)),
            **tables,
        }
        for name in SCHEMAS:
            samples.write_rows(tmp_path / f"{name}.parquet", name, tables.get(name, []))
        return job(spark, str(tmp_path))

    return run_job


def make_request(request_id, text, seconds=0, mode="normalized", visitor_id=1):
    return request_id, timestamp_at(seconds), visitor_id, mode, text


def make_upload_at(upload_id, path, text, seconds=0, error_code=0):
    return upload_id, timestamp_at(seconds), None, path, None, error_code, text


def test_all_terms_search_requires_every_term(run):
    result_df = run(
        advanced_search.search_all_terms, "DOG cat", "cat cat dog", "cat unknown", "?"
    )
    assert_rows(
        result_df, [(1, 1, "b", 3), (1, 2, "a", 3), (2, 1, "a", 5), (2, 2, "b", 4)]
    )


def test_boolean_search_applies_required_and_excluded_terms(run):
    queries = "+emu cat", "cat -Dog!", "-cat", "+cat -cat", "+unknown cat", "fox (-yak"
    result_df = run(advanced_search.search_boolean, *queries)
    assert_rows(
        result_df, [(1, 1, "c", 2), (1, 2, "d", 1), (2, 1, "c", 1), (6, 1, "d", 2)]
    )


def test_bm25_prefers_shorter_documents_and_ignores_documents_without_terms(run):
    result_df = run(advanced_search.search_bm25, "emu emu")
    assert_rows(
        result_df,
        [(1, 1, "c", 2 * log(2) * 2.2 / 1.9), (1, 2, "d", 2 * log(2) * 2.2 / 2.5)],
    )


def test_facets_group_hits_by_shelf(run):
    result_df = run(advanced_search.search_facets, "cat dog", "unknown")
    assert_rows(
        result_df, [(1, "pets", 2, "b", 3), (1, "Pets", 1, "c", 1), (1, "", 1, "d", 1)]
    )


def test_rank_quality_cuts_off_at_rank_10(run):
    books = [(f"r{rank}", "cat " * (20 - rank)) for rank in range(1, 13)]
    judgments = [
        (1, "r10", 1),
        (1, "r10", 2),
        (1, "r11", 3),
        (1, "r1", 1),
        (1, "gone", 3),
        (1, "r2", 4),
        (1, "r3", None),
    ]
    result_df = run(
        advanced_search.rank_quality,
        "cat",
        "cat",
        "cat",
        books=books,
        judgments=[*judgments, (2, "r1", 0)],
    )
    assert_rows(
        result_df,
        [
            (1, 0.1, 0.1, (1 + 3 / log2(11)) / (7 + 3 / log2(3) + 1 / 2)),
            (2, 0.0, 0.0, 0.0),
        ],
    )


def test_query_expansion_excludes_query_terms_and_breaks_ties_by_term(run):
    result_df = run(advanced_search.expand_queries, "emu", "unknown")
    rare_idf, common_idf = log(4), log(4 / 3)
    assert_rows(
        result_df,
        [
            (1, 1, "fox", rare_idf),
            (1, 2, "yak", rare_idf),
            (1, 3, "cat", common_idf),
            (1, 4, "dog", common_idf),
        ],
    )


def test_match_mode_comparison_uses_top_100_hits(run):
    books = [*((f"c{n:03}", "cat") for n in range(101)), ("d", "dog dog")]
    requests = [
        make_request(n, text)
        for n, text in enumerate(["cat Dog", "cat Dog", "Dog", "", None])
    ]
    result_df = run(
        keyword_search.compare_match_modes, books=books, search_requests=requests
    )
    assert_rows(result_df, [("cat Dog", 102, 101, 99), ("Dog", 1, 0, 0), ("", 0, 0, 0)])


def test_added_document_displaces_last_hit_on_page(run):
    books = [(f"b{n:03}", "cat") for n in range(100)]
    uploads = [
        make_upload_at(1, "in/b001x", "cat"),
        make_upload_at(2, "b001x", "cat cat"),
        make_upload_at(3, "b050", "cat cat"),
        make_upload_at(4, "a", "cat"),
    ]
    result_df = run(
        maintenance.result_changes_after_add, "cat", books=books, uploads=uploads
    )
    assert_rows(
        result_df,
        [(1, "b001x", 1, None, 99), (1, "b001", 1, 99, 100), (1, "b000", 1, 100, None)],
    )


def test_audit_covers_only_documents_in_both_sources(run):
    index_lines = ["cat a 1 a 2 only 5 ", "dog a 3", "emu a 1", "fox a 1 torn"]
    count_lines = [
        "a cat\t2",
        "(hdfs://x/a dog ,4)",
        "a fox\t1",
        "other cat\t1",
        "a emu\t-1",
    ]
    result_df = run(
        exchange.audit_index,
        index_lines=[("i", x) for x in index_lines],
        count_lines=[("c", x) for x in count_lines],
    )
    expected = [
        ("dog", "a", 3, 4, "differs"),
        ("emu", "a", 1, None, "extra"),
        ("fox", "a", None, 1, "missing"),
    ]
    assert_rows(result_df, expected)


def test_recovers_complete_entries_verbatim(run):
    def make_entry(title, score, context):
        return f'{{ "title":"{title}", "occurances":"{score}", "context":"{context}" }}'

    entries = [
        make_entry("a", "07", r'say "hi"\n'),
        make_entry("b", "x", ""),
        make_entry("c", "1", ""),
        make_entry("d", "1", "cut")[:-2],
    ]
    bodies = [
        f'{{"results":[{make_entry("a", "1", "")}]}}',
        '{"results":[' + ", ".join(entries),
        None,
    ]
    result_df = run(exchange.recover_result_files, result_files=list(enumerate(bodies)))
    assert_rows(result_df, [(1, 1, "a", 7, r'say "hi"\n'), (1, 2, "c", 1, "")])


def test_trending_terms_use_seven_day_lookback(run):
    requests = [
        make_request(1, "cat cat"),
        make_request(1, "cat cat"),
        make_request(2, "dog Cat", 7 * SECONDS_PER_DAY),
        make_request(3, "cat", 8 * SECONDS_PER_DAY),
    ]
    day_1, day_8, day_9 = (date(2025, 3, 1) + timedelta(days) for days in (0, 7, 8))
    expected = [
        (day_1, 1, "cat", 1, 0, 2.0),
        (day_8, 1, "dog", 1, 0, 2.0),
        (day_8, 2, "cat", 1, 1, 1.75),
    ]
    assert_rows(
        run(trending_terms, search_requests=requests),
        [*expected, (day_9, 1, "cat", 1, 1, 1.75)],
    )


def test_zero_hit_queries_are_classified_by_cause(run):
    requests = [
        make_request(1, None),
        make_request(2, "", 5),
        make_request(2, "", 5),
        make_request(3, "Cat"),
        make_request(4, "gnu"),
    ]
    result_df = run(
        zero_hit_queries,
        search_requests=[*requests, make_request(5, "Cat", mode="verbatim")],
    )
    expected = [
        ("normalized", "", "no_terms", 2, naive_timestamp_at(5)),
        ("normalized", "gnu", "unknown_terms", 1, naive_timestamp_at(0)),
    ]
    assert_rows(
        result_df,
        [*expected, ("verbatim", "Cat", "verbatim", 1, naive_timestamp_at(0))],
    )


def test_query_success_uses_best_opened_rank_per_request(run):
    requests = [
        make_request(1, "Cat!"),
        make_request(2, "cat"),
        make_request(3, "cat"),
        make_request(4, "dog"),
        make_request(5, "?"),
    ]
    opened_hits = [
        (1, 1, "a", 4),
        (1, 1, "a", 4),
        (2, 1, "b", 2),
        (3, 2, "a", 0),
        (4, 2, "b", None),
        (5, 9, "a", 1),
    ]
    opens = [(open_id, timestamp_at(0), 2, *rest) for open_id, *rest in opened_hits]
    result_df = run(query_success, search_requests=requests, result_opens=opens)
    assert_rows(result_df, [("cat", 3, 2, 0.5 / 3, "b"), ("dog", 1, 0, 0.0, None)])


def test_suggestion_success_requires_top_4_match_within_60_seconds(run):
    events = [
        (39.999, 1, "cae"),
        (40, 1, "x CAE"),
        (50, 1, "ca"),
        (50, 1, "ca "),
        (50, None, "ca"),
        (101, 1, "c"),
    ]
    keystrokes = [
        (n, timestamp_at(seconds), *rest) for n, (seconds, *rest) in enumerate(events)
    ] * 2
    books = [("a", "caa cab cac cad cae")]
    requests = [make_request(2, "caa", 100), make_request(1, "Cae", 100, "verbatim")]
    result_df = run(
        suggestion_success, books=books, keystrokes=keystrokes, search_requests=requests
    )
    assert_rows(result_df, [(1, 1, 0, 0), (2, 1, 1, 0), (3, 2, 1, 1)])


def test_replay_includes_changes_at_request_timestamp(run):
    uploads = [
        make_upload_at(1, "new", "cat " * 9, 10),
        *(make_upload_at(n, f"late{n}", "cat " * 20, 99) for n in range(2, 150)),
    ]
    removals = [
        ("new", timestamp_at(9)),
        ("new", timestamp_at(20)),
        ("new", timestamp_at(30)),
        ("a", timestamp_at(20)),
        ("B", timestamp_at(0)),
    ]
    requests = [
        *(make_request(seconds, "cat emu", seconds) for seconds in (9, 10, 19, 20, 99)),
        make_request(1, "Cat", mode="verbatim"),
    ]
    result_df = run(
        maintenance.replay_site_history,
        uploads=uploads,
        removals=removals,
        search_requests=requests,
    )
    expected = [
        (9, 4, "c", 2),
        (10, 5, "new", 9),
        (19, 5, "new", 9),
        (20, 3, "c", 2),
        (99, 151, "late99", 20),
    ]
    assert_rows(result_df, [*expected, (1, 0, None, None)])
