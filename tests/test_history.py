"""Check that history replay shuffles only the necessary rows. All books and requests are synthetic."""

from shelfsearch.operators import history
from shelfsearch.operators.indexing import build_scan_index
from tests import samples
from tests.samples import timestamp_at
from tests.support import assert_rows

TEXTS = {
    "old": "cat dog",
    "new": "cat cat",
    "gone": "emu",
    "lost": "yak",
    "unreadable": None,
}
VALIDITY_INTERVALS = [
    ("new", timestamp_at(10), None),
    ("lost", None, timestamp_at(10)),
    ("gone", None, timestamp_at(10)),
    ("gone", None, timestamp_at(10)),
]
QUERY_LOG = [
    (1, 20, "cat"),
    (1, 20, "cat"),
    (2, 5, "cat"),
    (3, 5, "emu"),
    (4, 20, "yak"),
    (5, 5, None),
]
EXPECTED_ANSWERS = [
    (1, 2, "new", 2),
    (2, 1, "old", 1),
    (3, 1, "gone", 1),
    (4, 0, None, None),
    (5, 0, None, None),
]
EDGE_CASE_QUERY_LOG = [(6, 5, "dog"), (6, 5, ""), (None, 5, "dog")]
EXPECTED_EDGE_CASE_ANSWERS = [(6, 1, "old", 1), (6, 0, "old", 1), (None, 1, None, None)]


def test_avoids_reshuffling_postings_and_regroups_only_requests_missing_top_hit(
    spark, checkpoints
):
    requests = [
        (n, timestamp_at(seconds), None, "normalized", query)
        for n, seconds, query in QUERY_LOG + EDGE_CASE_QUERY_LOG
    ]
    result_df = history.search_as_of(
        build_scan_index(samples.docs(spark, TEXTS).repartition(2, "doc")).postings,
        samples.make_df(
            spark,
            "doc string, arrived_at timestamp, left_at timestamp",
            VALIDITY_INTERVALS,
        ),
        samples.make_df(spark, "search_requests", requests),
        dealt_by_doc=True,
    )
    assert_rows(result_df, EXPECTED_ANSWERS + EXPECTED_EDGE_CASE_ANSWERS)
    assert (
        next(plan for plan, df in checkpoints if "tf" in df.columns).count(
            "Exchange hash"
        )
        == 1
    )
    [shuffled_df] = [
        df
        for plan, df in checkpoints
        if "top" in df.columns and "Exchange hash" in plan
    ]
    assert_rows(shuffled_df.select("request_id"), [(2,), (6,), (None,)])
