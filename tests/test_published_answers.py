"""Test that publishing all hits avoids redundant scoring and ranking. All books and queries are synthetic."""

from shelfsearch.sources import result_json
from shelfsearch.store.index_store import IndexStore
from shelfsearch.store.serving import publish_answers
from tests import samples
from tests.support import assert_rows, get_executed_plan


def test_modes_with_identical_terms_share_scoring_and_entries_are_read_without_sorting(
    spark, tmp_path, checkpoints
):
    store = IndexStore(spark, str(tmp_path / "store"))
    path = str(tmp_path / "answers")
    texts = {"a": "cat " * 10, "b": "cat dog", "c": None}
    store.build(samples.docs(spark, texts))
    queries = [
        (1, "cat"),
        (2, "Dog"),
        (3, "dog"),
        (3, "DOG"),
        (4, "dog"),
        (4, "dog"),
        (5, None),
        (None, "dog"),
    ]
    publish_answers(store, samples.make_df(spark, "saved_queries", queries), path)
    assert (
        next(table.count() for _, table in checkpoints if "score" in table.columns) == 7
    )
    shared_hits = [(1, 1, "a", "10"), (4, 1, "b", "2"), (None, 1, "b", "1")]
    hits = {
        "normalized": [
            *shared_hits,
            (1, 2, "b", "1"),
            (2, 1, "b", "1"),
            (3, 1, "b", "2"),
        ],
        "verbatim": [*shared_hits, (1, 2, "b", "01"), (3, 1, "b", "1")],
    }
    entries = result_json.read_answers(spark, path)
    assert "Sort" not in get_executed_plan(entries)
    assert_rows(
        entries,
        [(n, mode, *hit, texts[hit[1]]) for mode in hits for n, *hit in hits[mode]],
    )
    assert len(list(tmp_path.glob("answers/*/query_id=5/*.txt"))) == 2
