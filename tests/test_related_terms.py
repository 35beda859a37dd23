"""Test that related terms are counted in tasks of bounded size. All texts are synthetic."""

from shelfsearch.operators import suggest
from shelfsearch.plans.sizing import get_shuffle_partitions
from tests import samples
from tests.support import assert_rows


def test_partition_count_scales_with_token_count_on_both_sides_of_shuffle(
    spark, monkeypatch, checkpoints
):
    monkeypatch.setattr(suggest, "TASK_PAIRS", 24)
    original_partitions = get_shuffle_partitions(spark)
    for n_docs in (10, 30):
        checkpoints.clear()
        actual = suggest.find_related_terms(
            samples.docs(spark, {f"d{n}": "cat dog " * 4 for n in range(n_docs)})
        )
        assert_rows(
            actual,
            [("cat", 1, "dog", 12 * n_docs, 1.5), ("dog", 1, "cat", 12 * n_docs, 1.5)],
        )
        [plan] = [plan for plan, table in checkpoints if "n_near" in table.columns]
        shuffles = [line for line in plan.splitlines() if "Exchange" in line]
        assert len(shuffles) == 2 and all(f", {n_docs})" in line for line in shuffles)
        assert get_shuffle_partitions(spark) == original_partitions


def test_includes_null_and_duplicate_doc_names_and_ignores_texts_without_terms(spark):
    rows = [
        (None, "a BC"),
        (None, "bc, a"),
        ("x", "ab c"),
        ("x", "ab c"),
        ("y", None),
        ("z", ""),
        ("w", "-- a a"),
    ]
    actual = suggest.find_related_terms(
        spark.createDataFrame(rows, "doc string, text string"), min_count=2
    )
    expected = [
        ("a", "bc", 1 / 3),
        ("bc", "a", 1 / 3),
        ("ab", "c", 0.5),
        ("c", "ab", 0.5),
    ]
    assert_rows(
        actual,
        [(term, 1, related, 2, strength) for term, related, strength in expected],
    )
    assert_rows(suggest.find_related_terms(samples.docs(spark, {"y": None})), [])
    assert_rows(suggest.find_related_terms(samples.docs(spark, {})), [])
