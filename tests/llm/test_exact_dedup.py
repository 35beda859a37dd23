"""Test that exact deduplication works across micro-batches and restarts, and never relies on a digest alone."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfsearch.llm import queries
from shelfsearch.llm.exact_dedup import (
    ROCKSDB_STATE_STORE_CONF,
    DuplicateLedger,
    drop_exact_duplicates,
)
from shelfsearch.session import override_settings
from tests import samples
from tests.llm import corpora
from tests.support import assert_matches_sql, assert_rows, data_dir

VERDICT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


@pytest.fixture
def deliver(tmp_path):
    (tmp_path / "source").mkdir()
    return lambda file_name, rows: samples.write_rows(
        tmp_path / "source" / file_name, "documents", rows
    )


def run_dedup(spark, tmp_path, **options):
    ledger = DuplicateLedger(
        spark, str(tmp_path / "source"), str(tmp_path / "ledger"), **options
    )
    ledger.start(files_per_batch=1).awaitTermination()
    return ledger.verdicts().select(VERDICT_COLUMNS)


def test_duplicate_groups_match_reference_sql(spark):
    folder = data_dir("sf0.01")
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, folder),
        queries.DUPLICATE_GROUPS_SQL,
        folder,
    )


def test_state_persists_across_restart_and_batch_replay(spark, tmp_path, deliver):
    deliver("first one%20.parquet", [(5, "cat"), (1, "dog")])
    assert_rows(run_dedup(spark, tmp_path), [(5, 5, 1, True), (1, 1, 1, True)])
    for commit in (tmp_path / "ledger/checkpoint/commits").iterdir():
        commit.unlink()
    deliver("second.parquet", [(2, "cat"), (7, "dog"), (8, "Dog")])
    os.utime(tmp_path / "source/second.parquet", (0, 0))
    expected = [
        (5, 5, 2, True),
        (2, 5, 2, False),
        (1, 7, 2, False),
        (7, 7, 2, True),
        (8, 8, 1, True),
    ]
    assert_rows(run_dedup(spark, tmp_path), expected)

    with override_settings(spark, ROCKSDB_STATE_STORE_CONF):
        state = (
            spark.read.format("statestore")
            .load(str(tmp_path / "ledger/checkpoint"))
            .filter("key.kind = 'digest'")
        )
        state_values = state.selectExpr(
            "value.min.doc_id", "value.min.locator.row", "value.count"
        )
        assert_rows(state_values, [(5, 0, 2), (1, 1, 2), (8, 2, 1)])


def test_colliding_digests_do_not_merge_different_texts(
    spark, tmp_path, deliver, no_broadcasts
):
    deliver("a.parquet", [(1, "cat"), (2, "dog"), (3, "cat")])
    deliver("b.parquet", [(4, "dog"), (5, "emu")])
    expected = [
        (1, 3, 2, False),
        (3, 3, 2, True),
        (2, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 1, True),
    ]
    assert_rows(
        run_dedup(spark, tmp_path, digest=lambda text: F.length(text).cast("string")),
        expected,
    )


def test_digest_match_raises_when_source_file_is_deleted(spark, tmp_path, deliver):
    deliver("a.parquet", [(1, "cat")])
    run_dedup(spark, tmp_path)
    (tmp_path / "source/a.parquet").unlink()
    deliver("b.parquet", [(2, "cat")])
    with pytest.raises(StreamingQueryException, match="no longer in"):
        run_dedup(spark, tmp_path)


def test_keeps_one_row_per_distinct_text(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text),
        (5, long_text + "y"),
        (6, "twice"),
        (6, "twice"),
        (6, "other"),
    ]
    rows += [
        (None, "twice"),
        (None, "no id", None, None),
        *((doc_id, "hot") for doc_id in range(10, 3000)),
    ]
    assert corpora.collect_verified_ids(
        drop_exact_duplicates(corpora.make_docs_from_rows(spark, rows))
    ) == [2, 4, 5, 6, 6, 2999, None]


def test_empty_input_returns_no_rows(spark):
    assert (
        corpora.collect_verified_ids(
            drop_exact_duplicates(corpora.make_docs_from_texts(spark, []))
        )
        == []
    )
