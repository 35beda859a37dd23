"""Test that the stored index always matches a full rebuild, even after interrupted jobs."""

from itertools import count, islice
from pathlib import Path
from zlib import crc32

import pytest

from shelfsearch.operators.indexing import index_from_postings
from shelfsearch.operators.search import search
from shelfsearch.sources.keyed import (
    lookup_table,
    prune_by_keys,
    read_keyed,
    drop_layout_columns,
    write_keyed,
)
from shelfsearch.store import commits, index_store
from shelfsearch.store.commits import ConcurrentChangeError
from shelfsearch.store.index_store import IndexStore, MissingIndexError
from shelfsearch.store.uploads import add_uploads
from tests import brute_force, samples
from tests.samples import PET_BOOKS, make_upload
from tests.support import assert_rows, get_executed_plan


@pytest.fixture
def store(spark, tmp_path):
    pets_store = IndexStore(spark, str(tmp_path / "store"))
    pets_store.build(samples.docs(spark, PET_BOOKS))
    return pets_store


def assert_store_contents(store, texts):
    index = IndexStore(store.folder.spark, store.folder.root).open()
    assert_rows(drop_layout_columns(index.docs), texts.items())
    assert_rows(drop_layout_columns(index.postings), brute_force.postings(texts))


def list_batch_folders(store):
    return list(Path(store.folder.root, "batches").iterdir())


def names(spark, *docs):
    return samples.make_df(spark, "doc string", zip(docs))


def test_operations_on_missing_index_raise_without_writing(spark, tmp_path):
    store = IndexStore(spark, str(tmp_path / "none"))
    docs = samples.docs(spark, PET_BOOKS)
    for operation in (store.add, store.replace, store.remove):
        with pytest.raises(MissingIndexError):
            operation(docs)
    for operation in (store.open, store.compact):
        with pytest.raises(MissingIndexError):
            operation()
    assert not (tmp_path / "none").exists()


@pytest.mark.parametrize("change", ["build", "add", "replace"])
def test_duplicate_doc_names_are_rejected(spark, store, change):
    commit = store.current()
    docs = samples.make_df(
        spark, "doc string, text string", [("x", "one"), ("x", "other")]
    )
    with pytest.raises(ValueError, match="name of its own"):
        getattr(store, change)(docs)
    assert store.current() == commit


def test_add_uploads_reports_each_status_and_is_idempotent(spark, store):
    rows = [
        make_upload(1, "in/g.txt", "cut sho", error_code=3),
        *[make_upload(2, "in/g.txt", "cat " * 10)] * 2,
        make_upload(3, "g.txt", "later"),
        make_upload(4, "/in/a.txt", "zebra"),
        make_upload(5, "A.txt", None),
        make_upload(6, "in/", "x"),
        make_upload(7, None, "x"),
    ]
    uploads = samples.make_df(spark, "uploads", rows)
    old_snapshot = store.open()
    assert_rows(
        add_uploads(store, uploads),
        [
            (1, "g.txt", "failed", None),
            (2, "g.txt", "added", 10),
            (3, "g.txt", "duplicate", None),
            (4, "a.txt", "duplicate", None),
            (5, "A.txt", "added", 0),
            (6, "", "unnamed", None),
            (7, None, "unnamed", None),
        ],
    )
    commit = store.current()
    assert add_uploads(store, uploads).filter("status = 'added'").isEmpty()
    assert store.current() == commit
    assert_store_contents(store, PET_BOOKS | {"g.txt": "cat " * 10, "A.txt": None})
    assert_rows(drop_layout_columns(old_snapshot.docs), PET_BOOKS.items())


@pytest.mark.parametrize(
    ("change", "result"),
    [
        ("build", {"a.txt": "zebra", "new": "cat"}),
        ("add", PET_BOOKS | {"new": "cat"}),
        ("replace", PET_BOOKS | {"a.txt": "zebra", "new": "cat"}),
    ],
)
def test_change_interrupted_between_writes_can_be_retried(
    spark, store, monkeypatch, change, result
):
    docs = samples.docs(spark, {"a.txt": "zebra", "new": "cat"})
    original_write = index_store.write_keyed

    def fail_on_postings_write(df, path, key, buckets):
        if key == "term":
            raise InterruptedError
        original_write(df, path, key, buckets)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(index_store, "write_keyed", fail_on_postings_write)
        getattr(store, change)(docs)
    assert_store_contents(store, PET_BOOKS)
    getattr(store, change)(docs)
    assert_store_contents(store, result)


def test_small_add_writes_two_files_without_rewriting_existing_files(spark, store):
    def get_file_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in Path(store.folder.root).rglob("*.parquet")
        }

    mtimes_before = get_file_mtimes()
    docs_without_stats = spark.createDataFrame(
        [(f"d{n}", f"w{n}") for n in range(30)], "doc string, text string"
    )
    store.add(docs_without_stats)
    assert (
        mtimes_before.items() <= get_file_mtimes().items()
        and len(get_file_mtimes()) == len(mtimes_before) + 2
    )


def test_replace_and_remove_are_idempotent(spark, store):
    updates = samples.docs(spark, {"a.txt": None, "f.txt": None})
    removals = names(spark, "b.txt", "b.txt", "C.TXT", None)
    store.replace(updates)
    store.remove(removals)
    commit = store.current()
    store.replace(updates)
    store.remove(removals)
    assert store.current() == commit
    assert_store_contents(
        store,
        {doc: text for doc, text in PET_BOOKS.items() if doc != "b.txt"}
        | {"a.txt": None, "f.txt": None},
    )


def test_compaction_preserves_content_and_recovers_from_interruption(
    spark, store, monkeypatch
):
    store.remove(names(spark, "a.txt"))
    store.add(samples.docs(spark, {"a.txt": "back again"}))
    expected = PET_BOOKS | {"a.txt": "back again"}

    def fail_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.folder, "commit", fail_commit)
        store.compact()
    assert_store_contents(store, expected)
    store.compact()
    assert_store_contents(store, expected)
    assert len(store.current().batches) == len(list_batch_folders(store)) == 1


def test_folders_of_earlier_runs_are_retired_but_not_deleted(spark, store):
    (original_folder,) = list_batch_folders(store)
    reopened_store = IndexStore(spark, store.folder.root)
    reopened_store.remove(names(spark, "a.txt"))
    reopened_store.compact()
    assert (
        reopened_store.folder.retired() == [str(original_folder)]
        and original_folder.exists()
    )


def test_compacting_recent_batches_preserves_earlier_removals(
    spark, store, monkeypatch
):
    monkeypatch.setattr(commits, "MERGE_FAN_IN", 2)
    oldest_batch = store.current().batches[0]
    for text in ("second", "third"):
        store.replace(samples.docs(spark, {"a.txt": text}))
        store.compact_recent()
    assert store.current().batches[:-1] == [oldest_batch]
    assert_store_contents(store, PET_BOOKS | {"a.txt": "third"})


def test_merged_postings_are_searchable_and_not_duplicated(spark, store):
    rows = [("dog", "a.txt", 9), ("dog", "old.txt", 5), ("emu", "old.txt", 1)]
    source_index = index_from_postings(
        samples.make_df(spark, "term string, doc string, tf long", rows)
    )
    assert_rows(drop_layout_columns(store.merge(source_index).postings), rows[1:])
    assert store.merge(source_index).postings.isEmpty()
    page = search(store.open(), "dog").page.drop("score_text")
    assert_rows(
        page,
        [
            (1, "old.txt", 5, ""),
            (2, "a.txt", 2, "A dog, a DOG!"),
            (3, "c.txt", 1, "dog cat"),
        ],
    )


def test_commit_from_stale_base_raises_concurrent_change_error(spark, store):
    stale_commit = store.current()
    store.remove(names(spark, "a.txt"))
    with pytest.raises(ConcurrentChangeError):
        store.folder.commit(stale_commit, stale_commit.batches)


def test_empty_store_supports_search_and_add(spark, tmp_path):
    store = IndexStore(spark, str(tmp_path))
    assert search(store.build(samples.docs(spark, {})), "cat").page.isEmpty()
    store.add(samples.docs(spark, PET_BOOKS))
    assert_store_contents(store, PET_BOOKS)


def test_search_prunes_buckets_across_batches_with_different_bucket_counts(
    spark, tmp_path
):
    store = IndexStore(spark, str(tmp_path))
    base = store.folder.latest()
    filler = " ".join(f"w{n}" for n in range(50))
    batches = [
        store.write_batch(
            base, samples.docs(spark, {f"d{n}": f"cat {filler}"}), buckets=n
        )
        for n in (3, 7)
    ]
    store.folder.commit(base, batches)
    matching_files = (
        store.open()
        .postings.filter("term = 'cat'")
        .select("_metadata.file_path")
        .collect()
    )
    for file in tmp_path.glob("batches/*/postings/*/*/*.parquet"):
        if not any(path.endswith(str(file)) for (path,) in matching_files):
            file.write_bytes(b"made unreadable for the test")

    scores = search(store.open(), "cat").scores
    assert_rows(scores, [("d3", 1), ("d7", 1)])
    assert "EqualTo(term,cat)" in get_executed_plan(scores)


@pytest.mark.parametrize("fetch", [lookup_table, prune_by_keys])
def test_bucket_pruning_applies_with_thousands_of_keys(spark, tmp_path, fetch):
    keys = list(
        islice(
            (name for n in count() if crc32((name := f"w{n}").encode()) % 7 < 2), 5000
        )
    )
    write_keyed(
        spark.range(20_000).selectExpr("'w' || id AS doc"),
        str(tmp_path),
        "doc",
        buckets=7,
    )
    for file in tmp_path.glob("*/_bucket=[2-6]/*.parquet"):
        file.write_bytes(b"made unreadable for the test")

    actual = fetch(
        read_keyed(spark, str(tmp_path), "doc string"), "doc", names(spark, *keys, None)
    )
    assert_rows(
        actual.join(names(spark, *keys), "doc") if fetch is prune_by_keys else actual,
        zip(keys),
    )
    assert "GreaterThanOrEqual(doc," in get_executed_plan(actual)


def test_many_removals_from_separate_runs_use_one_anti_join(spark, tmp_path):
    texts = {f"d{n}": f"cat w{n}" for n in range(55)}
    IndexStore(spark, str(tmp_path)).build(samples.docs(spark, texts))
    for n in range(50):
        IndexStore(spark, str(tmp_path)).remove(names(spark, f"d{n}"))
        del texts[f"d{n}"]
    store = IndexStore(spark, str(tmp_path))
    assert get_executed_plan(store.open().postings).count("LeftAnti") == 1
    assert len(store.current().batches) < 2 * commits.MERGE_FAN_IN
    assert_store_contents(store, texts)


def test_purge_rewrites_only_batches_with_obsolete_documents(spark, store):
    unchanged_batch = store.current().batches[0]
    store.add(samples.docs(spark, {"g": "old edition", "h": "gone", "i": "stays"}))
    store.replace(samples.docs(spark, {"g": "new edition"}))
    store.remove(names(spark, "h"))
    assert store.purge() == [] and store.current().batches[0] == unchanged_batch
    expected = PET_BOOKS | {"g": "new edition", "i": "stays"}
    assert_store_contents(store, expected)
    docs_on_disk = spark.read.parquet(
        *map(str, Path(store.folder.root).glob("batches/*/docs/*/*/*.parquet"))
    )
    assert_rows(docs_on_disk, expected.items())
