"""Persistent search index: documents keyed by name and postings keyed by term, stored as Parquet batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch.operators.indexing import Index, compute_term_frequency
from shelfsearch.plans.scratch import materialize, get_measured_size
from shelfsearch.plans.sizing import estimate_partition_count
from shelfsearch.sources.folders import list_file_names, scan_books
from shelfsearch.sources.keyed import LAYOUT_SCHEMA, lookup_table, write_keyed
from shelfsearch.store.commits import Batch, BatchFolder, Commit, batch_version

DOCS_SCHEMA = f"doc string, text string, {LAYOUT_SCHEMA}"
POSTINGS_SCHEMA = f"term string, doc string, tf long, {LAYOUT_SCHEMA}"


class MissingIndexError(FileNotFoundError):
    """Raised when a job requires an index but none has been built."""


def _validate_unique_names(docs: DataFrame) -> int:
    """Return the document count, raising ``ValueError`` on duplicate names because the text to keep is ambiguous."""
    n_docs, n_names = docs.agg(F.count("*"), F.count_distinct("doc")).first()
    if n_docs != n_names:
        raise ValueError(
            f"Every document needs a name of its own, but {n_docs} documents have {n_names} names."
        )
    return n_docs


class IndexStore:
    """An index stored under ``root``. Each change is one atomic commit, so searches never see partial writes.

    A batch contains ``docs`` and their ``postings``, plus optional ``removed`` tombstones that apply to earlier
    batches. Write cost therefore scales with the size of the change, not the size of the store. Any ``docs``
    argument must have columns ``(doc, text)`` and unique document names.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.folder = BatchFolder(spark, root)
        self._opened: tuple[Commit, Index] | None = None

    def current(self) -> Commit:
        """Return the latest commit. Raises ``MissingIndexError`` if no build has finished."""
        commit = self.folder.latest()
        if not commit.version:
            raise MissingIndexError(
                f"There is no index in {self.folder.root}. Build one first."
            )
        return commit

    def open(self, commit: Commit | None = None) -> Index:
        """Return a snapshot of the index at ``commit`` (default: latest). Later changes are not visible in it."""
        commit = commit or self.current()
        # Opening requires a file listing, so cache the snapshot until the commit changes.
        if not self._opened or self._opened[0] != commit:
            self._opened = commit, self._read(commit.batches)
        return self._opened[1]

    def build(self, docs: DataFrame) -> Index:
        """Index ``docs``, overwriting the store's contents."""
        _validate_unique_names(docs)
        return self._replace_all(docs, None)

    def build_from_folder(self, folder: str) -> Index:
        """Index the text files in ``folder``, keyed by file name, overwriting the store's contents."""
        docs = scan_books(self.folder.spark, folder)
        _validate_unique_names(list_file_names(docs))
        return self._replace_all(docs, None)

    def save(self, index: Index) -> Index:
        """Save a prebuilt index, overwriting the store's contents."""
        _validate_unique_names(index.docs)
        return self._replace_all(*index)

    def add(self, docs: DataFrame) -> Index:
        """Index the ``docs`` whose names are not yet stored, and return only the newly added part of the index."""
        base = self.current()
        return self._append(base, materialize(docs.select("doc", "text")), None)

    def merge(self, other: Index) -> Index:
        """Add the documents from ``other`` whose names are not yet stored, reusing their postings."""
        return self._append(self.current(), other.docs, other.postings)

    def replace(self, docs: DataFrame) -> None:
        """Upsert ``docs`` by name. Replaced texts are no longer searchable; ``purge`` drops them from the files."""
        base = self.current()
        docs = materialize(docs.select("doc", "text"))
        _validate_unique_names(docs)
        existing = lookup_table(self.open(base).docs, "doc", docs)
        text_hash = F.coalesce(F.sha2("text", 256), F.lit("")).alias("edition")
        changed = docs.select("*", text_hash).join(
            existing.select("doc", text_hash), ["doc", "edition"], "left_anti"
        )
        changed = materialize(changed)
        if get_measured_size(changed).n_rows:
            batch = self.write_batch(
                base,
                changed,
                removed=changed,
                buckets=estimate_partition_count(changed),
            )
            self._extend(base, batch)

    def remove(self, names: DataFrame) -> None:
        """Soft-delete the documents listed in the ``doc`` column. Unknown names are ignored.

        They are excluded from subsequent reads immediately. ``purge`` rewrites the files without them.
        """
        base = self.current()
        existing_names = self._stored_names(base, names)
        if get_measured_size(existing_names).n_rows:
            batch = self.folder.new_batch(base, ["removed"])
            self._write_removed(batch, existing_names)
            self._extend(base, batch)

    def purge(self) -> list[str]:
        """Drop removed or replaced texts from the active files, rewriting only the affected batches.

        Returns the unreferenced folders that remain on disk because an earlier run wrote them.
        """
        base = self.current()
        if any("removed" in batch.tables for batch in base.batches):
            tombstones = materialize(self._removed(base.batches))
            batches = []
            for batch in base.batches:
                removed_names, batch_index = tombstones.filter(
                    F.col("removed_in") > batch.version
                ), self._read([batch])
                if not batch_index.docs.join(
                    removed_names, "doc", "left_semi"
                ).isEmpty():
                    remaining = (
                        df.join(removed_names, "doc", "left_anti") for df in batch_index
                    )
                    batches.append(
                        self.write_batch(base, *remaining, level=batch.level)
                    )
                elif "docs" in batch.tables:
                    batches.append(batch._replace(tables=["docs", "postings"]))
            self.folder.commit(base, batches)
        self.folder.sweep()
        return self.folder.retired()

    def compact(self) -> None:
        """Compact the store into a single batch with the same content, without reindexing."""
        base = self.current()
        if len(base.batches) > 1:
            self._merge_newest(base, base.batches)
            self.folder.sweep()

    def compact_recent(self) -> None:
        """Compact small recent batches once enough have accumulated. Runs after every incremental change."""
        base = self.current()
        if base.due_for_merge():
            # Clean up first, so the batches merged below stay readable by running searches until the next merge.
            self.folder.sweep()
        while to_merge := base.due_for_merge():
            base = self._merge_newest(base, to_merge)

    def write_batch(
        self,
        base: Commit,
        docs: DataFrame,
        postings: DataFrame | None = None,
        removed: DataFrame | None = None,
        level: int = 0,
        buckets: int | None = None,
    ) -> Batch:
        """Write a batch without committing it.

        If omitted, ``postings`` are computed from the written texts and ``buckets`` is derived from the data size.
        """
        tables = (
            ["docs", "postings"] if removed is None else ["docs", "postings", "removed"]
        )
        batch = self.folder.new_batch(base, tables, level)
        docs = docs.select("doc", "text")
        write_keyed(docs, self.folder.path(batch, "docs"), "doc", buckets)
        if postings is None:
            postings = compute_term_frequency(
                self.folder.read([batch], "docs", DOCS_SCHEMA)
            )
        write_keyed(
            postings.select("term", "doc", "tf"),
            self.folder.path(batch, "postings"),
            "term",
            buckets,
        )
        if removed is not None:
            self._write_removed(batch, removed)
        return batch

    def _extend(self, base: Commit, batch: Batch) -> None:
        self.folder.commit(base, [*base.batches, batch])
        self.compact_recent()

    def _stored_names(self, base: Commit, names: DataFrame) -> DataFrame:
        return materialize(
            lookup_table(self.open(base).docs, "doc", names).select("doc")
        )

    def _write_removed(self, batch: Batch, names: DataFrame) -> None:
        names.select("doc").distinct().write.parquet(self.folder.path(batch, "removed"))

    def _replace_all(self, docs: DataFrame, postings: DataFrame | None) -> Index:
        base = self.folder.latest()
        return self._read(
            self.folder.commit(base, [self.write_batch(base, docs, postings)]).batches
        )

    def _append(
        self, base: Commit, docs: DataFrame, postings: DataFrame | None
    ) -> Index:
        existing_names = self._stored_names(base, docs)
        if get_measured_size(existing_names).n_rows == _validate_unique_names(docs):
            return self._read([])
        new_docs = docs.join(existing_names, "doc", "left_anti")
        if postings is None:
            batch = self.write_batch(
                base, new_docs, buckets=estimate_partition_count(docs)
            )
        else:
            batch = self.write_batch(
                base, new_docs, postings.join(existing_names, "doc", "left_anti")
            )
        self._extend(base, batch)
        return self._read([batch])

    def _merge_newest(self, base: Commit, to_merge: Sequence[Batch]) -> Commit:
        older = base.batches[: -len(to_merge)]
        keep_tombstones = older and any("removed" in batch.tables for batch in to_merge)
        tombstones = (
            self.folder.read(to_merge, "removed", "doc string")
            if keep_tombstones
            else None
        )
        level = max(batch.level for batch in to_merge) + 1
        return self.folder.commit(
            base,
            [*older, self.write_batch(base, *self._read(to_merge), tombstones, level)],
        )

    def _read(self, batches: Sequence[Batch]) -> Index:
        return Index(
            self._live(batches, "docs", DOCS_SCHEMA),
            self._live(batches, "postings", POSTINGS_SCHEMA),
        )

    def _live(self, batches: Sequence[Batch], table: str, schema: str) -> DataFrame:
        """Read ``table``, excluding documents removed by a later batch. A single anti join applies all tombstones."""
        split_at = max(
            (i for i, batch in enumerate(batches) if "removed" in batch.tables),
            default=0,
        )
        newer_df = self.folder.read(batches[split_at:], table, schema)
        if not any(table in batch.tables for batch in batches[:split_at]):
            return newer_df
        older_df = self.folder.read(batches[:split_at], table, schema).withColumn(
            "written_in", batch_version()
        )
        tombstones = self._removed(batches).withColumnRenamed("doc", "removed_doc")
        is_removed = (F.col("doc") == F.col("removed_doc")) & (
            F.col("written_in") < F.col("removed_in")
        )
        return newer_df.unionByName(
            older_df.join(tombstones, is_removed, "left_anti").drop("written_in")
        )

    def _removed(self, batches: Sequence[Batch]) -> DataFrame:
        """Return ``(doc, removed_in)``: each tombstone with its batch version."""
        return self.folder.read(batches, "removed", "doc string").withColumn(
            "removed_in", batch_version()
        )
