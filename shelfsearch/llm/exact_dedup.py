"""Exact deduplication using a stateful streaming query.

Documents arrive as immutable Parquet files. For every digest seen, a RocksDB state store with no TTL holds the id
of the first document with that digest and a locator for its text (file path and row index). When a document
matches a known digest, the first text is fetched by its locator and the two are compared byte for byte, so a
hash collision can never merge different texts.

The state is a streaming aggregation, so each task pre-aggregates its duplicates before the shuffle. Every
micro-batch commits its documents, without their text, to a ledger from which keep/drop decisions are derived.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfsearch.llm.rows import ROW_KEY_TYPE, filter_kept_rows, row_key, text_bytes
from shelfsearch.plans.joins import skew_aware_join, broadcast_if_small, salted_join
from shelfsearch.plans.scratch import (
    materialize,
    temporary_folder,
    create_scratch_folder,
    get_measured_size,
)
from shelfsearch.session import override_settings
from shelfsearch.streaming.live_tables import LiveTables, TableSpec

Digest = Callable[[Column], Column]

ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each partition's state store preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_DOCUMENT_SCHEMA = "doc_id long, text string"
# ``variant`` holds the full text if it differs from the first text with that digest (a hash collision), else null.
_LEDGER = TableSpec(
    f"row_key {ROW_KEY_TYPE}, locator struct<file: string, row: long>, digest string, variant binary",
    sort_by="digest",
)


def sha256(content: Column) -> Column:
    """Return the SHA-256 hash of ``content`` as lowercase hex. This is the default digest."""
    return F.sha2(content, 256)


class DuplicateLedger:
    """Tracks duplicate documents in the Parquet folder ``source``. State and ledger are stored under ``root``."""

    def __init__(
        self, spark: SparkSession, source: str, root: str, digest: Digest = sha256
    ):
        self._spark = spark
        self._source = source
        self._digest = digest
        self._tables = LiveTables(spark, root, {"ledger": _LEDGER})

    def start(
        self, files_per_batch: int = 4096, interval: str | None = None
    ) -> StreamingQuery:
        """Ingest the files added since the last run. If ``interval`` is set, keep polling for new files."""
        # By default, the file source skips files that are more than a week older than the newest one.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        reader = self._spark.readStream.schema(_DOCUMENT_SCHEMA).options(**options)
        # The file source treats a plain path as a directory. A glob pattern can also match a single file.
        parent, slash, name = self._source.rstrip("/").rpartition("/")
        doc_stream = self._located(reader.parquet(parent + slash + "{" + name + "}"))
        # Also key the state by file, so that the state updates identify the files in each micro-batch.
        occurrences = doc_stream.select(
            F.explode(
                F.create_map(F.lit("digest"), "digest", F.lit("file"), "locator.file")
            ).alias("kind", "key"),
            F.struct(
                F.current_timestamp().alias("seen_at"), "row_key.doc_id", "locator"
            ).alias("sighting"),
        )
        state = occurrences.groupBy("kind", "key").agg(
            F.min("sighting").alias("first"), F.count("*").alias("n_seen")
        )
        with override_settings(self._spark, ROCKSDB_STATE_STORE_CONF):
            return self._tables.start(
                state, lambda updates, _: {"ledger": self._entries(updates)}, interval
            )

    def verdicts(self) -> DataFrame:
        """Return ``(doc_id, keep_id, group_size, kept, digest, row_key)`` for every row ingested so far.

        Among rows with identical text, the one with the largest ``doc_id`` is kept, with null ids ranked last.
        If ids tie, exactly one row is kept. Null text is treated as an empty string.
        """
        entries = self._tables.read("ledger").select(
            "row_key",
            F.struct("digest", "variant").alias("content"),
            F.struct("row_key.doc_id", "locator").alias("claim"),
        )
        groups = entries.groupBy("content").agg(
            F.max("claim").alias("keeper"), F.count("*").alias("group_size")
        )
        canonical = F.coalesce("keeper", "claim")
        return skew_aware_join(
            entries,
            groups.filter(F.col("group_size") > 1),
            "content",
            "claim",
            how="left",
        ).select(
            "claim.doc_id",
            canonical["doc_id"].alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (canonical == F.col("claim")).alias("kept"),
            "content.digest",
            "row_key",
        )

    def _located(self, docs: DataFrame) -> DataFrame:
        locator = F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        )
        docs = docs.select(row_key("text"), locator.alias("locator"), text_bytes())
        return docs.withColumn("digest", self._digest(F.col("text")))

    def _read(self, files: DataFrame) -> DataFrame:
        """Read the documents in ``files`` without opening any other source file."""
        paths = [path for (path,) in files.distinct().collect()]
        docs = files.sparkSession.read.schema(_DOCUMENT_SCHEMA).parquet(self._source)
        return self._located(docs.filter(F.col("_metadata.file_path").isin(paths)))

    def _entries(self, updates: DataFrame) -> DataFrame:
        """Build the ledger rows for a micro-batch from its state ``updates``."""
        updates = materialize(updates)
        is_file = F.col("kind") == "file"
        new_docs = self._read(updates.filter(is_file).select("key"))
        matches = updates.filter(~is_file & (F.col("n_seen") > 1)).select(
            F.col("key").alias("digest"), "first.locator"
        )
        candidates = salted_join(
            new_docs,
            self._first_texts(materialize(matches)),
            "digest",
            spread_by="locator",
        )
        collisions = candidates.filter(F.col("text") != F.col("first_text"))
        variants = collisions.select("locator", F.col("text").alias("variant"))
        return new_docs.drop("text").join(
            broadcast_if_small(variants), "locator", "left"
        )

    def _first_texts(self, matches: DataFrame) -> DataFrame:
        """Return ``(digest, first_text)``, looked up by the locators in ``matches``."""
        source_texts = self._read(matches.select("locator.file")).select(
            "locator", F.col("text").alias("first_text")
        )
        first_texts = materialize(
            source_texts.join(broadcast_if_small(matches), "locator").drop("locator")
        )
        if get_measured_size(first_texts).n_rows != get_measured_size(matches).n_rows:
            raise FileNotFoundError(
                f"Documents that were taken in earlier are no longer in {self._source}."
            )
        return first_texts


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return ``DuplicateLedger.verdicts`` for all current rows of the Parquet table ``source``, which may be empty."""
    ledger = DuplicateLedger(spark, source, create_scratch_folder(spark, "copies"))
    ledger.start().awaitTermination()
    return ledger.verdicts()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per distinct text, chosen as in ``DuplicateLedger.verdicts``, preserving all columns.

    Locators must point to files, so ids and texts are staged on shared storage while the stream runs.
    """
    with temporary_folder(docs.sparkSession, "texts") as staging_dir:
        docs.select(F.col("doc_id").cast("long"), "text").write.parquet(
            f"{staging_dir}/rows"
        )
        dedup_results = find_exact_duplicates(docs.sparkSession, f"{staging_dir}/rows")
    return filter_kept_rows(docs, row_key("text"), dedup_results)
