"""Predefined jobs that take ``(spark, data_dir)`` and run one operator over a whole table with default settings.

``data_dir`` contains the Parquet tables ``documents (doc_id, text, lang, source)``, ``pages (page_id, url, html)``
and ``labels (doc_id, toxic)``.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch.llm import (
    exact_dedup,
    masked_lm,
    mixing,
    packing,
    pii,
    quality,
    secret_scan,
    simhash,
    toxicity,
    warc,
)
from shelfsearch.plans.scratch import create_scratch_folder
from shelfsearch.plans.sizing import (
    FULL_TASK_BYTES,
    estimate_bytes,
    repartition_if_small,
)
from shelfsearch.sources.tables import table_path

TOXICITY_THRESHOLD = 0.7

ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
referred AS (
  SELECT *, CASE WHEN strlen(payload) >= 100
                 THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
  FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referred
"""

DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it to use all cores if it is a single small file."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    is_single_small_file = (
        estimate_bytes(docs) < FULL_TASK_BYTES and len(docs.inputFiles()) == 1
    )
    return repartition_if_small(docs, "doc_id") if is_single_small_file else docs


def tokenizer_path() -> str:
    """Return the default tokenizer's path, in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC with deduplicated payloads, read them back, and summarize each page's record."""
    archives = warc.write_warc(
        spark.read.parquet(table_path(data_dir, "pages")),
        create_scratch_folder(spark, "archives"),
    )
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = warc.read_warc(archives).withColumns(payload_cols)
    records = records.select(
        "page_id", *payload_cols, "record_type", "record_id", "refers_to"
    )
    resolved = warc.resolve_revisits(records, list(payload_cols))
    return resolved.select(
        "page_id",
        *payload_cols,
        "record_type",
        F.col("original_page_id").alias("refers_to"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample into a shuffled corpus of the same size, weighting each source by the square root of its size."""
    copies = mixing.replicate(read_documents(spark, data_dir))
    return copies.select(
        "row.doc_id",
        "copy_no",
        "n_copies",
        "row.source",
        "rate",
        "shuffle_key",
        "row.text",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id to keep, which is the largest."""
    groups = exact_dedup.find_exact_duplicates(spark, table_path(data_dir, "documents"))
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its near-duplicate component (Hamming distance <= 3)."""
    groups = simhash.find_near_duplicates(read_documents(spark, data_dir))
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return groups.select(
        "doc_id", hex_fingerprint, "component_id", "component_size", "kept"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential assignments, access keys, long hex strings and other high-entropy secrets."""
    return span_report(
        secret_scan.find_secrets(read_documents(spark, data_dir)),
        list(secret_scan.PATTERNS),
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on all documents."""
    return masked_lm.MaskedLanguageModel(read_documents(spark, data_dir)).score()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic. A third of the labels are held out for evaluation."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scores = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, labels.filter(~is_held_out))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, distances from its language reference, and ``kept`` flag."""
    return quality.assess_quality(read_documents(spark, data_dir)).drop("row_key")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack related documents into 1024-token sequences and return the position of each document chunk."""
    return with_checksums(
        packing.pack_sequences(read_documents(spark, data_dir), tokenizer_path())
    ).drop("ids")


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's email and IP addresses, card and phone numbers, and other detected PII."""
    return span_report(
        pii.find_pii(read_documents(spark, data_dir)), ["email", "ip", "card", "phone"]
    )


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add ``ids_crc32`` to packed chunks so that a data loader can verify their token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy_no",
        "ids",
    )


def span_report(doc_spans: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return each document's count per base kind, a digest of those spans, and all ``spans`` as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return doc_spans.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
