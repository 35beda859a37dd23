"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Outputs are persisted
as Parquet on shared storage and read back, so losing an executor never recomputes an earlier stage.
Null texts are treated as empty and dropped by the quality filter, and duplicate rows are dropped by exact
deduplication. Extra columns pass through to the packing stage. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfsearch.llm import exact_dedup, mixing, packing, quality, simhash
from shelfsearch.llm.queries import read_documents, tokenizer_path, with_checksums
from shelfsearch.plans.scratch import write_scratch_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or atypical for their language."""
    return quality.drop_low_quality(docs)


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def deduplicate_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates using SimHash, keeping the document with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def apply_source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources, upsample small ones and shuffle. Repeated documents keep their original id."""
    return mixing.mix_sources(docs)


def apply_sequence_packing(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pack the token ids of related documents into 1024-token sequences, one row per document segment."""
    return with_checksums(packing.pack_sequences(docs, tokenizer_path()))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", deduplicate_exact),
    ("simhash_near_dedup", deduplicate_near),
    ("source_mixing", apply_source_mixing),
    ("packing", apply_sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequence segments."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir))
    return docs
