"""Readers for a corpus stored as a flat folder of UTF-8 text files, identified by file name.

Spark treats files whose names start with ``.`` or ``_`` as hidden, so they are never read.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch.functions import text
from shelfsearch.plans.scratch import materialize
from shelfsearch.sources.files import list_input_files

_ARCHIVE_SUFFIX = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_BYTE_ORDER_MARK = "\ufeff"


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _decode_file_name(encoded_name: Column | str = "_metadata.file_name") -> Column:
    # Spark reports URI-encoded names, where "+" is literal. Escape it so url_decode doesn't turn it into a space.
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))


def scan_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(doc, line)`` with Spark's text reader, which splits large files and decompresses compressed ones."""
    lines = spark.read.text(_escape_glob(path))
    return lines.select(
        _decode_file_name().alias("doc"), F.make_valid_utf8("value").alias("line")
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder as ``(doc, line)`` rows, stripping any leading byte order mark."""
    # Books are plain text regardless of extension, so files the text reader would try to decompress are read whole.
    has_archive_suffix = F.col("doc").rlike(_ARCHIVE_SUFFIX)
    misnamed_docs = scan_documents(spark, path).filter(
        has_archive_suffix & (F.col("text") != _BYTE_ORDER_MARK)
    )
    content = F.regexp_replace(
        "text", rf"\A{_BYTE_ORDER_MARK}|({text.LINE_END_PATTERN})\z", ""
    )
    misnamed_doc_lines = misnamed_docs.select("doc", F.explode(text.lines(content)))
    return (
        scan_text_files(spark, path)
        .filter(~has_archive_suffix)
        .union(misnamed_doc_lines)
    )


def scan_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty file at ``path`` as ``(doc, text)``, preserving line endings and byte order marks."""
    return _decode_documents(spark.read.format("binaryFile").load(_escape_glob(path)))


def scan_books(spark: SparkSession, path: str) -> DataFrame:
    """Like ``scan_documents``, but include empty files, which have nothing to index but still reserve their names."""
    docs = scan_documents(spark, path)
    empty_docs = materialize(
        list_file_names(docs).join(docs.select("doc"), "doc", "left_anti")
    )
    return docs.union(empty_docs.withColumn("text", F.lit("")))


def list_file_names(df: DataFrame) -> DataFrame:
    """Return the name of each input file of ``df`` as ``doc``, including empty files, without opening any."""
    return list_input_files(df).select(
        _decode_file_name(text.document_name("path")).alias("doc")
    )


def stream_documents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the files arriving in ``landing_dir``, in the same format as ``scan_documents``."""
    return _decode_documents(
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(_escape_glob(landing_dir))
    )


def _decode_documents(files: DataFrame) -> DataFrame:
    return files.select(
        _decode_file_name().alias("doc"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("text"),
    )
