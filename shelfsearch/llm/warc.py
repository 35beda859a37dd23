"""A writer and a splittable reader for web archives (WARC 1.1) with one gzip member per record.

Gzip has no index, but every member starts with the same three magic bytes. Each task scans its byte range for them,
validates each candidate by decoding it, and reads the records that start in the range, so a single large archive
can be read in parallel. Tasks open archives through ``pyarrow.fs``: on a shared disk, HDFS or an object store.
"""

import math
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfsearch.plans.joins import skew_aware_join, broadcast_if_small
from shelfsearch.plans.scratch import materialize, materialize_with_metric
from shelfsearch.plans.sizing import FULL_TASK_BYTES, MIN_TASK_BYTES
from shelfsearch.sources.files import SharedPath

GZIP_MAGIC = b"\x1f\x8b\x08"
DAMAGED = "damaged"
# The standard WARC profile for a revisit record whose payload is identical to the original's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps the reader's output columns to the WARC headers they come from.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "page-id",
}
_RECORD_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "length": pa.int64()}
    | dict.fromkeys(_HEADER_COLUMNS, pa.string())
    | {"payload": pa.binary()}
)
_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/"
_GZIP_WINDOW = 31
# Deflate's uncompressed blocks are shorter than this, so an archive nested in a payload stops decoding before then.
_STORED_BLOCK_BYTES = 2**16
# A candidate record is rejected if its headers have not ended after this many bytes.
_MAX_HEAD_BYTES = 2**24
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:[ \t]*chunked")
_CHUNK_SIZE = re.compile(rb"(?:\A|\r\n)([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_READ_BYTES = 2**20
_INFLATE_BYTES = 2**13
_BATCH_BYTES = 4 * 2**20


def write_warc(
    pages: DataFrame, output_dir: str, min_revisit_bytes: int = 100, level: int = 3
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new ``output_dir`` and return ``(path, size)`` per file.

    The payload is the UTF-8 encoded HTML, or empty for null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id is written as a response and the others as revisits that refer to it.
    Null ids sort last, and ties are broken by record id. Identical rows produce identical records. The header for a
    null id or URL is omitted, and whitespace and control characters in URLs are percent-encoded. Empty input
    writes no files.

    Each task commits its file by renaming it once complete, so retries never produce duplicate records.
    """
    if SharedPath(pages.sparkSession, output_dir).names():
        raise FileExistsError(f"{output_dir} is not empty.")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        members = (
            zlib.compress(_serialize_record(date, **row), level, _GZIP_WINDOW)
            for row in rows
        )
        if first := next(members, None):
            name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
            size = _write_archive(output_dir, name, chain([first], members))
            yield pa.record_batch({"path": [f"{output_dir}/{name}"], "size": [size]})

    return materialize(
        _with_revisit_refs(pages, min_revisit_bytes).mapInArrow(
            write_partition, "path string, size long"
        )
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``(path, size)`` for every ``.warc.gz`` file under ``input_dir``."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(input_dir)
    )
    return files.select("path", F.col("length").alias("size"))


def read_warc(archives: DataFrame, split_bytes: int | None = None) -> DataFrame:
    """Read every record in ``archives``, given as ``(path, size)``, exactly once regardless of ``split_bytes``.

    The columns are ``path``, the member's ``offset`` and ``length``, ``record_type``, ``record_id``, ``refers_to``,
    ``url``, ``date``, ``page_id`` and the ``payload`` without HTTP headers or chunk framing. Missing headers are null.
    Each corrupt byte range becomes a row of type ``damaged``, and reading resumes at the next valid member.
    """
    archives, total_bytes = materialize_with_metric(
        archives.select("path", "size").where(F.col("size") > 0), F.sum("size")
    )
    if split_bytes is None:
        bytes_per_task = total_bytes // (
            4 * archives.sparkSession.sparkContext.defaultParallelism
        )
        split_bytes = min(FULL_TASK_BYTES, max(MIN_TASK_BYTES, bytes_per_task))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            filesystem, path = _file_system(split["path"])
            with filesystem.open_input_file(path) as file:
                members = _Archive(file).members_of(
                    split["start"], split["start"] + split_bytes
                )
                yield from _record_batches(split["path"], members)

    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes))
    n_tasks = max(1, math.ceil(total_bytes / max(split_bytes, MIN_TASK_BYTES)))
    splits = archives.select(
        "path", F.explode(starts).alias("start")
    ).repartitionByRange(n_tasks, "path", "start")
    records = splits.mapInArrow(read_splits, from_arrow_schema(_RECORD_SCHEMA))
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the response it refers to, and add its page id as ``original_page_id``.

    These columns are null for a revisit whose response is missing from ``records``.
    """
    records = materialize(records)
    referenced_ids = records.select(F.col("refers_to").alias("record_id")).distinct()
    responses = records.where(F.col("record_type") == "response")
    originals = (
        responses.join(broadcast_if_small(referenced_ids), "record_id", "left_semi")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.min(F.struct("page_id", *columns)).alias("original"))
    )
    is_revisit = F.col("record_type") == "revisit"
    resolved = {
        name: F.when(is_revisit, F.col("original")[name]).otherwise(F.col(name))
        for name in columns
    }
    joined = skew_aware_join(
        records, originals, "refers_to", spread_by="record_id", how="left"
    ).withColumns(resolved)
    return joined.select(
        *records.columns,
        F.when(is_revisit, F.col("original.page_id")).alias("original_page_id"),
    )


def _with_revisit_refs(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build each page's record fields, setting ``refers_to`` on duplicates. Aggregates digests, not payloads."""
    rows = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    record_uuid = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    rows = rows.withColumn("record_id", record_uuid)
    first_record_id = F.min(F.struct(F.isnull("page_id"), "page_id", "record_id"))[
        "record_id"
    ]
    originals = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_record_id.alias("original"), F.count("*").alias("n_pages"))
        .where(F.col("n_pages") > 1)
    )
    joined = skew_aware_join(
        rows, originals, "digest", spread_by="record_id", how="left"
    )
    return joined.select(
        *rows.columns, F.nullif("original", "record_id").alias("refers_to")
    )


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    record_id: str,
    refers_to: str | None,
) -> bytes:
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_headers.encode() + _BLANK_LINE + (b"" if refers_to else payload)
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": refers_to and REVISIT_PROFILE,
        "WARC-Refers-To": refers_to,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _file_system(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(_arrow_uri(location))


def _arrow_uri(location: str) -> str:
    """Convert a Spark path for PyArrow. Spark leaves URIs unescaped and uses ``s3a`` or ``s3n`` instead of ``s3``."""
    return (
        location
        if location.startswith("/")
        else quote(re.sub("^s3[an]:", "s3:", location), safe="/:@")
    )


def _write_archive(output_dir: str, name: str, members: Iterable[bytes]) -> int:
    filesystem, path = _file_system(output_dir)
    filesystem.create_dir(path)
    temp_path = f"{path}/.draft-{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_READ_BYTES
    ) as file:
        size = sum(map(file.write, members))
    filesystem.move(temp_path, f"{path}/{name}")
    return size


class _Member(NamedTuple):
    """A decoded record and its byte range in the archive. Header names are lowercased."""

    start: int
    end: int
    headers: dict[str, str]
    payload: bytes | None


class _Archive:
    """A buffered reader for the gzip members of an open WARC file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._buffer, self._buffered_from = b"", 0

    def members_of(self, start: int, stop: int) -> Iterator[_Member]:
        """Yield members from the first verified boundary in this split up to the first one at or after ``stop``.

        Adjacent splits run the same check on the same bytes, so they agree on the boundary between them.
        """
        offset = (
            0
            if start == 0
            else next(
                filter(self._is_boundary, self._candidates(start, stop)), self._size
            )
        )
        while offset < self._size and not (
            offset >= stop and self._is_boundary(offset)
        ):
            member = self._decode(offset) or self._damage(offset)
            yield member
            offset = member.end

    def _read(self, offset: int, length: int) -> bytes:
        buffer_pos = offset - self._buffered_from
        if buffer_pos < 0 or buffer_pos + min(length, self._size - offset) > len(
            self._buffer
        ):
            self._buffer, self._buffered_from, buffer_pos = (
                self._file.read_at(_READ_BYTES, offset),
                offset,
                0,
            )
        return self._buffer[buffer_pos : buffer_pos + length]

    def _candidates(self, start: int, stop: int) -> Iterator[int]:
        for offset in range(start, min(stop, self._size), _INFLATE_BYTES):
            chunk = self._read(
                offset, min(_INFLATE_BYTES, stop - offset) + len(GZIP_MAGIC) - 1
            )
            yield from (
                offset + match.start() for match in re.finditer(GZIP_MAGIC, chunk)
            )

    def _is_boundary(self, offset: int) -> bool:
        """Check that consecutive valid members run from ``offset`` to EOF, or further than a nested archive could."""
        min_end = min(self._size, offset + _STORED_BLOCK_BYTES)
        while offset < min_end and (member := self._decode(offset)):
            offset = member.end
        return offset >= min_end

    def _damage(self, offset: int) -> _Member:
        end = next(
            filter(self._decode, self._candidates(offset + 1, self._size)), self._size
        )
        return _Member(offset, end, {"warc-type": DAMAGED}, None)

    def _decode(self, offset: int) -> _Member | None:
        """Decode the member at ``offset``, or return None unless it has a valid checksum and exactly one record.

        Headers are parsed first, so decompression can stop as soon as the content exceeds the declared length.
        """
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        content = bytearray()
        end = offset
        headers = None
        block_start = 0
        expected_size = _MAX_HEAD_BYTES
        while not decompressor.eof:
            chunk = self._read(end, _INFLATE_BYTES)
            search_start = max(0, len(content) - len(_BLANK_LINE))
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                return None
            if (
                headers is None
                and (header_end := content.find(_BLANK_LINE, search_start)) >= 0
            ):
                headers = _parse_headers(content[:header_end])
                block_start = header_end + len(_BLANK_LINE)
                if not re.fullmatch("[0-9]{1,20}", headers.get("content-length", "")):
                    return None
                expected_size = (
                    block_start + int(headers["content-length"]) + len(_BLANK_LINE)
                )
            if len(content) > expected_size:
                return None
            end += len(chunk) - len(decompressor.unused_data)

        if (
            headers is None
            or len(content) < expected_size
            or not content.endswith(_BLANK_LINE)
        ):
            return None
        block = bytes(memoryview(content)[block_start : -len(_BLANK_LINE)])
        is_http = headers.get("content-type", "").startswith("application/http")
        return _Member(
            offset, end, headers, _extract_http_body(block) if is_http else block
        )


def _parse_headers(raw_headers: bytearray) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines[1:])
    }


def _extract_http_body(message: bytes) -> bytes:
    """Return the dechunked body, falling back to the raw body because some crawlers dechunk but keep the header."""
    raw_headers, _, body = message.partition(_BLANK_LINE)
    if _CHUNKED.search(raw_headers):
        chunks, offset = [], 0
        while size_match := _CHUNK_SIZE.match(body, offset):
            offset = size_match.end() + int(size_match[1], 16)
            if offset == size_match.end():
                return b"".join(chunks)
            chunks.append(body[size_match.end() : offset])
    return body


def _record_batches(path: str, members: Iterable[_Member]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for start, end, headers, payload in members:
        fields = {column: headers.get(name) for column, name in _HEADER_COLUMNS.items()}
        rows.append(
            {
                "path": path,
                "offset": start,
                "length": end - start,
                "payload": payload,
                **fields,
            }
        )
        n_bytes += end - start + len(payload or b"")
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
