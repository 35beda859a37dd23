"""Tests for WARC round trips and reading each record once at any split size. Corrupt inputs are intentional."""

import gzip
import random
import tracemalloc
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfsearch.llm import queries, warc
from shelfsearch.llm.warc import (
    GZIP_MAGIC,
    list_archives,
    read_warc,
    resolve_revisits,
    write_warc,
)
from tests import samples
from tests.support import assert_matches_sql, assert_rows, data_dir

PAGES_SCHEMA = "page_id long, url string, html string"


def make_gzip_member(payload, level=6):
    warc_header = f"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return gzip.compress(warc_header + payload + b"\r\n\r\n", level)


def read(spark, archive_dir, members, split_bytes):
    (archive_dir / "crawl 1%20.warc.gz").write_bytes(b"".join(members))
    return read_warc(list_archives(spark, str(archive_dir)), split_bytes).select(
        "offset", "record_type", "payload"
    )


def test_sample_data_round_trip_matches_sql(spark):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(
        queries.warc_round_trip(spark, input_dir), queries.ARCHIVED_PAGES_SQL, input_dir
    )


def test_revisit_records_require_at_least_100_payload_bytes(
    spark, tmp_path, no_broadcasts
):
    html_bodies = [
        None,
        "",
        "x" * 99,
        "é" * 50,
        "\r\n\r\nWARC/1.1\r\n" * 20,
        "long " * 500_000,
    ] * 2 + ["hot" * 40] * 1000
    samples.write_rows(
        tmp_path / "pages.parquet",
        PAGES_SCHEMA,
        [(-n, f"http://a/{n}", html) for n, html in enumerate(html_bodies)],
    )
    assert_matches_sql(
        queries.warc_round_trip(spark, str(tmp_path)),
        queries.ARCHIVED_PAGES_SQL,
        str(tmp_path),
    )


def test_round_trips_edge_case_rows(spark, tmp_path):
    html = "<p>same</p>" * 10
    rows = [
        (2, "http://a/\r\nWARC-Type: x", html),
        (None, None, html),
        (1, "u", html),
        (1, "u", html),
    ]
    pages = samples.make_df(spark, PAGES_SCHEMA, rows).withColumns(
        dict.fromkeys(["payload", "digest", "original"], F.lit(1))
    )
    records = resolve_revisits(read_warc(write_warc(pages, str(tmp_path / "out"))))
    expected = [
        (2, "http://a/%0D%0AWARC-Type:%20x", "revisit", 1),
        (None, None, "revisit", 1),
    ]
    expected += [(1, "u", "response", None)] * 2
    actual = records.select(
        "page_id", "url", "record_type", "original_page_id", "payload"
    )
    assert_rows(actual, [(*row, html.encode()) for row in expected])

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "out").iterdir()
    )
    assert (decompressed.count(b"WARC/1.1\r\n"), decompressed.count(html.encode())) == (
        4,
        2,
    )
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path / "out"))


@pytest.mark.parametrize("split_bytes", [101, 4096, 70_000, 10**9])
def test_nested_archive_is_not_parsed_as_records(spark, tmp_path, split_bytes):
    rng = random.Random(6)
    nested_members = [make_gzip_member(rng.randbytes(3000)) for _ in range(40)]
    payloads = [
        b"",
        GZIP_MAGIC * 50,
        b"".join(nested_members),
        *(rng.randbytes(900) for _ in range(100)),
        nested_members[0],
    ]
    members = [make_gzip_member(payload, level=0) for payload in payloads]
    offsets = accumulate(map(len, members), initial=0)
    expected = [
        (offset, "resource", payload) for offset, payload in zip(offsets, payloads)
    ]
    assert_rows(read(spark, tmp_path, members, split_bytes), expected)


@pytest.mark.parametrize("split_bytes", [1, 64, 10**9])
def test_reports_corrupt_records_and_continues_reading(spark, tmp_path, split_bytes):
    payload_by_segment = {
        b"junk": None,
        make_gzip_member(b"one"): b"one",
        make_gzip_member(b"two"): b"two",
        gzip.compress(b"not a record") + make_gzip_member(b"torn")[:-9]: None,
        make_gzip_member(b"three"): b"three",
        make_gzip_member(b"cut short")[:30]: None,
    }
    offsets = accumulate(map(len, payload_by_segment), initial=0)
    expected = zip(
        offsets,
        (
            "resource" if payload else "damaged"
            for payload in payload_by_segment.values()
        ),
        payload_by_segment.values(),
    )
    assert_rows(read(spark, tmp_path, payload_by_segment, split_bytes), expected)


def test_write_is_idempotent_across_task_failures_and_retries(spark, tmp_path):
    def yield_then_fail():
        yield make_gzip_member(b"one")
        raise InterruptedError

    with pytest.raises(InterruptedError):
        warc._write_archive(str(tmp_path), "part.warc.gz", yield_then_fail())
    for _ in range(2):
        warc._write_archive(
            str(tmp_path),
            "part.warc.gz",
            [make_gzip_member(b"one"), make_gzip_member(b"two")],
        )
    assert_rows(
        read_warc(list_archives(spark, str(tmp_path))).select("payload"),
        [(b"one",), (b"two",)],
    )


def test_handles_empty_input(spark, tmp_path):
    assert resolve_revisits(
        read_warc(write_warc(samples.make_df(spark, PAGES_SCHEMA, []), str(tmp_path)))
    ).isEmpty()


def read_gzip_members(content):
    return list(warc._Archive(pa.BufferReader(content)).members_of(0, len(content)))


@pytest.mark.parametrize(
    "head",
    [
        b"Content-Length: 3\r\n\r\n",
        b"",
        b"Content-Length: " + b"9" * 5000 + b"\r\n\r\n",
    ],
    ids=["longer than announced", "endless headers", "absurd length"],
)
def test_rejects_decompression_bomb_with_bounded_memory(head):
    content = gzip.compress(b"WARC/1.1\r\n" + head + bytes(2**27)) + make_gzip_member(
        b"next"
    )
    tracemalloc.start()
    members = read_gzip_members(content)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [member.payload for member in members] == [None, b"next"]
    assert peak_bytes < 2**26


@pytest.mark.parametrize(
    ("header", "body", "payload"),
    [
        (
            b"Transfer-Encoding: chunked",
            b"2\r\na\n\r\nB;x=y\r\n0\r\n\r\n123456\r\n0\r\n\r\n",
            b"a\n0\r\n\r\n123456",
        ),
        (
            b"transfer-encoding: chunked",
            b"<p>joined already</p>",
            b"<p>joined already</p>",
        ),
        (b"Transfer-Encoding: chunked", b"ff\r\ncut short", b"ff\r\ncut short"),
        (b"Server: plain", b"1\r\na\r\n0\r\n\r\n", b"1\r\na\r\n0\r\n\r\n"),
    ],
)
def test_decodes_chunked_transfer_encoding(header, body, payload):
    block = b"HTTP/1.1 200 OK\r\n" + header + b"\r\n\r\n" + body
    warc_header = (
        b"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n"
        % len(block)
    )
    assert [
        member.payload
        for member in read_gzip_members(
            gzip.compress(warc_header + block + b"\r\n\r\n")
        )
    ] == [payload]


def test_converts_object_store_paths_to_arrow_uris():
    # The bucket and host names are placeholders.
    assert (
        warc._arrow_uri("s3a://example/crawl 1.warc.gz")
        == "s3://example/crawl%201.warc.gz"
    )
    assert warc._arrow_uri("hdfs://example:8020/s3a:") == "hdfs://example:8020/s3a:"
