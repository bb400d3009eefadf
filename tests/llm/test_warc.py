"""Tests for writing and reading WARC archives. The corrupt archives are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermill.llm.warc import (
    list_archives,
    parse_page_id,
    read_archives,
    write_archives,
)
from ordermill.llm.warc_format import compute_digest_label, encode_record, read_records
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, table

PAGE_SCHEMA = "page_id long, url string, html string"


def record(payload: bytes, **headers: str) -> bytes:
    return encode_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": compute_digest_label(payload)}
        | headers,
        payload,
        6,
    )


def replace_in_gzip_member(member: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member).replace(old, new))


def test_round_trip_preserves_payloads_and_stores_duplicates_as_revisits(
    spark, tmp_path, as_if_large
):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    expected = [
        *(
            (page_id, "http://a/", large_html, "revisit", 90)
            for page_id in (None, -1, *range(10, 40))
        ),
        *[(90, "http://a/", large_html, "response", None)] * 2,
        (1, "http://a/", small_html, "response", None),
        (2, "http://a/", small_html, "response", None),
        (3, None, None, "response", None),
        (4, "http://a/ä b\r\nWARC-Type: forged", warc_like_html, "response", None),
        (5, "http://a/", generate_text(400_000), "response", None),
    ]
    archive_dir = tmp_path / "100% archives"
    pages_df = with_conflicting_columns(
        table(spark, PAGE_SCHEMA, [row[:3] for row in expected])
    )
    assert write_archives(pages_df, str(archive_dir)).agg(F.sum("records")).first()[
        0
    ] == len(expected)

    records_df = read_archives(list_archives(spark, str(archive_dir)))
    id_columns = [parse_page_id(col(name)) for name in ("record_id", "refers_to")]
    assert_same_rows(
        records_df.select(
            *id_columns,
            "record_type",
            "payload_bytes",
            "payload_digest",
            "payload",
            "problem",
        ),
        [
            (
                page_id,
                original_id,
                record_type,
                len(body),
                hashlib.sha1(body).hexdigest(),
                b"" if original_id else body,
                None,
            )
            for page_id, _, html, record_type, original_id in expected
            for body in [(html or "").encode()]
        ],
    )
    expected_urls = [
        ("about:blank",),
        ("http://a/",),
        ("http://a/ä%20b%0D%0AWARC-Type:%20forged",),
    ]
    assert collect_sorted_rows(records_df.select("url").distinct()) == expected_urls
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in archive_dir.iterdir()
    )


def test_empty_input_writes_no_files_and_non_empty_directory_is_rejected(
    spark, tmp_path
):
    assert (
        read_archives(
            write_archives(table(spark, PAGE_SCHEMA, []), str(tmp_path))
        ).count()
        == 0
    )
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_archives(table(spark, PAGE_SCHEMA, []), str(tmp_path))


@pytest.mark.parametrize(
    ("member", "problem"),
    [
        (
            replace_in_gzip_member(record(b"body"), b"body", b"bodx"),
            "block digest differs",
        ),
        (
            record(b"body", **{"WARC-Payload-Digest": compute_digest_label(b"other")}),
            "payload digest differs",
        ),
        (
            replace_in_gzip_member(record(b"body"), b"Length: 4", b"Length: 3"),
            "content length differs",
        ),
        (
            replace_in_gzip_member(
                record(b"body"), b"Length: 4", b"Length: 999999999999"
            ),
            "content length differs",
        ),
        (
            replace_in_gzip_member(record(b"body"), b"Length: 4", b"Length: -4"),
            "no content length",
        ),
        (
            gzip.compress(gzip.decompress(record(b"one") + record(b"two"))),
            "content length differs",
        ),
        (gzip.compress(b"WARC/1.1\r\nCut: off"), "headers do not end"),
        (gzip.compress(b"plain text"), "not a WARC record"),
        (record(b"body")[:-8] + b"bad check", "damaged gzip member"),
        (record(random.Random(9).randbytes(90_000))[:50_000], "damaged gzip member"),
        (b"noise \x1f\x8b\x08 more noise", "damaged gzip member"),
    ],
    ids=range(11),
)
def test_reports_corrupt_record_and_reads_adjacent_records(member, problem):
    first_member = record(b"first")
    records = list(read_records(io.BytesIO(first_member + member + record(b"last"))))
    offsets = [0, len(first_member), len(first_member + member)]
    assert [(rec.offset, rec.problem) for rec in records] == list(
        zip(offsets, [None, problem, None])
    )
    assert (records[0].payload, records[2].payload) == (b"first", b"last")


def test_reads_complete_records_from_truncated_file():
    records = read_records(io.BytesIO(record(b"whole") + record(b"cut")[:-3]))
    assert [(rec.payload, rec.problem) for rec in records] == [
        (b"whole", None),
        (None, "damaged gzip member"),
    ]
    assert list(read_records(io.BytesIO())) == []


def test_parses_record_with_alternative_header_conventions():
    block = b"HTTP/1.0 200 OK\r\nServer: toy\r\n\r\nhello"
    header = (
        "WARC/1.0\r\nwarc-type: response\r\nNote: folded\r\n\tline\r\nCONTENT-TYPE: application/http\r\n"
        f"WARC-Payload-Digest: SHA-256:{hashlib.sha256(b'hello').hexdigest()}\r\nContent-Length:{len(block)}\r\n\r\n"
    )
    (parsed,) = read_records(
        io.BytesIO(gzip.compress(header.encode() + block + b"\r\n\r\n"))
    )
    assert (parsed.headers["note"], parsed.http_headers, parsed.payload) == (
        "folded line",
        {"server": "toy"},
        b"hello",
    )
    assert parsed.problem is None


def test_reads_records_lazily():
    stream = io.BytesIO(
        record(b"first") + record(random.Random(9).randbytes(2_000_000))
    )
    assert next(read_records(stream)).payload == b"first"
    assert stream.tell() < 100_000
