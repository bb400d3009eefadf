"""Read and write WARC web archives, streaming records with one file per task."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, regexp_extract, sha2, when

from ordermill.functions.text import column_named
from ordermill.llm.columns import null_to_empty
from ordermill.llm.tasks import map_partitions
from ordermill.llm.warc_format import (
    Record,
    compute_digest_label,
    encode_record,
    sha1_label_to_hex,
    read_records,
)
from ordermill.operators.joins import Lookup
from ordermill.sources.scratch import materialize, materialize_with_metrics
from ordermill.sources.storage import Storage

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_HEADER_CHARS = re.compile(r"[\s\x00-\x1f\x7f]")
_OUTPUT_HEADERS = (
    "warc-record-id",
    "warc-type",
    "warc-target-uri",
    "warc-date",
    "warc-refers-to",
)
_RECORD_SCHEMA = (
    "path string, offset long, record_id string, record_type string, url string, date string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary, problem string"
)
_WRITE_BUFFER_BYTES = 1024 * 1024


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 1000,
    fetched_at: dt.datetime | None = None,
    compression: int = 6,
) -> DataFrame:
    """Write one record per page to an empty ``output_dir`` and return each file's ``path``, ``records`` and ``bytes``.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the highest id is written as a response record and the rest as revisit records that refer to it.
    Each record id ends with its page id. Files become visible only when complete, and a retried task overwrites
    its own file.

    Null HTML becomes an empty payload, and long HTML is not truncated. Null URLs are written as ``about:blank``,
    and whitespace in URLs is percent-encoded. Null ids sort lowest. Duplicate rows each get a record, and all rows
    tied for the highest id are responses. Empty input writes no files. Other columns are ignored.
    """
    storage = Storage(pages.sparkSession, output_dir)
    if storage.names_in(output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    storage.make_folder(output_dir)
    payload = null_to_empty(column_named(html_column)).cast("binary")
    rows = pages.select(
        column_named(id_column).cast("long"),
        column_named(url_column),
        payload,
        sha2(payload, 256),
    )
    rows = rows.toDF("page_id", "url", "payload", "content")
    original_id = F.max(when(length("payload") >= min_revisit_bytes, col("page_id")))
    payload_stats = rows.groupBy("content").agg(
        original_id.alias("original_id"), count("*").alias("pages")
    )
    joined = Lookup(
        payload_stats.filter(col("pages") > 1), ["content"], "pages"
    ).join_onto(rows, "left")
    warc_date = (
        (fetched_at or dt.datetime.now())
        .astimezone(dt.timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _ArchiveWriter(
        storage.qualified(output_dir), uuid.uuid4().hex, warc_date, compression
    )
    records = joined.select("page_id", "url", "payload", "original_id")
    return materialize(
        map_partitions(
            records, writer.write_file, "path string, records long, bytes long"
        )
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc.gz`` file under ``input_dir``."""
    files = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select("path")


def read_archives(files: DataFrame, *, with_payload: bool = True) -> DataFrame:
    """Read the archive at each ``path`` in ``files`` into one row per record, validating lengths and digests.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload, which for a revisit record is
    the original payload. Records that fail validation are returned with the error in ``problem``, and reading
    continues. If ``with_payload`` is false, payloads are still read and validated but are returned as null.

    Null paths are skipped and duplicate paths are read once. Empty files or empty input produce no rows.
    """
    paths, metrics = materialize_with_metrics(
        files.select("path").dropna().distinct(), files=count("*")
    )

    def read_files(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (path,) in rows:
            filesystem, file_path = _resolve_path(path)
            with filesystem.open_input_file(file_path) as file:
                for record in read_records(file):
                    payload = record.payload if with_payload else None
                    header_values = map(record.headers.get, _OUTPUT_HEADERS)
                    yield path, record.offset, *header_values, *_get_original_payload_info(
                        record
                    ), payload, record.problem

    return map_partitions(
        paths.repartitionByRange(max(metrics["files"], 1), "path"),
        read_files,
        _RECORD_SCHEMA,
    )


@dataclass(frozen=True)
class _ArchiveWriter:
    folder: str
    crawl: str
    date: str
    compression: int

    def write_file(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        first_row = next(rows, None)
        if first_row is None:
            return
        task_context = TaskContext.get()
        filename = f"part-{task_context.partitionId():06d}.warc.gz"
        filesystem, output_dir = _resolve_path(self.folder)
        temp_path = f"{output_dir}/.{filename}.{task_context.taskAttemptId()}"
        record_count = bytes_written = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
        ) as file:
            for record_count, row in enumerate(chain([first_row], rows), 1):
                bytes_written += file.write(self._record(*row))
        filesystem.move(temp_path, f"{output_dir}/{filename}")
        yield f"{self.folder}/{filename}", record_count, bytes_written

    def _record(
        self,
        page_id: int | None,
        url: str | None,
        payload: bytes,
        original_id: int | None,
    ) -> bytes:
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": self._record_id(page_id),
            "WARC-Date": self.date,
            "WARC-Target-URI": _INVALID_HEADER_CHARS.sub(
                lambda match: quote(match[0]), url or "about:blank"
            ),
            "WARC-Payload-Digest": compute_digest_label(payload),
            "Content-Type": "application/http; msgtype=response",
        }
        http_headers = (
            b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
            % len(payload)
        )
        if original_id in (None, page_id):
            return encode_record(headers, http_headers + payload, self.compression)
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": self._record_id(original_id),
        }
        return encode_record(headers | revisit_headers, http_headers, self.compression)

    def _record_id(self, page_id: int | None) -> str:
        return (
            f"<{uuid.uuid4().urn}>"
            if page_id is None
            else f"<urn:x-page:{self.crawl}:{page_id}>"
        )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by ``write_archives``. Return null for any other id."""
    return regexp_extract(record_id, r"\A<urn:x-page:\w+:(-?[0-9]+)>\z", 1).try_cast(
        "long"
    )


def _get_original_payload_info(record: Record) -> tuple[int | None, str | None]:
    if record.payload is None:
        return None, None
    if record.headers.get("warc-type") != "revisit":
        return len(record.payload), hashlib.sha1(record.payload).hexdigest()
    length_match = re.fullmatch(
        "[0-9]{1,18}", record.http_headers.get("content-length", "")
    )
    return length_match and int(length_match[0]), sha1_label_to_hex(
        record.headers.get("warc-payload-digest", "")
    )


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Spark-style path to a PyArrow filesystem and a path within it."""
    scheme, host, fs_path = re.fullmatch(
        r"(?s)(?:(\w+):(?://([^/]*))?)?(.*)", path
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), fs_path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host or ''}{quote(fs_path)}"
    )
