"""Encode and stream WARC records (ISO 28500) in bounded memory, with one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_CHUNK_BYTES = 16 * 1024
_MAX_HEADER_BYTES = 16 * 1024 * 1024
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A parsed WARC record. Header names are lowercase, and ``problem`` is None if the record is valid."""

    offset: int
    headers: Mapping[str, str]
    http_headers: Mapping[str, str]
    payload: bytes | None
    problem: str | None


class _MalformedRecordError(ValueError):
    """Raised when a valid gzip member does not contain exactly one WARC record."""


def encode_record(
    headers: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a gzip member, adding the content length and block digest headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": compute_digest_label(block),
        "Content-Length": len(block),
    }
    header_bytes = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    ).encode()
    return gzip.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]),
        compression_level,
        mtime=0,
    )


def compute_digest_label(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def sha1_label_to_hex(label: str) -> str | None:
    """Convert a base32 or base16 SHA-1 label to lowercase hex. Return None if it is undecodable or not SHA-1."""
    algorithm, _, value = label.partition(":")
    try:
        digest = (
            bytes.fromhex(value)
            if len(value) == 40
            else base64.b32decode(value, casefold=True)
        )
    except ValueError:
        return None
    return digest.hex() if algorithm.lower() in ("sha1", "sha-1") else None


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield records from a seekable file. Each corrupt region is reported once, and reading resumes after it."""
    offset = 0
    file_size = file.seek(0, io.SEEK_END)
    in_corrupt_region = False
    file.seek(0)
    unread = b""
    while offset < file_size:
        member = _GzipMemberReader(file, unread)
        try:
            record = _read_member(io.BufferedReader(member, _CHUNK_BYTES), offset)
        except (zlib.error, EOFError):
            if not in_corrupt_region:
                yield Record(offset, {}, {}, None, "damaged gzip member")
            offset, unread, in_corrupt_region = (
                _seek_member(file, offset + 1),
                b"",
                True,
            )
        else:
            yield record
            unread, in_corrupt_region = member.unread, False
            offset = file.tell() - len(unread)


class _GzipMemberReader(io.RawIOBase):
    """A raw stream that decompresses the next gzip member on demand."""

    def __init__(self, file: BinaryIO, unread: bytes):
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self.unread = unread

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and not self._inflater.eof:
            compressed = self.unread or self._file.read(_CHUNK_BYTES)
            content = self._inflater.decompress(compressed, len(buffer))
            self.unread = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            if not compressed and not content:
                raise EOFError("the file ends inside a gzip member")
        buffer[: len(content)] = content
        return len(content)


def _seek_member(file: BinaryIO, start: int) -> int:
    """Seek to the next gzip magic number, or to EOF if there is none, and return the offset."""
    while True:
        file.seek(start)
        chunk = file.read(_CHUNK_BYTES)
        magic_index = chunk.find(_GZIP_MAGIC)
        if magic_index >= 0 or len(chunk) < _CHUNK_BYTES:
            return file.seek(start + (magic_index if magic_index >= 0 else len(chunk)))
        start += _CHUNK_BYTES - len(_GZIP_MAGIC)


def _read_member(member: io.BufferedReader, offset: int) -> Record:
    headers: dict[str, str] = {}
    try:
        headers = _read_headers(member)
        block = _read_block(member, headers.get("content-length", ""))
    except _MalformedRecordError as error:
        while member.read(_CHUNK_BYTES):
            pass
        return Record(offset, headers, {}, None, str(error))
    http_head, payload = b"", block
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    problem = None
    if not _matches_digest(headers.get("warc-block-digest", ""), block):
        problem = "block digest differs"
    elif has_full_payload and not _matches_digest(
        headers.get("warc-payload-digest", ""), payload
    ):
        problem = "payload digest differs"
    return Record(
        offset, headers, _fields(http_head.split(b"\r\n")[1:]), payload, problem
    )


def _read_headers(member: io.BufferedReader) -> dict[str, str]:
    if not member.readline(_CHUNK_BYTES).startswith(b"WARC/"):
        raise _MalformedRecordError("not a WARC record")
    lines, remaining_bytes = [], _MAX_HEADER_BYTES
    while (line := member.readline(remaining_bytes)) not in (b"\r\n", b"\n"):
        if not line:
            raise _MalformedRecordError("headers do not end")
        lines.append(line)
        remaining_bytes -= len(line)
    return _fields(lines)


def _read_block(member: io.BufferedReader, content_length: str) -> bytes:
    """Read the content block in chunks, so an incorrect Content-Length cannot cause an oversized allocation."""
    if not (
        content_length.isascii()
        and content_length.isdigit()
        and len(content_length) < 20
    ):
        raise _MalformedRecordError("no content length")
    chunks, remaining_bytes = [], int(content_length)
    while remaining_bytes and (
        chunk := member.read(min(remaining_bytes, 64 * _CHUNK_BYTES))
    ):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    if member.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise _MalformedRecordError("content length differs")
    return b"".join(chunks)


def _fields(lines: list[bytes]) -> dict[str, str]:
    """Parse header lines into a dict keyed by lowercase name, unfolding indented continuation lines."""
    fields, name = {}, None
    for line in (raw.decode(errors="replace") for raw in lines):
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def _matches_digest(label: str, content: bytes) -> bool:
    """Check ``content`` against a digest label. A missing label or an unsupported algorithm passes the check."""
    algorithm, _, expected = label.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    return expected.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
