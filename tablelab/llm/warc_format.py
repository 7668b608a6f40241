"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

HTTP_RESPONSE = "application/http; msgtype=response"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 4
_READ_BYTES = 2**20
_BLANK_LINE = b"\r\n\r\n"
_DEFAULT_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
_FRAMING_HEADERS = (b"content-length:", b"transfer-encoding:")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNKED_ENCODING_PATTERN = re.compile(rb"(?im)^transfer-encoding:.*\bchunked")
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")


def pack_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record, omitting None fields and adding the block length and digest."""
    fields = {
        **{name: value for name, value in fields.items() if value is not None},
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, _GZIP_LEVEL, mtime=0
    )


def unpack_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (with lowercase names) and content block.

    The file may be gzipped or uncompressed, and only one record is held in memory at a time.
    Raises if a record is truncated or malformed.
    """
    stream = io.BufferedReader(file, _READ_BYTES)
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot start with {version[:40]!r}.")
        fields = _read_fields(stream)
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"The record {fields.get('warc-record-id')} has the wrong length."
            )
        yield fields, block


def is_http(content_type: str | None) -> bool:
    """Return whether a record's content type indicates an HTTP message."""
    return (content_type or "").startswith("application/http")


def http_head(original_headers: bytes | None, payload: bytes | None) -> bytes:
    """Return the original or default HTTP headers, setting Content-Length for a known payload."""
    lines = (original_headers or _DEFAULT_HTTP_HEADERS).splitlines()
    if payload is not None:
        lines = [
            line
            for line in lines
            if line and not line.lower().startswith(_FRAMING_HEADERS)
        ]
        lines.append(b"Content-Length: %d" % len(payload))
    return b"\r\n".join(lines) + _BLANK_LINE


def extract_http_headers(fields: Mapping[str, str], block: bytes) -> bytes | None:
    """Return a record's HTTP status line and headers, or None for a non-HTTP record."""
    if not is_http(fields.get("content-type")):
        return None
    return block[: _HEADER_END_PATTERN.search(block).start()]


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return a response record's payload, stripping any HTTP headers and chunked encoding."""
    if not is_http(fields.get("content-type")):
        return block
    headers, body = _HEADER_END_PATTERN.split(block, maxsplit=1)
    return (
        _decode_chunked_body(body)
        if _CHUNKED_ENCODING_PATTERN.search(headers)
        else body
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body if needed. Some crawlers store it decoded but keep the old headers."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        size = int(size_match[1], 16)
        offset = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : offset])
        if not size:
            break
    return b"".join(chunks) if chunks else body


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields
