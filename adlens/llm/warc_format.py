"""Serialize and parse WARC 1.1 (ISO 28500) records and the HTTP responses they contain."""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")


class MalformedRecordError(ValueError):
    """Raised when a WARC record or its HTTP response cannot be parsed."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting null header fields."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            _CRLF,
            _CRLF,
        ]
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for each record in a plain or gzipped archive. Field names are lowercased."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    while line := stream.readline():
        if line.isspace():
            continue
        fields = _read_fields(stream)
        length = fields.get("content-length", "")
        if (
            not line.startswith(b"WARC/")
            or not length.isdecimal()
            or int(length) >= 1 << 31
        ):
            raise MalformedRecordError("no valid record header")
        if len(block := stream.read(int(length))) < int(length):
            raise MalformedRecordError("the archive ends within a record")
        yield fields, block


def format_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Serialize an HTTP response with chunked transfer encoding, or only its header if ``payload`` is None."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if payload is None:
        return header
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(
        [header, *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])]
    )


def parse_response(block: bytes) -> bytes:
    """Return the payload of an HTTP response, stripping any chunk framing, extensions and trailers."""
    stream = io.BytesIO(block)
    if not stream.readline().startswith(b"HTTP/"):
        raise MalformedRecordError("no HTTP status line")
    if (
        not _read_fields(stream)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return stream.read()
    chunks = []
    while size_match := _CHUNK_SIZE.fullmatch(stream.readline()):
        if not (length := int(size_match[1], 16)):
            return b"".join(chunks)
        chunks.append(stream.read(length))
        if stream.readline() not in (_CRLF, b"\n"):
            break
    raise MalformedRecordError("broken chunk framing")


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to the first empty line. A line starting with whitespace continues the previous field."""
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields
