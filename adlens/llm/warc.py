"""Write web pages to WARC archives and read them back.

A long response is stored as a first segment and continuation records, which may span multiple files. The reader groups
segments by origin record, sorts them by segment number, verifies that none is missing and that they add up to the
declared length, and then decodes the chunked transfer encoding. Unsegmented records are never shuffled.
"""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from adlens.distributed.joins import SaltedJoin
from adlens.functions.frames import aggregate
from adlens.llm import warc_format
from adlens.llm.tasks import checkpoint, add_package_to_worker_path, map_text_batches
from adlens.llm.warc_format import MalformedRecordError
from adlens.warehouse.folder import HadoopDirectory

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INTEGER_PATTERN = re.compile(r"-?[0-9]{1,64}")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")

# Maps output columns to WARC header fields. The page ID is an extension field added by this writer.
_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_SEGMENT_FIELDS = {
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_NUMBER_FIELDS = {"page_id": "page-id", **_SEGMENT_FIELDS}

_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*_TEXT_FIELDS, "file", "error"], pa.string()),
        "page_id": pa.int64(),
        "payload": pa.binary(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    [*_RECORD_SCHEMA, *(pa.field(name, pa.int64()) for name in _SEGMENT_FIELDS)]
)
_BATCH_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    path: str,
    revisit_bytes: int = 1000,
    segment_bytes: int = 1 << 20,
    chunk_bytes: int = 1 << 13,
    records_per_file: int = 10_000,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to a new directory of archives, gzipping each record.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest ID is written as a
    response and the others as revisits of it. Responses larger than ``segment_bytes`` are segmented. Spark commits the
    files, so a failed task leaves no partial output.

    Null HTML becomes an empty payload. A null ID or URL is omitted from the record, and a row without an ID is always
    a response. Whitespace and control characters in URLs are percent-encoded. Duplicate rows are all written, and
    extra columns are ignored. Empty input produces an archive with no records.
    """
    if not 0 < segment_bytes <= 8 << 20 or chunk_bytes < 1:
        raise ValueError("Segments must hold up to 8 MB, and chunks at least a byte.")
    pages = pages.selectExpr(
        "bigint(page_id)", "string(url)", "binary(coalesce(html, '')) AS payload"
    )
    pages = pages.withColumn("content_key", F.unhex(F.sha2("payload", 256)))
    eligible = checkpoint(
        pages.where(F.length("payload") >= revisit_bytes).select(
            "page_id", "content_key"
        )
    )
    originals = aggregate(
        eligible, ["content_key"], "max(page_id) AS original_id", "count(*) AS copies"
    )
    revisits = SaltedJoin(eligible, ["content_key"]).join(
        originals.where("copies > 1").drop("copies")
    )
    revisits = checkpoint(revisits.where("page_id < original_id").distinct())

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _WarcWriter(date, segment_bytes, chunk_bytes)
    pages = pages.join(revisits, ["page_id", "content_key"], "left")
    members = map_text_batches(pages, writer.members, "member binary", column="payload")
    # The text writer copies bytes verbatim and appends a line separator to each row. A gzip member under 16 MB ends in
    # a zero byte, so each row omits that byte and the NUL separator restores it.
    members.selectExpr("string(member)").write.option(
        "maxRecordsPerFile", records_per_file
    ).text(path, "none", "\0")
    output_dir = HadoopDirectory(pages.sparkSession, path)
    for name in output_dir.list("."):
        if name.endswith(".txt"):
            output_dir.move(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives at ``path`` as one row per record, reassembling segmented records.

    The columns are ``record_id``, ``record_type``, ``url``, ``date``, ``content_type``, ``stated_digest``,
    ``refers_to`` (a record ID), ``file``, ``error``, ``page_id`` and ``payload``. The payload is the decoded body for
    an HTTP response, null for a revisit, and the raw content block for any other record.

    Corrupt data is never dropped silently: a malformed record or the unreadable remainder of a file yields a row with
    an ``error`` and no payload. Continuation records are deduplicated. Each task holds one file in memory at a time.
    """
    add_package_to_worker_path(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def read_unsegmented(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (
                _decode_payload(row)
                for row in _parse_archives(batches)
                if row.get("segment") is None
            ),
            _RECORD_SCHEMA,
        )

    def read_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (row for row in _parse_archives(batches) if row.get("segment") is not None),
            _SEGMENT_SCHEMA,
        )

    def reassemble_records(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            lambda row: row["record_id"],
        )
        return _to_record_batches(
            (
                record
                for _, segments in groups
                for record in _reassemble_segments(segments)
            ),
            _RECORD_SCHEMA,
        )

    return files.mapInArrow(
        read_unsegmented, from_arrow_schema(_RECORD_SCHEMA)
    ).unionByName(
        files.mapInArrow(read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
        .repartition("record_id")
        .sortWithinPartitions("record_id", "segment")
        .mapInArrow(reassemble_records, from_arrow_schema(_RECORD_SCHEMA))
    )


@dataclass(frozen=True)
class _WarcWriter:
    date: str
    segment_bytes: int
    chunk_bytes: int

    def members(self, pages: pa.RecordBatch) -> pa.RecordBatch:
        records = (
            record for page in pages.to_pylist() for record in self._records(**page)
        )
        return pa.record_batch(
            {
                "member": [
                    zlib.compress(record, level=1, wbits=31)[:-1] for record in records
                ]
            }
        )

    def _records(
        self,
        content_key: bytes,
        page_id: int | None,
        url: str | None,
        payload: bytes,
        original_id: int | None,
    ) -> Iterator[bytes]:
        record_id = _make_record_id(content_key, (url,) if page_id is None else page_id)
        capture = {
            "WARC-Date": self.date,
            "WARC-Target-URI": url and _UNSAFE_IN_URI.sub(lambda m: quote(m[0]), url),
        }
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            **capture,
            "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
            "Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        if original_id is not None:
            refers_to = _make_record_id(content_key, original_id)
            fields |= {
                "WARC-Type": "revisit",
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": refers_to,
            }
            yield warc_format.format_record(
                fields, warc_format.format_response(None, self.chunk_bytes)
            )
            return

        block = warc_format.format_response(payload, self.chunk_bytes)
        starts = range(0, len(block), self.segment_bytes)
        for segment_number, start in enumerate(starts, start=1):
            if segment_number > 1:
                fields = {
                    "WARC-Type": "continuation",
                    "WARC-Record-ID": _make_record_id(
                        record_id.encode(), segment_number
                    ),
                    **capture,
                    "WARC-Segment-Origin-ID": record_id,
                    "WARC-Segment-Total-Length": (
                        len(block) if segment_number == len(starts) else None
                    ),
                }
            fields["WARC-Segment-Number"] = segment_number if len(starts) > 1 else None
            yield warc_format.format_record(
                fields, block[start : start + self.segment_bytes]
            )


def _make_record_id(content: bytes, name: object) -> str:
    """Derive a deterministic record ID from content, so a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{content.hex()}/{name}').urn}>"


def _parse_archives(file_batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield one row per stored record, with its block as the payload. Continuations use their origin record's ID."""
    for batch in file_batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            try:
                for fields, block in warc_format.parse_records(content.as_py()):
                    yield _record_to_row(fields, block) | {"file": path}
            except (ValueError, EOFError, OSError, zlib.error) as exc:
                yield {"file": path, "error": f"unreadable archive: {exc}"}


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    row = {column: fields.get(name) for column, name in _TEXT_FIELDS.items()}
    numbers = {}
    for column, name in _NUMBER_FIELDS.items():
        if name in fields:
            if (
                not _INTEGER_PATTERN.fullmatch(fields[name])
                or not -(1 << 63) <= int(fields[name]) < 1 << 63
            ):
                return row | {"error": f"{name} is no 64-bit number"}
            numbers[column] = int(fields[name])
    return (
        row
        | numbers
        | {
            "record_id": fields.get("warc-segment-origin-id", row["record_id"]),
            "payload": block,
        }
    )


def _reassemble_segments(segments: Iterator[dict]) -> Iterator[dict]:
    """Reassemble sorted segments into a record, emitting it once per stored copy of its first segment."""
    first = last = next(segments)
    blocks, copies, error = [first["payload"]], 1, None
    for segment in segments:
        if segment["segment"] != last["segment"]:
            blocks.append(segment["payload"])
        elif segment["payload"] != last["payload"]:
            error = "conflicting segments"
        copies += segment["segment"] == 1
        last = segment
    block = b"".join(blocks)
    if (
        first["segment"] != 1
        or last["segment"] != len(blocks)
        or last["total_length"] is None
    ):
        error = "missing segment"
    elif last["total_length"] != len(block):
        error = error or "wrong total length"
    record = (
        first | {"payload": None, "error": error}
        if error
        else _decode_payload(first | {"payload": block})
    )
    return (record for _ in range(copies))


def _decode_payload(record: dict) -> dict:
    if record.get("error") or record["record_type"] == "revisit":
        return record | {"payload": None}
    if (
        record["record_type"] != "response"
        or "application/http" not in (record["content_type"] or "").lower()
    ):
        return record
    try:
        return record | {"payload": warc_format.parse_response(record["payload"])}
    except MalformedRecordError as exc:
        return record | {"payload": None, "error": str(exc)}


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload") or b"") + 1024
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
