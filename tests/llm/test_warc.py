"""Tests for WARC round trips and for reading handcrafted or deliberately corrupted archives."""

import gzip
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.functions.frames import create_local_dataframe
from adlens.llm import jobs
from adlens.llm.statements import ARCHIVED_PAYLOADS_SQL
from adlens.llm.warc import read_warc, write_warc
from adlens.llm.warc_format import (
    MalformedRecordError,
    format_record,
    format_response,
    parse_response,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_as_dict

FOLDED_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
CHUNKED = FOLDED_HEADER + b"5;x=1\r\nhello\r\nA\r\n, big\r\nweb\r\n0\r\nT: 1\r\n\r\n"


def make_pages_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3)


def segment(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        "Content-Type": "application/http",
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": f"{origin_id}{segment_number}",
        "WARC-Segment-Origin-ID": origin_id,
    }
    segment_headers = {
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
    }
    return format_record(
        (response_headers if segment_number == 1 else continuation_headers)
        | segment_headers,
        block,
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.binary() | st.lists(st.sampled_from([b"\r\n", b"0"])).map(b"".join),
    st.integers(1, 20),
)
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert parse_response(format_response(payload, chunk_bytes)) == payload


@pytest.mark.parametrize(
    "block",
    [
        CHUNKED[:60],
        CHUNKED.replace(b"5;", b"4;"),
        CHUNKED.replace(b"A\r", b"Z\r"),
        b"text",
    ],
)
def test_rejects_malformed_http_framing(block):
    with pytest.raises(MalformedRecordError):
        parse_response(block)


def test_pages_round_trip_when_segments_span_files(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n0\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        generate_text(0, 8000),
    ]
    texts += ["y" * n for n in range(370, 410)]
    rows = [(n, f"https://example.org/{n}", text) for n, text in enumerate(texts)]
    rows += [
        *[(50, None, generate_text(1, 300))] * 2,
        (None, "https://example.org/a b\r\nWARC-Type: x", generate_text(1, 300)),
    ]
    warc_dir = str(tmp_path / "w")
    write_warc(
        with_conflicting_columns(make_pages_df(spark, rows)),
        warc_dir,
        segment_bytes=500,
        chunk_bytes=77,
        records_per_file=25,
    )

    result_rows = read_warc(spark, warc_dir).collect()
    assert Counter((row.page_id, row.payload) for row in result_rows) == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in rows
    )
    assert {(row.record_type, row.error) for row in result_rows} == {("response", None)}
    edge_case_urls = {row.url for row in result_rows if row.page_id in (None, 50)}
    assert edge_case_urls == {None, "https://example.org/a%20b%0D%0AWARC-Type:%20x"}

    archives = [path.read_bytes() for path in (tmp_path / "w").glob("part-*.warc.gz")]
    assert (
        len(archives) > 4
        and sum(
            gzip.decompress(archive).count(b"Type: continuation")
            for archive in archives
        )
        > 100
    )
    assert all(
        zlib.decompressobj(31).decompress(archive).count(b"WARC-Record-ID") == 1
        for archive in archives
    )


def test_segments_are_reassembled_in_order_and_validated(spark, tmp_path):
    a = CHUNKED[:20]
    b = CHUNKED[20:55]
    c = CHUNKED[55:]
    total_length = len(CHUNKED)
    plain_records = [
        segment("good", 3, c, total_length),
        segment("gap", 1, a),
        segment("short", 1, a),
        segment("good", 2, b),
    ]
    plain_records += [
        segment("clash", 1, a),
        segment("clash", 2, b + c, total_length),
        segment("unfinished", 1, CHUNKED),
    ]
    gzip_records = [
        segment("good", 2, b),
        segment("good", 1, a),
        segment("gap", 3, c, total_length),
        segment("short", 2, b, total_length),
    ]
    gzip_records += [
        segment("headless", 2, CHUNKED, total_length),
        segment("clash", 2, c + b, total_length),
    ]
    gzip_records += [
        format_record({"warc-type": "metadata", "warc-record-id": "note"}, b"as it is")
    ]
    (tmp_path / "one.warc").write_bytes(
        b"".join(plain_records) + segment("cut", 1, a)[:-10]
    )
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))

    assert collect_as_dict(
        read_warc(spark, str(tmp_path)), "record_id", "payload", "error"
    ) == {
        "good": (b"hello, big\r\nweb", None),
        "note": (b"as it is", None),
        **dict.fromkeys(["gap", "headless", "unfinished"], (None, "missing segment")),
        "short": (None, "wrong total length"),
        "clash": (None, "conflicting segments"),
        None: (None, "unreadable archive: the archive ends within a record"),
    }


@pytest.mark.parametrize("n_pages", [0, 200])
def test_job_matches_reference_sql(spark, tmp_path, n_pages):
    texts = [
        None,
        "",
        "é" * 499 + "x",
        "é" * 500,
        generate_text(0, 9000),
        generate_text(1, 300),
        generate_text(1, 300),
    ]
    pages_df = make_pages_df(
        spark,
        [
            (n - 9, "u", texts[n % 9] if n % 9 < 7 else generate_text(n, 200))
            for n in range(n_pages)
        ],
    )
    result_df = jobs.warc_round_trip(spark, write_data_dir(tmp_path, pages=pages_df))
    assert_same_rows(result_df, run_sql(ARCHIVED_PAYLOADS_SQL, pages=pages_df))


@pytest.mark.parametrize(
    "field, value", [("Page-ID", "seven"), ("WARC-Segment-Number", 1 << 63)]
)
def test_invalid_numeric_header_does_not_affect_other_records(
    spark, tmp_path, field, value
):
    record_headers = [
        {"WARC-Record-ID": "bad", field: value},
        {"WARC-Record-ID": "next"},
    ]
    (tmp_path / "one.warc").write_bytes(
        b"".join(format_record(headers, b"block") for headers in record_headers)
    )
    assert collect_as_dict(
        read_warc(spark, str(tmp_path)), "record_id", "payload", "error"
    ) == {
        "bad": (None, f"{field.lower()} is no 64-bit number"),
        "next": (b"block", None),
    }
