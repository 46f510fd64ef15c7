"""Test export ingestion. The malformed lines are synthetic test data."""

import gzip
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.operators.deliveries import check_export_nulls, export_load_audit
from adlens.platforms import FACEBOOK, GOOGLE, TIKTOK
from adlens.schemas import EXPORT_FILES_SCHEMA
from adlens.sources import csv_files, exports
from adlens.sources.tables import InputTables
from adlens.warehouse import staging
from tests.support import (
    assert_same_rows,
    make_export_file,
    make_facebook_line,
    make_fact_df,
    make_df,
    collect_as_dict,
    without_coalescing,
)


def make_facebook_export_df(spark, *lines):
    return make_df(
        spark,
        [make_export_file(1, "facebook", "\n".join([FACEBOOK.header, *lines]))],
        EXPORT_FILES_SCHEMA,
    )


def parse_facebook_lines(spark, *lines):
    return exports.parse_lines(make_facebook_export_df(spark, *lines))


def test_rejected_lines_report_first_reason_and_leftmost_column(spark):
    cases = {
        "Total,,3": ("field_count", None),
        " ": ("field_count", None),
        make_facebook_line() + ",": ("field_count", None),
        make_facebook_line(campaign_name='5" screen'): ("field_count", None),
        make_facebook_line(campaign_name='"closed" late'): ("field_count", None),
        make_facebook_line(campaign_name='"never closed'): ("field_count", None),
        make_facebook_line(date="soon", clicks="", spend=""): (
            "missing_required",
            "clicks",
        ),
        make_facebook_line(ad_set_id='""'): ("missing_required", "ad_set_id"),
        make_facebook_line(date="2025-02-30", reach="n/a"): ("bad_value", "date"),
        make_facebook_line(date="2025-2-3"): ("bad_value", "date"),
        make_facebook_line(impressions="9223372036854775808"): (
            "bad_value",
            "impressions",
        ),
        make_facebook_line(clicks="1.0"): ("bad_value", "clicks"),
        make_facebook_line(spend="$9.50"): ("bad_value", "spend"),
        make_facebook_line(spend="1e3"): ("bad_value", "spend"),
        make_facebook_line(conversions=" 1"): ("bad_value", "conversions"),
        make_facebook_line(frequency="NaN"): ("bad_value", "frequency"),
    }
    parsed_df = parse_facebook_lines(spark, *cases, make_facebook_line())
    assert (
        collect_as_dict(
            exports.get_rejected_lines(parsed_df), "line", "reason", "column_name"
        )
        == cases
    )
    assert exports.to_staging_rows(parsed_df, FACEBOOK).count() == 1


def test_valid_fields_load_unchanged(spark):
    line = make_facebook_line(
        date='"2024-02-29"',
        campaign_id="007",
        campaign_name='"Sale, ""winter"" \\"',
        ad_set_name=" Größe ",
        impressions="9223372036854775807",
        spend='"-0.50"',
        reach='""',
    )
    (row,) = exports.to_staging_rows(
        parse_facebook_lines(spark, line), FACEBOOK
    ).collect()
    assert row[:6] == (
        date(2024, 2, 29),
        "007",
        'Sale, "winter" \\',
        "g",
        " Größe ",
        2**63 - 1,
    )
    assert (row.spend, row.reach) == (-0.5, None)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(st.sampled_from('",\\ a\r\x00\u2028\uffff🎁'), min_size=1),
        min_size=1,
        max_size=40,
    )
)
def test_quoted_names_round_trip(spark, names):
    lines = (
        make_facebook_line(campaign_name='"' + name.replace('"', '""') + '"')
        for name in names
    )
    actual = collect_as_dict(
        exports.fact_rows(parse_facebook_lines(spark, *lines)),
        "line_no",
        "campaign_name",
    )
    assert actual == dict(enumerate(names, start=2))


def test_long_quoted_field_is_not_truncated(spark):
    line = make_facebook_line(campaign_name='"' + 'a,""' * 200_000 + '"')
    assert (
        exports.fact_rows(parse_facebook_lines(spark, line)).first().campaign_name
        == 'a,"' * 200_000
    )


def test_line_numbers_include_header_and_empty_lines(spark):
    parsed_df = parse_facebook_lines(
        spark, "", make_facebook_line() + "\r", "\r", "oops\r", ""
    )
    assert collect_as_dict(
        exports.get_rejected_lines(parsed_df), "line_no", "line"
    ) == {5: "oops"}
    assert exports.fact_rows(parsed_df).first().line_no == 3


def test_large_file_is_split_across_partitions_and_preserves_line_numbers(spark):
    name = "n" * 300
    line_count = 5 * exports.LINES_PER_BLOCK + 3000
    lines = (
        make_facebook_line(campaign_name=name, clicks=str(line_no))
        for line_no in range(2, line_count + 2)
    )
    df = exports.fact_rows(parse_facebook_lines(spark, *lines)).selectExpr(
        "line_no", "clicks", "spark_partition_id() AS task"
    )
    with without_coalescing(spark):
        rows = df.collect()
    assert sorted(row.clicks for row in rows if row.clicks == row.line_no) == list(
        range(2, line_count + 2)
    )
    assert len({row.task for row in rows}) > 2


def test_load_audit_reports_file_status_and_duplicates(spark):
    content = f"{FACEBOOK.header}\n{make_facebook_line()}\noops"
    files = [
        make_export_file(1, "facebook", content, hour=5),
        make_export_file(2, "facebook", content, hour=1),
        make_export_file(3, "google", content),
        make_export_file(4, "facebook", None),
        make_export_file(5, "facebook", ""),
        make_export_file(6, "facebook", FACEBOOK.header),
    ]
    audit_df = export_load_audit(make_df(spark, files, EXPORT_FILES_SCHEMA))
    assert collect_as_dict(
        audit_df, "file_id", "status", "good_lines", "bad_lines", "repeat_of"
    ) == {
        1: ("accepted", 1, 1, 2),
        2: ("accepted", 1, 1, None),
        3: ("bad_header", 0, 2, None),
        4: ("empty", 0, 0, None),
        5: ("empty", 0, 0, None),
        6: ("accepted", 0, 0, None),
    }


def test_only_empty_fields_count_as_null(spark):
    files_df = make_facebook_export_df(
        spark,
        make_facebook_line(clicks="", spend='""'),
        make_facebook_line(clicks=" "),
        "too,short",
    )
    (row,) = check_export_nulls(files_df).collect()
    assert (row.checked_lines, row.null_clicks, row.null_spend, row.null_dates) == (
        2,
        1,
        1,
        0,
    )


@pytest.mark.parametrize(
    "platform, stage",
    [
        (FACEBOOK, csv_files.stage_facebook),
        (GOOGLE, csv_files.stage_google),
        (TIKTOK, csv_files.stage_tiktok),
    ],
)
def test_trusted_files_are_read_with_declared_schema(
    spark, datasets, tmp_path, platform, stage
):
    ads_df = InputTables(spark, datasets["sample"]).ads(platform)
    csv_files.write_csv(ads_df, str(tmp_path / "export"))
    assert_same_rows(stage(spark, str(tmp_path / "export")), ads_df)


@pytest.mark.parametrize(
    "header, line",
    [
        (
            FACEBOOK.header.replace("impressions,clicks", "clicks,impressions"),
            make_facebook_line(),
        ),
        (FACEBOOK.header, make_facebook_line(clicks="many")),
    ],
)
def test_malformed_trusted_file_fails_on_read(spark, tmp_path, header, line):
    (tmp_path / "export.csv").write_text(f"{header}\n{line}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.stage_facebook(spark, str(tmp_path)).collect()


def test_read_landing_files_infers_platform_from_path(spark, tmp_path):
    (tmp_path / "google").mkdir()
    for name in (
        "January_Facebook.csv",
        "google/day1.csv",
        "google/misfiled_tiktok.csv",
        "other.csv",
        "notes.txt",
    ):
        (tmp_path / name).write_text(f"{name}\n")
    assert collect_as_dict(
        csv_files.read_landing_files(spark, str(tmp_path)), "content", "platform"
    ) == {
        "January_Facebook.csv\n": "facebook",
        "google/day1.csv\n": "google",
        "google/misfiled_tiktok.csv\n": "tiktok",
        "other.csv\n": "",
        "notes.txt\n": "",
    }


def test_landing_files_are_loaded_or_quarantined_once_regardless_of_split_size(
    spark, tmp_path, warehouse
):
    landing_dir = tmp_path / "facebook"
    small_csv = f"{FACEBOOK.header}\r\n{make_facebook_line()}\r\n".encode()
    large_csv_lines = [
        FACEBOOK.header,
        *[make_facebook_line()] * 11_000,
        "oops",
        make_facebook_line(),
    ]
    landing_dir.mkdir()
    (landing_dir / "UPPER + é.CSV").write_bytes(small_csv)
    (landing_dir / "packed.csv.gz").write_bytes(gzip.compress(small_csv))
    (landing_dir / "empty.csv").touch()
    (landing_dir / "notes.txt").write_text("remember")
    (landing_dir / "long.csv").write_text("\n".join(large_csv_lines))

    for split_bytes in (100_000, 300_000):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        try:
            staging.stage_exports(
                warehouse, csv_files.read_landing_files(spark, str(landing_dir))
            )
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")

    assert warehouse.read(staging.staging_table(FACEBOOK)).count() == 11_003
    assert collect_as_dict(
        warehouse.read(staging.INGESTION_LOG.quarantined_lines), "line", "line_no"
    ) == {"oops": 11_002}
    quarantined_files = collect_as_dict(
        warehouse.read(staging.INGESTION_LOG.quarantined_files), "file_name", "status"
    )
    assert quarantined_files == {"empty.csv": "empty", "notes.txt": "bad_header"}
    logged_files = collect_as_dict(
        warehouse.read(staging.INGESTION_LOG.loaded_files), "file_name", "platform"
    )
    assert logged_files == {file.name: "facebook" for file in landing_dir.iterdir()}


def test_fact_csv_round_trips_edge_case_values(spark, tmp_path):
    names = [
        "",
        " ",
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "#1",
        "null",
        "\t",
        "\n",
        "\r",
        "\r\n",
        "a\n\nb",
        "\ufeffa",
        "\x00",
    ]
    rows = [
        {"campaign_id": name, "campaign_name": f"{name}x{name}", "ad_group_name": name}
        for name in names
    ]
    fact_df = make_fact_df(
        spark,
        *rows,
        {"spend": 1e-300, "impressions": 2**63 - 1, "date": date(999, 1, 1)},
    )
    assert_same_rows(csv_files.export_fact_csv(fact_df, str(tmp_path / "csv")), fact_df)


def test_fact_csv_does_not_overwrite_existing_directory(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        csv_files.export_fact_csv(make_fact_df(spark, {}), str(tmp_path))
