"""Test that streaming results match batch results regardless of arrival order or interruptions."""

import shutil

import pytest
from pyspark.errors import StreamingQueryException

from adlens.plans import live
from adlens.platforms import FACEBOOK
from adlens.sources.tables import InputStreams
from adlens.streaming import campaigns, exports, summaries
from tests.support import (
    DEFAULT_ROW,
    day,
    make_export_file,
    make_facebook_line,
    collect_as_dict,
    write_tables,
)


def google_ads(*rows):
    return {"google_ads": [{**DEFAULT_ROW, "cost": 10.0, **row} for row in rows]}


def test_running_stream_picks_up_new_files(spark, tmp_path, warehouse):
    data_dir = write_tables(tmp_path / "data", google_ads({}))
    fact_stream = InputStreams(spark, data_dir, max_files_per_batch=1).fact()
    query = summaries.start_daily_summary_stream(
        fact_stream, warehouse, trigger={"processingTime": "0 seconds"}
    )
    try:
        query.processAllAvailable()
        assert warehouse.read(summaries.LIVE_DAILY_SUMMARY).first().observations == 1
        source_dir = tmp_path / "data" / "google_ads.parquet"
        (source_dir / "part-1.parquet").hardlink_to(source_dir / "part-0.parquet")
        query.processAllAvailable()
        assert warehouse.read(summaries.LIVE_DAILY_SUMMARY).first().observations == 2
    finally:
        query.stop()


def test_stream_fails_when_warehouse_is_restored_without_checkpoint(
    spark, tmp_path, warehouse
):
    live.stream_campaign_flights(
        spark, write_tables(tmp_path / "data", google_ads({})), warehouse.root
    )
    restored_root = shutil.copytree(
        warehouse.root, tmp_path / "restored", ignore=shutil.ignore_patterns("_streams")
    )
    data_dir = write_tables(tmp_path / "data", google_ads({"date": day(1)}), part=1)
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match="is not the checkpoint that wrote"
        ):
            live.stream_campaign_flights(spark, data_dir, str(restored_root))


def test_backlog_is_fully_processed_in_multiple_micro_batches(
    spark, tmp_path, warehouse
):
    for part in range(3):
        data_dir = write_tables(
            tmp_path / "data", google_ads({"date": day(part)}), part
        )
    fact_stream = InputStreams(spark, data_dir, max_files_per_batch=1).fact()
    campaigns.start_campaign_flights_stream(fact_stream, warehouse).awaitTermination()
    assert warehouse.snapshot().stream_batches == {campaigns.CAMPAIGN_FLIGHTS.name: 2}
    assert collect_as_dict(
        warehouse.read(campaigns.CAMPAIGN_FLIGHTS), "flight_start", "observations"
    ) == {day(0): 3}


def test_late_row_merges_only_affected_campaign(
    spark, tmp_path, warehouse, monkeypatch
):
    other_rows = ({"campaign_id": "other", "date": day(n)} for n in (0, 40))
    live.stream_campaign_flights(
        spark,
        write_tables(tmp_path / "data", google_ads({}, *other_rows)),
        warehouse.root,
    )
    february_partition = warehouse.snapshot().folders(campaigns.CAMPAIGN_FLIGHTS)[-1]
    merge_inputs = []
    join_flights = campaigns.join_flights
    monkeypatch.setattr(
        campaigns,
        "join_flights",
        lambda df: merge_inputs.extend(df.collect()) or join_flights(df),
    )

    data_dir = write_tables(tmp_path / "data", google_ads({"date": day(1)}), part=1)
    assert live.stream_campaign_flights(spark, data_dir, warehouse.root).count() == 3
    assert {flight.campaign_id for flight in merge_inputs} == {"c"}
    assert february_partition in warehouse.snapshot().folders(
        campaigns.CAMPAIGN_FLIGHTS
    )


def test_cpa_alert_is_retracted_when_new_conversions_bring_cpa_to_target(
    spark, tmp_path, warehouse
):
    targets = {
        "cpa_targets": [{"platform": "google", "campaign_id": "c", "target_cpa": 0.1}]
    }
    data_dir = write_tables(
        tmp_path / "data", {**google_ads({"cost": 0.1}, {"cost": 0.2}), **targets}
    )
    assert (
        live.stream_target_cpa_alerts(spark, data_dir, warehouse.root).first().overspend
        == 0.1
    )

    write_tables(tmp_path / "data", google_ads({"cost": 0.0}), part=1)
    assert live.stream_target_cpa_alerts(spark, data_dir, warehouse.root).isEmpty()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_row_merges_flights_across_month_boundary(spark, tmp_path, warehouse):
    def run_flights_stream():
        return collect_as_dict(
            live.stream_campaign_flights(spark, data_dir, warehouse.root),
            "flight_start",
            "flight_end",
        )

    data_dir = write_tables(
        tmp_path / "data", google_ads(*({"date": day(n)} for n in (-40, 29, 35)))
    )
    assert len(run_flights_stream()) == 3
    write_tables(tmp_path / "data", google_ads({"date": day(32)}), part=1)
    assert run_flights_stream() == {day(-40): day(-40), day(29): day(35)}
    write_tables(tmp_path / "data", google_ads({"date": day(36), "cost": 0.0}), part=2)
    assert run_flights_stream() == {day(-40): day(-40), day(29): day(35)}


def test_export_stream_preserves_platform_columns_and_quarantines_invalid_input(
    spark, tmp_path, warehouse
):
    content = f"{FACEBOOK.header}\n{make_facebook_line(reach='77')}\noops"
    files = [
        make_export_file(1, "facebook", content),
        make_export_file(2, "google", content),
    ]
    live.stream_exports_to_unified(
        spark, write_tables(tmp_path / "data", {"export_files": files}), warehouse.root
    )
    assert collect_as_dict(
        warehouse.read(exports.STREAMED_FACT), "line_no", "reach"
    ) == {2: 77}
    assert collect_as_dict(
        warehouse.read(exports.INGESTION_LOG.quarantined_lines), "line_no", "reason"
    ) == {3: "field_count"}
    assert collect_as_dict(
        warehouse.read(exports.INGESTION_LOG.quarantined_files), "file_id", "status"
    ) == {2: "bad_header"}
