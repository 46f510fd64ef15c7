"""Warehouse updates must avoid a row-level shuffle of the entire fact table."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adlens.distributed import ranges
from adlens.distributed.joins import BloomFilterJoin
from adlens.session import reading_in_tasks
from adlens.warehouse import Warehouse, corrections, mart, staging
from tests.shuffles import (
    ROW_COUNT,
    lightly_corrected,
    measure_shuffle,
    shuffled_by_writes,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return lightly_corrected(spark, tmp_path_factory.mktemp("corrected"))


def compute_checksum(df):
    return df.selectExpr("count(*)", "sum(hash(*))").first()


def test_rebuild_and_merge_stay_within_shuffle_limits(inputs):
    warehouse = Warehouse(inputs.spark)
    with shuffled_by_writes() as build_metrics:
        mart.rebuild(warehouse, inputs.staging())
    assert sum(write["bytes"] for write in build_metrics) < 15 * ROW_COUNT

    with shuffled_by_writes() as merge_metrics:
        mart.merge_restatements(warehouse, inputs.restatements())
    assert sum(write["rows"] for write in merge_metrics) < ROW_COUNT / 5
    merged_df = warehouse.read(mart.UNIFIED)

    with shuffled_by_writes() as rebuild_metrics:
        mart.rebuild(warehouse)
    assert sum(write["bytes"] for write in rebuild_metrics) < 20 * ROW_COUNT
    assert compute_checksum(warehouse.read(mart.UNIFIED)) == compute_checksum(merged_df)
    stored_keys = [
        (file.parent.name, campaign_id)
        for partition_dir in sorted(warehouse.snapshot().folders(mart.UNIFIED))
        for file in sorted(
            Path(warehouse.root, mart.UNIFIED.name, partition_dir).glob("*.parquet")
        )
        for campaign_id in pq.ParquetFile(file).read()["campaign_id"].to_pylist()
    ]
    assert len(stored_keys) == ROW_COUNT and stored_keys == sorted(stored_keys)


def test_restatement_ids_are_added_without_shuffling_unmatched_rows(inputs):
    with Warehouse(inputs.spark).update() as update:
        corrections.upsert_restatements(update, inputs.restatements())
    result_df = corrections.with_restatement_ids(update, inputs.fact())
    assert measure_shuffle(result_df)["rows"] < ROW_COUNT / 10
    assert result_df.selectExpr("count(*)", "count(restatement_id)").first() == (
        ROW_COUNT,
        ROW_COUNT / 100,
    )


def test_audit_finds_restated_rows_without_shuffling_staging(inputs):
    with Warehouse(inputs.spark).update() as update:
        staging.replace_history(update, inputs.staging())
        corrections.upsert_restatements(update, inputs.restatements())
    adjustments_df = corrections.compute_adjustments(update)
    assert measure_shuffle(adjustments_df)["rows"] < ROW_COUNT / 10
    assert adjustments_df.selectExpr("count(*)", "sum(weight)").first() == (
        2 * ROW_COUNT / 100,
        0,
    )


def test_save_fact_preserves_ratios_that_differ_from_their_formula(inputs):
    bad_ratios = {
        "ctr": F.expr("if(clicks % 3 = 0, NULL, if(clicks % 3 = 1, 0.5D, ctr))"),
        "cpc": F.lit("unknown"),
    }
    fact_df = inputs.fact().withColumns(bad_ratios).drop("conversions")
    stored_df = mart.save_fact(Warehouse(inputs.spark), fact_df)
    assert stored_df.dtypes == fact_df.dtypes and compute_checksum(
        stored_df
    ) == compute_checksum(fact_df)


@pytest.mark.parametrize("ranges_per_pass", [1024, 4])
def test_range_partitions_are_ordered_and_split_hot_key(
    spark, monkeypatch, ranges_per_pass
):
    monkeypatch.setattr(ranges, "_RANGES_PER_PASS", ranges_per_pass)
    monkeypatch.setattr(ranges, "_BYTES_PER_CHUNK", 1)
    key = "CASE id % 7 WHEN 0 THEN NULL WHEN 1 THEN 'é' || id WHEN 2 THEN 'Z' || id WHEN 3 THEN '' ELSE 'hot' END"
    df = spark.range(0, 88_000, numPartitions=8).selectExpr(
        "id", f"{key} AS key", "array(id, NULL) AS nested"
    )
    partitioned_df = ranges.repartition_by_range(df, ["key"], rows_per_range=8000)
    actual = partitioned_df.withColumn("part", F.spark_partition_id()).toArrow()

    assert (
        actual.drop_columns("part").sort_by("id").to_pydict()
        == df.toArrow().to_pydict()
    )
    partition_ids = actual.sort_by(
        [("key", "ascending"), ("part", "ascending")], null_placement="at_start"
    )["part"].to_pylist()
    assert (
        partition_ids == sorted(partition_ids)
        and max(map(partition_ids.count, set(partition_ids))) < 20_000
    )


@pytest.mark.parametrize("most_blocks", [1000, 1])
def test_bloom_filter_join_is_exact_even_when_filter_is_saturated(
    spark, monkeypatch, most_blocks
):
    monkeypatch.setattr("adlens.distributed.joins._MOST_BLOCKS", most_blocks)
    left_df = spark.range(5000).selectExpr(
        "id", "nullif(if(id % 10 = 0, 0, id % 4000), 1) AS key"
    )
    right_df = spark.range(0, 9000, 20).selectExpr(
        "int(nullif(id % 6000, 20)) AS key", "-id AS value"
    )
    bloom_join = BloomFilterJoin(left_df, right_df, ["key"])
    right_df = right_df.withColumn("key", F.col("key").cast("long"))
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert_same_rows(
            bloom_join.join(right_df, how), left_df.join(right_df, "key", how)
        )


def test_min_partition_config_is_restored_after_exception(spark):
    session = spark.newSession()
    conf_key = "spark.sql.files.minPartitionNum"
    with pytest.raises(ZeroDivisionError), reading_in_tasks(session, 5000):
        assert session.conf.get(conf_key) == "5000"
        raise ZeroDivisionError
    assert session.conf.get(conf_key, None) is None
