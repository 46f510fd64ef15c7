"""Test warehouse table contents after reruns and after crashes just before a commit."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adlens.functions.frames import create_local_dataframe
from adlens.plans import checks, loading
from adlens.plans.catalog import JOBS
from adlens.plans.definitions import sql_definition
from adlens.platforms import FACEBOOK
from adlens.schemas import EXPORT_FILES_SCHEMA, FACT_SCHEMA, RESTATEMENTS_SCHEMA
from adlens.sources.tables import InputTables
from adlens.warehouse import (
    ConcurrentUpdateError,
    Table,
    Update,
    Warehouse,
    corrections,
    mart,
    publishing,
    staging,
)
from tests.support import (
    DEFAULT_ROW,
    assert_same_rows,
    day,
    make_export_file,
    make_facebook_line,
    make_fact_df,
    make_df,
    collect_as_dict,
    make_restatement,
    run_sql,
)

DAYS = Table("days", partition_by="date")


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping_before_publication(number: int = 1):
    """Crash the ``number``-th update after it writes its files but before it is published; fail if it is never reached."""
    original_publish = Update.publish
    call_counter = count(1)

    def publish_or_crash(update):
        if next(call_counter) == number:
            raise SimulatedCrash
        original_publish(update)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Update, "publish", publish_or_crash)
        yield


def run_reference_sql(job, data_dir):
    return run_sql(sql_definition(job), data_dir)


def make_history(spark, *rows):
    facebook_rows = [
        {
            FACEBOOK.own_name(column): value
            for column, value in (DEFAULT_ROW | row).items()
        }
        for row in rows
    ]
    return {"facebook": make_df(spark, facebook_rows, FACEBOOK.layout)}


def make_facebook_export_df(spark, file_id, *lines):
    return make_df(
        spark,
        [make_export_file(file_id, "facebook", "\n".join([FACEBOOK.header, *lines]))],
        EXPORT_FILES_SCHEMA,
    )


class TestStore:
    @pytest.mark.parametrize(
        "table, appends, folders", [(Table("log"), 200, 4), (DAYS, 17, 3)]
    )
    def test_repeated_appends_are_compacted(
        self, spark, warehouse, table, appends, folders
    ):
        for number in range(appends):
            with warehouse.update() as update:
                update.append(
                    table,
                    create_local_dataframe(
                        spark, [(day(number % 2), number)], "date date, number int"
                    ),
                )
            assert warehouse.snapshot().version == number + 1
        assert len(update.folders(table)) == folders
        assert sorted(row.number for row in warehouse.read(table).collect()) == list(
            range(appends)
        )

    def test_reads_are_snapshot_isolated_and_failed_update_is_not_visible(
        self, spark, warehouse
    ):
        with warehouse.update() as update:
            update.replace(DAYS, make_fact_df(spark, {}))
        first_version_df = warehouse.read(DAYS)
        with warehouse.update() as update:
            update.replace(DAYS, make_fact_df(spark, {}, {}))
        with stopping_before_publication(), warehouse.update() as update:
            update.append(DAYS, make_fact_df(spark, {}))
        assert (first_version_df.count(), warehouse.read(DAYS).count()) == (1, 2)
        assert len(warehouse.unused_folders()) == 2

    def test_upsert_updates_inserts_and_deletes_without_rewriting_other_partitions(
        self, spark, warehouse
    ):
        with warehouse.update() as update:
            update.replace(
                DAYS, make_fact_df(spark, *({"date": day(n)} for n in (0, 1, 1, 2)))
            )
        unchanged_partition = update.folders(DAYS)[0]
        changes_df = make_fact_df(
            spark,
            *(
                {"date": day(n), "clicks": clicks}
                for n, clicks in {1: 7, 2: 0, 3: 9}.items()
            ),
        )
        with warehouse.update() as update:
            update.upsert(DAYS, changes_df, ["date"], keep_if="clicks > 0")
        assert collect_as_dict(warehouse.read(DAYS), "date", "clicks") == {
            day(0): 100,
            day(1): 7,
            day(3): 9,
        }
        assert unchanged_partition in update.folders(DAYS)
        assert sorted(Path(folder).name for folder in warehouse.unused_folders()) == [
            f"date={day(n)}" for n in (1, 2)
        ]

    def test_concurrent_update_that_commits_second_is_rejected(self, spark, warehouse):
        with pytest.raises(ConcurrentUpdateError), warehouse.update() as stale_update:
            stale_update.append(DAYS, make_fact_df(spark, {"clicks": 1}))
            with Warehouse(spark, warehouse.root).update() as concurrent_update:
                concurrent_update.append(DAYS, make_fact_df(spark, {"clicks": 2}))
        assert collect_as_dict(warehouse.read(DAYS), "date", "clicks") == {day(0): 2}

    def test_rejects_schema_mismatch_and_unknown_table(self, spark, warehouse):
        with pytest.raises(LookupError, match="days"):
            warehouse.read(DAYS)
        with pytest.raises(ValueError, match="columns"), warehouse.update() as update:
            update.append(DAYS, make_fact_df(spark, {}))
            update.append(DAYS, make_fact_df(spark, {}).drop("likes"))


class TestStaging:
    def test_typed_rows_are_appended_unless_required_value_is_null(
        self, spark, datasets, warehouse
    ):
        ads_df = InputTables(spark, datasets["tiny"]).ads(FACEBOOK)
        staging.save_staging(warehouse, ads_df, FACEBOOK)
        with pytest.raises(Exception, match="facebook_ads.clicks must not be null"):
            staging.save_staging(warehouse, ads_df.replace(0, None, "clicks"), FACEBOOK)
        assert_same_rows(
            staging.save_staging(warehouse, ads_df, FACEBOOK), ads_df.union(ads_df)
        )

    def test_loads_each_file_id_once_and_quarantines_invalid_input(
        self, spark, warehouse
    ):
        content = f"{FACEBOOK.header}\n{make_facebook_line()}\noops"
        files = [
            make_export_file(1, "facebook", content),
            make_export_file(2, "facebook", "no header"),
            make_export_file(3, "other", None),
        ]
        staging.stage_exports(warehouse, make_df(spark, files, EXPORT_FILES_SCHEMA))
        staging.stage_exports(
            warehouse,
            make_df(
                spark,
                [*files, make_export_file(4, "facebook", content)],
                EXPORT_FILES_SCHEMA,
            ),
        )

        assert warehouse.read(staging.staging_table(FACEBOOK)).count() == 2
        assert collect_as_dict(
            warehouse.read(staging.INGESTION_LOG.quarantined_lines), "file_id", "line"
        ) == {1: "oops", 4: "oops"}
        assert collect_as_dict(
            warehouse.read(staging.INGESTION_LOG.quarantined_files),
            "file_id",
            "status",
            "content",
        ) == {
            2: ("bad_header", "no header"),
            3: ("empty", None),
        }


class TestFactTable:
    def test_rebuild_overwrites_table_with_sorted_files(
        self, spark, datasets, warehouse
    ):
        loading.build_unified_table(spark, datasets["tiny"], warehouse.root)
        rebuilt_df = loading.build_unified_table(
            spark, datasets["awkward"], warehouse.root
        )
        assert_same_rows(rebuilt_df, InputTables(spark, datasets["awkward"]).fact())

        stored_keys = [
            (file.parent.name, row["platform"], row["campaign_id"])
            for folder in warehouse.snapshot().folders(mart.UNIFIED)
            for file in sorted(
                Path(warehouse.root, mart.UNIFIED.name, folder).glob("*.parquet")
            )
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert len(stored_keys) == rebuilt_df.count() and stored_keys == sorted(
            stored_keys
        )

    @pytest.mark.parametrize("step", [1, 2])
    def test_build_is_idempotent_after_crash(self, spark, datasets, warehouse, step):
        build_job = loading.build_warehouse_from_exports
        data_dir = datasets["awkward"]
        with stopping_before_publication(step):
            build_job(spark, data_dir, warehouse.root)
        for _ in range(2):
            assert_same_rows(
                build_job(spark, data_dir, warehouse.root),
                run_reference_sql(build_job, data_dir),
            )
        assert [
            check.passed for check in warehouse.read(mart.VALIDATION_REPORT).collect()
        ] == [True] * 24

    def test_incremental_loads_match_full_rebuild_after_crash_and_reruns(
        self, spark, datasets, warehouse
    ):
        append_job = loading.append_exports_incrementally
        inputs = InputTables(spark, datasets["awkward"])
        mart.save_fact(warehouse, inputs.fact())
        initial_folders = warehouse.snapshot().folders(mart.UNIFIED)

        mart.append_exports(warehouse, inputs.export_files().filter("file_id < 300"))
        with stopping_before_publication():
            mart.append_exports(
                warehouse, inputs.export_files().filter("file_id < 700")
            )
        for _ in range(2):
            summary_df = append_job(spark, inputs.folder, warehouse.root)
            assert_same_rows(summary_df, run_reference_sql(append_job, inputs.folder))

        assert (
            warehouse.read(mart.UNIFIED).count()
            == summary_df.selectExpr("sum(old_rows + new_rows)").first()[0]
        )
        assert set(initial_folders) <= set(warehouse.snapshot().folders(mart.UNIFIED))

    def test_alternating_builds_and_appends_preserve_previously_loaded_files(
        self, spark, warehouse
    ):
        for file_id, load in enumerate(
            [mart.build_from_exports, mart.append_exports] * 2, start=1
        ):
            load(
                warehouse, make_facebook_export_df(spark, file_id, make_facebook_line())
            )
            assert warehouse.read(mart.UNIFIED).count() == file_id

    def test_rebuild_from_new_history_preserves_loaded_files(self, spark, warehouse):
        files_df = make_facebook_export_df(spark, 1, make_facebook_line())
        mart.rebuild(warehouse, make_history(spark, {}))
        assert collect_as_dict(
            mart.append_exports(warehouse, files_df), "old_rows", "new_rows"
        ) == {1: 1}
        mart.rebuild(warehouse, make_history(spark, {}, {}, {}))
        assert collect_as_dict(
            warehouse.read(mart.DAILY_LOAD_SUMMARY), "old_rows", "new_rows"
        ) == {4: 0}
        assert collect_as_dict(
            mart.append_exports(warehouse, files_df), "old_rows", "new_rows"
        ) == {4: 0}

    def test_views_reflect_appends_and_restatements_without_republishing(
        self, spark, datasets, warehouse
    ):
        def query_summary_view():
            return collect_as_dict(
                spark.sql("SELECT * FROM v_daily_channel_summary"),
                "date",
                "spend",
                "video_views",
            )

        mart.rebuild(warehouse, make_history(spark, {"video_views": 5}))
        mart.publish_views(warehouse)
        assert query_summary_view() == {day(0): (10, 5)}
        other_client = Warehouse(spark.newSession(), f"{warehouse.root}/")
        mart.append_exports(
            other_client,
            make_facebook_export_df(
                other_client.spark,
                1,
                make_facebook_line(),
                make_facebook_line(date=day(1)),
            ),
        )
        assert query_summary_view() == {day(0): (20, 5), day(1): (10, None)}
        mart.merge_restatements(
            warehouse,
            make_df(
                spark, [make_restatement(1, hour=1, spend=7.0)], RESTATEMENTS_SCHEMA
            ),
        )
        assert query_summary_view() == {day(0): (7, 5), day(1): (10, None)}

        expected = {day(0): (7, None), day(1): (10, None)}
        summary_df = mart.append_exports(
            warehouse,
            make_facebook_export_df(spark, 2, make_facebook_line(video_views="6")),
        )
        assert query_summary_view() == expected and collect_as_dict(
            summary_df, "date", "spend"
        ) == {day(0): 7, day(1): 10}
        JOBS["publish_reporting_views"](spark, datasets["tiny"], warehouse.root)
        assert query_summary_view() == expected
        mart.rebuild(warehouse)
        assert (
            query_summary_view() == expected
            and spark.table("stg_facebook_ads").count() == 4
        )
        assert spark.table("unified_ad_performance").dtypes == list(FACT_SCHEMA.items())
        for check in (checks.validate_unified_table, checks.audit_warehouse):
            assert all(
                row.passed
                for row in check(spark, datasets["tiny"], warehouse.root).collect()
            )

    def test_checks_report_corruption_without_modifying_table(self, spark, warehouse):
        def run_check(job):
            return job(spark, "no such folder", warehouse.root)

        mart.rebuild(warehouse, make_history(spark, {}, {"date": day(1)}))
        mart.save_fact(
            warehouse,
            make_fact_df(spark, {"spend": None}).withColumn("ctr", F.lit(0.5)),
        )
        version_before = warehouse.snapshot().version
        counts = collect_as_dict(
            run_check(checks.check_row_counts), "check_name", "row_count"
        )
        assert counts == {"unified_total": 1, "facebook_source": 2}
        assert collect_as_dict(run_check(checks.check_ctr), "date", "diff") == {
            day(0): 0.4
        }
        assert run_check(checks.check_nulls).first().null_spend == 1
        audit_columns = ("stored_rows", "spend_diff", "null_values", "ctr_mismatches")
        audit = collect_as_dict(
            run_check(checks.audit_warehouse), "date", *audit_columns
        )
        assert audit == {day(0): (1, -10, 1, 1), day(1): (0, -10, 0, 0)}
        assert warehouse.snapshot().version == version_before


class TestRestatements:
    def test_out_of_order_merges_match_single_merge_after_crash(
        self, spark, datasets, warehouse
    ):
        merge_job = loading.merge_restatements
        inputs = InputTables(spark, datasets["awkward"])
        mart.rebuild(warehouse, inputs.staging())
        mart.merge_restatements(
            warehouse, inputs.restatements().filter("day(received_at) = 8")
        )
        with stopping_before_publication():
            mart.merge_restatements(warehouse, inputs.restatements())
        mart.merge_restatements(
            warehouse, inputs.restatements().filter("day(received_at) != 8")
        )

        folders_before = warehouse.snapshot().folders(mart.UNIFIED)
        assert_same_rows(
            merge_job(spark, inputs.folder, warehouse.root),
            run_reference_sql(merge_job, inputs.folder),
        )
        assert warehouse.snapshot().folders(mart.UNIFIED) == folders_before

        merged_df = warehouse.read(mart.UNIFIED)
        mart.rebuild(warehouse)
        assert_same_rows(warehouse.read(mart.UNIFIED), merged_df)

    def test_restatement_replaces_all_rows_for_key_and_persists_after_rebuild(
        self, spark, warehouse
    ):
        def get_metrics_by_restatement_id():
            fact_df = corrections.with_restatement_ids(
                warehouse.snapshot(), warehouse.read(mart.UNIFIED)
            )
            return collect_as_dict(
                fact_df, "restatement_id", "spend", "reach", "video_views"
            )

        mart.rebuild(
            warehouse, make_history(spark, {"reach": 1, "video_views": 3}, {"reach": 2})
        )
        restatements = [
            make_restatement(9, hour=1),
            make_restatement(3, hour=2),
            make_restatement(4, hour=2, spend=0.0),
        ]
        mart.merge_restatements(
            warehouse, make_df(spark, restatements, RESTATEMENTS_SCHEMA)
        )
        assert get_metrics_by_restatement_id() == {4: (0, None, 3)}

        mart.rebuild(warehouse, make_history(spark, {}, {"date": day(1)}))
        assert get_metrics_by_restatement_id() == {
            4: (0, None, None),
            None: (10, None, None),
        }


class TestPublishing:

    def test_views_can_be_shared_with_other_sessions(self, spark):
        publishing.register_views(make_fact_df(spark, {}), all_sessions=True)
        assert (
            spark.newSession()
            .table("global_temp.v_platform_summary")
            .first()
            .total_spend
            == 10
        )
