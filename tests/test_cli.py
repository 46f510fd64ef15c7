import pytest

from adlens.cli import main
from adlens.plans.catalog import JOBS
from adlens.platforms import FACEBOOK
from adlens.warehouse import corrections
from tests.support import make_facebook_line, collect_as_dict


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert all(
        f"{name} " in stdout and job.__doc__ in stdout for name, job in JOBS.items()
    )


def test_run_writes_job_output(spark, datasets, tmp_path):
    output_path = str(tmp_path / "gap")
    args = [
        "run",
        "allocation_gap",
        "--data",
        datasets["tiny"],
        "--output",
        output_path,
        "--format",
        "csv",
    ]
    assert main(args, spark) == 0
    assert spark.read.csv(output_path, header=True).count() == 3


def test_run_rejects_warehouse_option_when_job_stores_no_tables(capsys):
    with pytest.raises(SystemExit):
        main(["run", "allocation_gap", "--data", "in", "--warehouse", "out"])
    assert "stores no tables" in capsys.readouterr().err


def test_end_to_end_from_csv_to_report_query(spark, tmp_path, warehouse):
    landing_dir = tmp_path / "landing"
    targets_path = tmp_path / "targets.csv"
    landing_dir.mkdir()
    targets_path.write_text("platform,campaign_id,target_cpa\nfacebook,c,4\n")
    warehouse_args = ["--warehouse", warehouse.root]

    for name in ("facebook_monday.csv", "facebook_tuesday.csv"):
        (landing_dir / name).write_text(f"{FACEBOOK.header}\n{make_facebook_line()}")
        assert (
            main(["build", "--exports", str(landing_dir), *warehouse_args], spark) == 0
        )
        (landing_dir / name).touch()
    assert main(["audit", *warehouse_args], spark) == 0
    assert main(["report", "--targets", str(targets_path), *warehouse_args], spark) == 0

    query = "SELECT * FROM v_platform_summary JOIN insight_target_cpa_savings USING (platform)"
    assert (
        main(
            ["sql", query, "--output", str(tmp_path / "answer"), *warehouse_args], spark
        )
        == 0
    )
    result_df = spark.read.parquet(str(tmp_path / "answer"))
    assert collect_as_dict(result_df, "platform", "total_spend", "savings") == {
        "facebook": (20, 12)
    }


def test_build_reports_quarantined_files(spark, tmp_path, warehouse, capsys):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "facebook.csv").write_text(make_facebook_line())
    main(["build", "--exports", str(landing_dir), "--warehouse", warehouse.root], spark)
    assert "Not loaded: 1 in table staging_quarantined_files" in capsys.readouterr().err


def test_build_and_audit_fail_when_rows_are_dropped(
    spark, tmp_path, warehouse, monkeypatch
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "facebook.csv").write_text(
        f"{FACEBOOK.header}\n{make_facebook_line()}"
    )
    original_unify = corrections.unify
    monkeypatch.setattr(
        corrections, "unify", lambda staged: original_unify(staged).filter("clicks = 0")
    )
    assert (
        main(
            ["build", "--exports", str(landing_dir), "--warehouse", warehouse.root],
            spark,
        )
        == 1
    )
    assert main(["audit", "--warehouse", warehouse.root], spark) == 1


def test_report_on_empty_warehouse_exits_with_usage_error(spark, warehouse, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["report", "--warehouse", warehouse.root], spark)
    assert "has no table unified_ad_performance" in capsys.readouterr().err
