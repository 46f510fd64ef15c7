"""The command line: list and run jobs, build a warehouse from CSV exports, audit it and report from it."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from adlens import schemas
from adlens.functions.frames import create_local_dataframe
from adlens.operators.validation import audit_by_day
from adlens.plans.catalog import JOBS, JOB_MODULES, discover_jobs
from adlens.session import build_session, materialize
from adlens.sources.csv_files import read_csv, read_landing_files, write_csv
from adlens.warehouse import (
    MissingTableError,
    Table,
    Warehouse,
    mart,
    publishing,
    report,
    staging,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a build or audit check fails."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        _list_jobs()
        return 0
    if options.command == "run" and options.warehouse:
        if "warehouse_dir" not in inspect.signature(JOBS[options.job]).parameters:
            parser.error(f"{options.job} stores no tables, so it takes no --warehouse")

    try:
        result_df = options.compute(spark or build_session(), options)
    except (AnalysisException, MissingTableError) as error:
        parser.exit(2, f"adlens: {error}\n")
    if options.output is None:
        result_df.show(options.rows, truncate=60)
    elif options.format == "csv":
        write_csv(result_df, options.output)
    else:
        result_df.write.parquet(options.output)
    return int(
        options.command in ("build", "audit")
        and not result_df.filter("NOT passed").isEmpty()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="adlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Describe every job.")

    def add_command(
        name: str, handler, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(compute=handler)
        subparser.add_argument(
            "--warehouse", required=needs_warehouse, help="folder of the stored tables"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the whole result; without it, rows are printed",
        )
        subparser.add_argument(
            "--format",
            choices=["parquet", "csv"],
            default="parquet",
            help="of --output",
        )
        subparser.add_argument(
            "--rows", type=int, default=30, help="how many rows to print"
        )
        return subparser

    run_parser = add_command("run", _run_job, needs_warehouse=False)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from `adlens list`"
    )
    run_parser.add_argument("--data", required=True, help="folder of the input tables")

    add_command("build", _build_warehouse).add_argument(
        "--exports", required=True, help="folder of the platforms' CSV files"
    )

    add_command("audit", _audit_warehouse)

    report_parser = add_command("report", _write_report)
    report_parser.add_argument("--targets", help="CSV file of CPA targets")
    report_parser.add_argument("--scenarios", help="CSV file of proposed budget moves")

    add_command("sql", _run_sql).add_argument("statement")
    return parser


def _list_jobs() -> None:
    for module in JOB_MODULES:
        print(f"\n{module.__doc__}")
        for name, job in discover_jobs(module).items():
            print(f"  {name:<32}{job.__doc__}")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one job on a folder of Parquet input tables."""
    job_kwargs = {"warehouse_dir": options.warehouse} if options.warehouse else {}
    return JOBS[options.job](spark, options.data, **job_kwargs)


def _build_warehouse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Stage the new CSV exports of a folder, rebuild the fact table and validate it."""
    warehouse = Warehouse(spark, options.warehouse)
    checks_df = mart.build_from_exports(
        warehouse, read_landing_files(spark, options.exports)
    )
    for quarantine_table in (
        staging.INGESTION_LOG.quarantined_files,
        staging.INGESTION_LOG.quarantined_lines,
    ):
        if quarantined_count := warehouse.read(quarantine_table).count():
            print(
                f"Not loaded: {quarantined_count} in table {quarantine_table.name}",
                file=sys.stderr,
            )
    return checks_df


def _audit_warehouse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare a warehouse's fact table with its staging tables day by day, damaged days first, and change nothing."""
    audit_inputs = mart.read_audit_inputs(
        Warehouse(spark, options.warehouse).snapshot()
    )
    return materialize(audit_by_day(*audit_inputs)).orderBy(
        "passed", "date", "platform"
    )


def _write_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store the dashboard extracts and the insight report for a warehouse's fact table."""

    def read_optional_csv(path: str | None, schema: schemas.Schema) -> DataFrame:
        return (
            read_csv(spark, path, schema)
            if path
            else create_local_dataframe(spark, [], schemas.to_ddl(schema))
        )

    warehouse = Warehouse(spark, options.warehouse)
    fact_df = warehouse.read(mart.UNIFIED)
    targets_df = read_optional_csv(options.targets, schemas.CPA_TARGETS_SCHEMA)
    scenarios_df = read_optional_csv(options.scenarios, schemas.BUDGET_SCENARIOS_SCHEMA)
    publishing.publish_dashboard_extracts(warehouse, fact_df)
    return report.publish_insight_report(warehouse, fact_df, targets_df, scenarios_df)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Query a warehouse's tables and the reporting views by name."""
    snapshot = Warehouse(spark, options.warehouse).snapshot()
    for table_name in snapshot.table_names():
        snapshot.read(Table(table_name)).createOrReplaceTempView(table_name)
    if snapshot.has(mart.UNIFIED):
        publishing.register_views(spark.table(mart.UNIFIED.name))
    return spark.sql(options.statement)
