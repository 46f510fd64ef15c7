"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from adlens import schemas
from adlens.operators.unify import with_row_metrics
from adlens.platforms import FACEBOOK, PLATFORMS

TABLE_SCHEMAS = {
    **{platform.table: platform.layout for platform in PLATFORMS},
    "export_files": schemas.EXPORT_FILES_SCHEMA,
    "ad_restatements": schemas.RESTATEMENTS_SCHEMA,
    "cpa_targets": schemas.CPA_TARGETS_SCHEMA,
    "budget_scenarios": schemas.BUDGET_SCENARIOS_SCHEMA,
    "regional_daily": schemas.REGIONAL_DAILY_SCHEMA,
    "holdout_tests": schemas.HOLDOUT_TESTS_SCHEMA,
}

ARROW_TYPES = {
    "date": pa.date32(),
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

MONDAY = date(2024, 1, 1)

DEFAULT_ROW = {
    "date": MONDAY,
    "platform": "facebook",
    "campaign_id": "c",
    "campaign_name": "Campaign",
    "ad_group_id": "g",
    "ad_group_name": "Group",
    "impressions": 1000,
    "clicks": 100,
    "spend": 10.0,
    "conversions": 1,
}


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``MONDAY``."""
    return MONDAY + timedelta(days=offset)


def make_arrow_table(rows: Iterable[Mapping], schema: schemas.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: schemas.Schema
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schemas.to_ddl(schema))


def make_fact_df(spark: SparkSession, *rows: Mapping, **defaults) -> DataFrame:
    """Build a fact DataFrame, filling in missing fields from ``defaults`` and then from ``DEFAULT_ROW``."""
    records = [{**DEFAULT_ROW, **defaults, **row} for row in rows]
    return with_row_metrics(make_df(spark, records, schemas.FACT_SCHEMA)).select(
        *schemas.FACT_SCHEMA
    )


def make_restatement(restatement_id: int, hour: int, **overrides) -> dict:
    return {
        **DEFAULT_ROW,
        "restatement_id": restatement_id,
        "received_at": datetime(2024, 2, 1, hour),
        **overrides,
    }


def make_export_file(
    file_id: int, platform: str, content: str | None, hour: int = 0
) -> dict:
    return {
        "file_id": file_id,
        "platform": platform,
        "file_name": f"{platform}.csv",
        "received_at": datetime(2024, 2, 1, hour),
        "content": content,
    }


def make_facebook_line(**overrides: str) -> str:
    """Build a valid Facebook export CSV line, replacing the fields in ``overrides`` with the given raw text."""
    defaults = {
        FACEBOOK.own_name(column): value for column, value in DEFAULT_ROW.items()
    }
    return ",".join(
        str({**defaults, **overrides}.get(column, "")) for column in FACEBOOK.layout
    )


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[Mapping]], part: int = 0
) -> str:
    """Write one Parquet part file per input table. Tables missing from ``tables`` get a file with no rows."""
    for name, schema in TABLE_SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_dir / f"part-{part}.parquet",
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(sql).to_arrow_table()


@contextmanager
def without_coalescing(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones would."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    try:
        yield
    finally:
        spark.conf.unset(conf_key)


def collect_as_dict(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping the unique ``key`` column to one column's value, or to a tuple for several columns."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows), f"{key} is not unique"
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles use a tolerance of 1e-9."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    columns = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert columns[0] == columns[1], f"columns {columns[0]} instead of {columns[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        diffs = {
            name: (row[name], expected_row[name])
            for name in row
            if not _is_close(row[name], expected_row[name])
        }
        assert not diffs, f"{diffs} in row {expected_row}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )

    def to_sort_key(value):
        return value is not None, (
            float(f"{value:.9g}") if isinstance(value, float) else value
        )

    return sorted(
        table.to_pylist(),
        key=lambda row: [to_sort_key(row[field.name]) for field in sort_fields],
    )


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
