"""Data profiling: dataset coverage and column statistics."""

from pyspark.sql import DataFrame

from adlens.functions.frames import aggregate, create_local_dataframe, stack
from adlens.operators.unify import Staging, pair_with_platforms
from adlens.platforms import Platform
from adlens.schemas import CAMPAIGN_KEY


def dataset_profile(fact: DataFrame) -> DataFrame:
    """Return a single row with the date range and exact platform, campaign and row counts."""
    date_range_exprs = ("min(first_date) AS first_date", "max(last_date) AS last_date")
    campaign_dates = fact.selectExpr(
        *CAMPAIGN_KEY, "date AS first_date", "date AS last_date"
    )
    campaigns = aggregate(
        campaign_dates, CAMPAIGN_KEY, *date_range_exprs, "count(*) AS observations"
    )
    return aggregate(
        campaigns,
        [],
        *date_range_exprs,
        "bigint(size(collect_set(platform))) AS platforms",
        "count(*) AS campaigns",
        "zeroifnull(sum(observations)) AS observations",
    )


def column_profile(staging: Staging) -> DataFrame:
    """Compute null, zero and exact distinct counts, range, mean and sample stddev per numeric staging column.

    Values are partially aggregated before the shuffle, so a very common value shuffles only one row per task.
    """
    tables = pair_with_platforms(staging)
    columns = [
        (platform.name, column)
        for platform, _ in tables
        for column in _numeric_columns(platform)
    ]
    unpivoted = stack(
        _unpivot_numeric_columns(platform, staged, columns)
        for platform, staged in tables
    )
    profiles = aggregate(
        unpivoted,
        ["column_id"],
        "count(*) AS row_count",
        "count(*) - count(value) AS null_count",
        "count_if(value = 0) AS zero_count",
        "count(DISTINCT value, exact_value) AS distinct_count",
        "min(value) AS min_value",
        "max(value) AS max_value",
        "avg(value) AS mean_value",
        "stddev_samp(value) AS std_dev",
    )
    column_lookup = create_local_dataframe(
        unpivoted.sparkSession,
        [(column_id, *column) for column_id, column in enumerate(columns)],
        "column_id int, platform string, column_name string",
    )
    report = column_lookup.join(profiles, "column_id", "left").drop("column_id")
    return report.fillna(0, ["row_count", "null_count", "zero_count", "distinct_count"])


def _numeric_columns(platform: Platform) -> dict[str, str]:
    return {
        column: dtype
        for column, dtype in platform.layout.items()
        if dtype in ("bigint", "double")
    }


def _unpivot_numeric_columns(
    platform: Platform, staged: DataFrame, all_columns: list[tuple[str, str]]
) -> DataFrame:
    """Unpivot to one row per numeric value. ``exact_value`` preserves bigints that lose precision as doubles."""
    stack_args = [
        f"{all_columns.index((platform.name, column))}, double({column}), {column if dtype == 'bigint' else '0L'}"
        for column, dtype in _numeric_columns(platform).items()
    ]
    return staged.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_id, value, exact_value)"
    )
