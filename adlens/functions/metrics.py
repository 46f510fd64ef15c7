"""Shared definitions of the advertising metrics.

Group metrics are ratios of sums, never averages of row-level ratios. Division by zero returns null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adlens.functions.dates import ACTIVE_DAYS, DAY_BLOCK, DAY_MASK
from adlens.functions.frames import aggregate
from adlens.functions.money import cost_per, to_micros, sum_micros
from adlens.session import materialize

ROW_RATIOS = {
    "ctr": "try_divide(clicks, impressions)",
    "cpc": "try_divide(spend, clicks)",
    "cpa": "try_divide(spend, conversions)",
    "cvr": "try_divide(conversions, clicks)",
}

_COUNT_COLUMNS = ("impressions", "clicks", "conversions")

# Maps each metric to its SQL expression over group totals, followed by the count columns it requires.
_GROUP_METRICS = {
    "spend": ("spend_micros / 1e6",),
    "ctr": (ROW_RATIOS["ctr"], "clicks", "impressions"),
    "cpc": (cost_per("spend_micros", "clicks"), "clicks"),
    "cpa": (cost_per("spend_micros", "conversions"), "conversions"),
    "cvr": (ROW_RATIOS["cvr"], "conversions", "clicks"),
    "cpm": (f"{cost_per('spend_micros', 'impressions')} * 1000", "impressions"),
}


def sum_columns(*columns: str) -> list[str]:
    """Build a sum expression for each column, keeping its name. An all-null column sums to null."""
    return [f"sum({column}) AS {column}" for column in columns]


def relative_change(current: str, previous: str) -> str:
    """Build an expression for the fractional change from ``previous`` to ``current``."""
    return f"try_divide(({current}) - ({previous}), {previous})"


def share_of_total(column: str) -> str:
    """Compute each row's share of the column total. Uses a single-partition window, so only suits small inputs."""
    return f"try_divide({column}, sum({column}) OVER ())"


def aggregate_delivery(
    df: DataFrame, group_by: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Sum ``impressions``, ``clicks``, ``spend_micros`` and ``conversions`` per group, and apply any ``extra_aggs``.

    ``df`` contains fact rows or finer-grained totals and may omit some count columns. Spark prunes unused sums
    all the way down to the file scan.
    """
    spend_expr = "spend_micros" if "spend_micros" in df.columns else to_micros("spend")
    count_sums = sum_columns(
        *(column for column in _COUNT_COLUMNS if column in df.columns)
    )
    return aggregate(
        df,
        group_by,
        f"{sum_micros(spend_expr)} AS spend_micros",
        *count_sums,
        *extra_aggs,
    )


def with_metrics(totals_df: DataFrame) -> DataFrame:
    """Add ``spend``, ``ctr``, ``cpc``, ``cpa``, ``cvr`` and ``cpm``, skipping any whose count columns are missing."""
    metric_exprs = (
        f"{sql} AS {name}"
        for name, (sql, *required) in _GROUP_METRICS.items()
        if {*required} <= {*totals_df.columns}
    )
    return totals_df.selectExpr("*", *metric_exprs)


def summarize(df: DataFrame, group_by: Sequence[str], *extra_aggs: str) -> DataFrame:
    """Compute delivery totals and derived metrics per group."""
    return with_metrics(aggregate_delivery(df, group_by, *extra_aggs))


def summarize_with_active_days(
    fact_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Apply ``summarize`` and add each group's exact distinct date count as ``active_days``."""
    return summarize(
        aggregate_delivery(fact_df, [*group_by, DAY_BLOCK], DAY_MASK),
        group_by,
        ACTIVE_DAYS,
    )


def summarize_and_materialize(
    fact_df: DataFrame, group_by: Sequence[str], *count_columns: str
) -> DataFrame:
    """Summarize each group, materializing only the spend and ``count_columns`` totals for repeated reads."""
    unused_columns = (
        column for column in _COUNT_COLUMNS if column not in count_columns
    )
    return with_metrics(
        materialize(aggregate_delivery(fact_df, group_by).drop(*unused_columns))
    )
