"""Checks that validate the fact table and reconcile it with staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.frames import aggregate, create_local_dataframe, stack
from adlens.functions.metrics import ROW_RATIOS
from adlens.functions.money import exact_sum, to_micros, sum_micros
from adlens.operators.unify import Staging, pair_with_platforms, common_column_exprs
from adlens.schemas import DELIVERY_METRICS

CTR_TOLERANCE = 0.0001

_CTR_MISMATCH = f"abs(ctr - {ROW_RATIOS['ctr']}) > {CTR_TOLERANCE}D"
_TOTAL_COLUMNS = ("spend", "impressions", "clicks", "conversions")

# Maps each null check name to the required column it validates.
_NULL_CHECKS = {
    "null_dates": "date",
    "null_platforms": "platform",
    "null_campaign_ids": "campaign_id",
    "null_impressions": "impressions",
    "null_clicks": "clicks",
    "null_spend": "spend",
    "null_conversions": "conversions",
}


def check_row_counts(
    fact: DataFrame, staging: Staging, adjustments: DataFrame | None = None
) -> DataFrame:
    """Count the rows in the fact table and each staging table, and the net rows added by corrections."""
    tables = {
        "unified_total": fact,
        **{f"{name}_source": staging_df for name, staging_df in staging.items()},
    }
    count_dfs = [
        df.selectExpr(f"'{name}' AS check_name", "count(*) AS row_count")
        for name, df in tables.items()
    ]
    if adjustments is not None:
        count_dfs.append(
            adjustments.selectExpr(
                "'corrections' AS check_name", "zeroifnull(sum(weight)) AS row_count"
            )
        )
    return stack(count_dfs)


def check_totals(fact: DataFrame) -> DataFrame:
    """Compute per-platform totals for reconciliation with invoices."""
    total_exprs = (
        f"{_sum_expr(metric, metric)} AS total_{metric}" for metric in _TOTAL_COLUMNS
    )
    return aggregate(fact, ["platform"], *total_exprs).orderBy("platform")


def check_nulls(fact: DataFrame) -> DataFrame:
    """Return a single row with the null count of each required column."""
    return fact.selectExpr(
        *(
            f"count_if({column} IS NULL) AS {name}"
            for name, column in _NULL_CHECKS.items()
        )
    )


def check_ctr(
    df: DataFrame, tolerance: float = CTR_TOLERANCE, limit: int = 10
) -> DataFrame:
    """Return up to ``limit`` rows whose ``ctr`` differs from clicks / impressions by more than ``tolerance``.

    The largest differences come first. Rows with a null CTR or no impressions cannot be checked and pass.
    """
    comparison_df = df.selectExpr(
        *("platform", "date", "campaign_id"),
        "ctr AS computed_ctr",
        f"{ROW_RATIOS['ctr']} AS verified_ctr",
        "abs(computed_ctr - verified_ctr) AS diff",
    )
    sort_keys = [
        F.desc("diff"),
        "date",
        "campaign_id",
        "computed_ctr",
        "verified_ctr",
        "platform",
    ]
    return (
        comparison_df.filter(F.col("diff") > tolerance).orderBy(*sort_keys).limit(limit)
    )


def check_reported_ctr(
    google_df: DataFrame, tolerance: float = CTR_TOLERANCE, limit: int = 10
) -> DataFrame:
    """Run ``check_ctr`` on Google's staging table, the only one with a platform-reported CTR."""
    return check_ctr(
        google_df.selectExpr("*", "'google' AS platform"), tolerance, limit
    )


def reconcile(
    fact: DataFrame, staging: Staging, adjustments: DataFrame | None = None
) -> DataFrame:
    """Run all checks in one pass per input, returning rows of ``check_name, platform, actual, expected, passed``.

    Expected values use the source columns in staging, independently of the normalization being validated. Failed
    checks are reported rather than raised. ``adjustments`` holds signed rows with a ``weight`` column that apply
    corrections to the expected values.
    """
    platform_tables = pair_with_platforms(staging)
    faults = {name: f"{column} IS NULL" for name, column in _NULL_CHECKS.items()}
    faults["ctr_mismatches"] = _CTR_MISMATCH

    metric_dfs = [_aggregate_check_metrics(fact, "actual", "spend", faults)]
    for platform, staging_df in platform_tables:
        source_df = staging_df.selectExpr("*", f"'{platform.name}' AS platform")
        metric_dfs.append(
            _aggregate_check_metrics(
                source_df, "expected", platform.own_name("spend"), faults={}
            )
        )
    if adjustments is not None:
        metric_dfs.append(
            _aggregate_check_metrics(
                adjustments, "expected", "spend", faults={}, row_count="sum(weight)"
            )
        )

    checks = [(name, "all") for name in ("unified_total", *faults)]
    for name in staging:
        checks += [
            (f"{name}_source", name),
            *((f"total_{metric}", name) for metric in _TOTAL_COLUMNS),
        ]
    metric_dfs.append(
        create_local_dataframe(
            fact.sparkSession, checks, "check_name string, platform string"
        )
    )

    sum_exprs = (
        f"coalesce(sum({column}), 0) AS {column}" for column in ("actual", "expected")
    )
    # Monetary sums are exact up to billions. The tolerance covers floating-point error in larger sums.
    tolerance_expr = "if(check_name = 'total_spend', 1e-6 + 1e-12 * abs(expected), 0)"
    totals_df = aggregate(stack(metric_dfs), ["check_name", "platform"], *sum_exprs)
    results_df = totals_df.selectExpr(
        "*", f"abs(actual - expected) <= {tolerance_expr} AS passed"
    )
    return results_df.coalesce(1).sortWithinPartitions("platform", "check_name")


def audit_by_day(
    fact: DataFrame, staging: Staging, adjustments: DataFrame | None = None
) -> DataFrame:
    """Reconcile the fact table with staging, returning one row per date and platform present in either.

    Differences are fact totals minus staging totals. ``null_values`` counts nulls in required columns, and
    ``ctr_mismatches`` counts rows whose CTR does not match clicks / impressions. ``adjustments`` are included in
    the staging totals.
    """
    null_count_expr = " + ".join(
        f"int({column} IS NULL)" for column in _NULL_CHECKS.values()
    )
    check_exprs = (f"{null_count_expr} AS null_values", f"{_CTR_MISMATCH} AS mismatch")
    input_dfs = [
        fact.selectExpr("date", "platform", *_TOTAL_COLUMNS, "1 AS sign", *check_exprs)
    ]
    input_dfs += [
        df.selectExpr(*common_column_exprs(platform), "1L AS weight")
        for platform, df in pair_with_platforms(staging)
    ]
    input_dfs += [] if adjustments is None else [adjustments]

    def build_diff_expr(metric: str) -> str:
        signed_expr = (
            f"coalesce(sign, -1) * {to_micros(metric) if metric == 'spend' else metric}"
        )
        total_expr = (
            f"{sum_micros(signed_expr)} / 1e6"
            if metric == "spend"
            else f"sum({signed_expr})"
        )
        return f"zeroifnull({total_expr}) AS {metric}_diff"

    daily_df = aggregate(
        stack(input_dfs),
        ["date", "platform"],
        "zeroifnull(sum(weight)) AS staged_rows",
        "count(sign) AS stored_rows",
        *map(build_diff_expr, DELIVERY_METRICS),
        "zeroifnull(sum(null_values)) AS null_values",
        "count_if(mismatch) AS ctr_mismatches",
    )
    all_zero_condition = " AND ".join(
        f"{column} = 0" for column in daily_df.columns[4:]
    )
    return daily_df.selectExpr(
        "*", f"staged_rows = stored_rows AND {all_zero_condition} AS passed"
    )


def _sum_expr(metric: str, column: str) -> str:
    return exact_sum(column) if metric == "spend" else f"sum({column})"


def _aggregate_check_metrics(
    df: DataFrame,
    output_column: str,
    spend_column: str,
    faults: dict[str, str],
    row_count: str = "count(*)",
) -> DataFrame:
    """Aggregate each platform's contribution to each check into ``output_column``."""
    metric_columns = {
        metric: spend_column if metric == "spend" else metric
        for metric in _TOTAL_COLUMNS
    }
    check_specs = [
        ("'unified_total'", "'all'", row_count),
        ("platform || '_source'", "platform", row_count),
        *(
            (f"'total_{metric}'", "platform", _sum_expr(metric, column))
            for metric, column in metric_columns.items()
        ),
        *(
            (f"'{name}'", "'all'", f"count_if({condition})")
            for name, condition in faults.items()
        ),
    ]
    structs = ", ".join(
        f"struct({name} AS check_name, {scope} AS platform, double({value}) AS {output_column})"
        for name, scope, value in check_specs
    )
    metrics_df = aggregate(df, ["platform"], f"array({structs}) AS figures").selectExpr(
        "inline(figures)"
    )
    return metrics_df.filter("platform IS NOT NULL")
