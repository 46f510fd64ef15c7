"""Exact medians for large datasets.

Spark's ``median`` collects every distinct value of a group in one task. Clamping values to a range that contains
the middle values reduces their cardinality without changing the median. This module uses histograms to find the
median's bucket, then clamps every value to that bucket's range. After two passes the range contains only about
a million representable doubles, regardless of the size and distribution of the input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.frames import aggregate, with_scalar_columns, with_literals

# Histogram buckets between x and 2x for each pass. That range contains 2**52 doubles.
_RESOLUTIONS = (2**12, 2**32)

# For an even count, "continuous" averages the two middle values and "upper" takes the greater.
_MEDIAN_EXPRESSIONS = {
    "continuous": "median(value)",
    "upper": "percentile_disc(0.5) WITHIN GROUP (ORDER BY value DESC)",
}


def with_medians(
    rows: DataFrame,
    columns: Sequence[str],
    period: str | None = None,
    kind: str = "continuous",
    lazy: bool = False,
) -> DataFrame:
    """Add ``median_<column>`` for each column, computed globally or grouped by the ``period`` date column.

    Nulls are ignored per column. ``rows`` is read repeatedly, so it should be materialized. Global medians are
    computed eagerly unless ``lazy`` is set, which keeps them in the query plan as required for views.
    """
    if kind not in _MEDIAN_EXPRESSIONS:
        raise ValueError(
            f"Unknown median {kind!r}; expected one of {sorted(_MEDIAN_EXPRESSIONS)}."
        )
    group_by = [period] if period else []
    series_keys = [*group_by, "position"]
    values_df = rows.selectExpr(
        *group_by, f"posexplode(array({', '.join(columns)})) AS (position, value)"
    )
    clamped_df = values_df = values_df.filter("value IS NOT NULL")

    # Both broadcast DataFrames are small: at most one row per period and column.
    for resolution in _RESOLUTIONS:
        bounds_df = _find_median_bounds(clamped_df, series_keys, resolution)
        clamped_df = values_df.join(F.broadcast(bounds_df), series_keys).selectExpr(
            *series_keys, "least(greatest(value, lowest), highest) AS value"
        )
    medians_df = aggregate(
        clamped_df,
        group_by,
        *(
            f"{_MEDIAN_EXPRESSIONS[kind]} FILTER (WHERE position = {i}) AS median_{name}"
            for i, name in enumerate(columns)
        ),
    )
    if period:
        return rows.join(F.broadcast(medians_df), period, "left")
    return (
        with_scalar_columns(rows, medians_df)
        if lazy
        else with_literals(rows, medians_df)
    )


def _find_median_bounds(
    values_df: DataFrame, series_keys: list[str], resolution: int
) -> DataFrame:
    """Return each series' ``lowest`` and ``highest`` value in the one or two buckets containing its middle values."""
    # log2 of a positive double is at least -1074, so the offset keeps buckets in value order, even for negatives.
    bucket_expr = f"if(value = 0, 0, sign(value) * floor((log2(abs(value)) + 1100) * {resolution})) AS bucket"
    histogram_df = aggregate(
        values_df,
        [*series_keys, bucket_expr],
        "count(*) AS n",
        "min(value) AS lowest",
        "max(value) AS highest",
    )
    partition_clause = f"PARTITION BY {', '.join(series_keys)}"
    cumulative_df = histogram_df.selectExpr(
        "*",
        f"sum(n) OVER ({partition_clause} ORDER BY bucket) AS reached",
        f"sum(n) OVER ({partition_clause}) AS total",
    )
    median_buckets_df = cumulative_df.filter(
        "total BETWEEN 2 * (reached - n) AND 2 * reached"
    )
    return aggregate(
        median_buckets_df,
        series_keys,
        "min(lowest) AS lowest",
        "max(highest) AS highest",
    )
