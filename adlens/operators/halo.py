"""Halo effect analysis: relate spend in one channel to conversions in another.

``stimulus`` and ``response`` are SQL predicates on fact rows. They select the rows for the spend series and the
conversion series, respectively. A date without rows is treated as missing, not zero.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.frames import (
    aggregate,
    explode_values,
    create_local_dataframe,
    stack,
)
from adlens.functions.metrics import summarize
from adlens.functions.money import exact_sum, to_micros
from adlens.functions.statistics import intercept, pearson, slope, rounded_sort_key
from adlens.platforms import BRAND_SEARCH_FILTER, TIKTOK_FILTER


def aggregate_daily_series(
    fact: DataFrame, stimulus: str = TIKTOK_FILTER, response: str = BRAND_SEARCH_FILTER
) -> DataFrame:
    """Compute daily row counts and totals for the stimulus and response in a single aggregation.

    A series' total is null on dates where it has no rows. Also supports streaming DataFrames.
    """
    series_rows = fact.filter(f"({stimulus}) OR ({response})").selectExpr(
        "date",
        f"if({stimulus}, spend, NULL) AS spend",
        f"if({response}, conversions, NULL) AS conversions",
    )
    return aggregate(
        series_rows,
        ["date"],
        "count(spend) AS tt_rows",
        f"{exact_sum('spend')} AS tt_spend",
        "count(conversions) AS g_brand_rows",
        "sum(conversions) AS g_brand_conv",
    )


def halo_daily(
    fact: DataFrame, stimulus: str = TIKTOK_FILTER, response: str = BRAND_SEARCH_FILTER
) -> DataFrame:
    """Return stimulus spend and response conversions for dates that have both, ordered by date."""
    paired = aggregate_daily_series(fact, stimulus, response).filter(
        "tt_rows > 0 AND g_brand_rows > 0"
    )
    return paired.select("date", "tt_spend", "g_brand_conv").orderBy("date")


def halo_correlation(
    fact: DataFrame,
    stimulus: str = TIKTOK_FILTER,
    response: str = BRAND_SEARCH_FILTER,
    lags: Sequence[int] = (0, 1),
) -> DataFrame:
    """For each lag, compute Pearson's r between daily stimulus spend and the response that many days later."""
    lagged = aggregate_daily_series(fact, stimulus, response).selectExpr(
        "*", explode_values("lag_days", lags)
    )
    # Emit spend on its own date and shift conversions back by the lag, so grouping by date pairs them.
    aligned = lagged.selectExpr(
        "lag_days",
        "stack(2, date, tt_spend, NULL, date - lag_days, NULL, g_brand_conv) AS (date, spend, conversions)",
    )
    pairs = aggregate(
        aligned,
        ["lag_days", "date"],
        "max(spend) AS spend",
        "max(conversions) AS conversions",
    )
    return aggregate(
        _add_placeholder_rows(pairs, "lag_days", lags),
        ["lag_days"],
        "count(spend, conversions) AS pairs",
        f"{pearson('spend', 'conversions')} AS r",
    )


def halo_by_campaign(
    fact: DataFrame,
    stimulus: str = TIKTOK_FILTER,
    response: str = BRAND_SEARCH_FILTER,
    lags: Sequence[int] = range(8),
    min_pairs: int = 7,
) -> DataFrame:
    """Compute ``halo_correlation`` for each stimulus campaign and lag with at least ``min_pairs`` paired days."""
    spend = summarize(fact.filter(stimulus), ["campaign_id", "date"]).select(
        "campaign_id", "date", "spend"
    )
    responses = (
        aggregate(fact.filter(response), ["date"], "sum(conversions) AS conversions")
        .selectExpr("*", explode_values("lag_days", lags))
        .selectExpr("date - lag_days AS date", "lag_days", "conversions")
    )
    # Repartition by campaign before the join fans out each row by the number of lags. The broadcast side has
    # one row per date and lag.
    pairs = spend.repartition("campaign_id").join(F.broadcast(responses), "date")
    correlations = aggregate(
        pairs,
        ["campaign_id", "lag_days"],
        "count(*) AS pairs",
        f"{pearson('spend', 'conversions')} AS r",
    )
    return correlations.filter(F.col("pairs") >= min_pairs)


def halo_carryover_fit(
    fact: DataFrame,
    stimulus: str = TIKTOK_FILTER,
    response: str = BRAND_SEARCH_FILTER,
    decay_pcts: Sequence[int] = range(0, 100, 10),
) -> DataFrame:
    """Fit a linear regression of response conversions on adstock for each carryover rate.

    Within the stimulus date range, a day's adstock is its spend plus ``decay_pct`` percent of the previous day's
    adstock. ``is_best`` marks the rate with the highest r, with ties going to the lowest rate.
    """
    adstock = _compute_adstock(
        aggregate_daily_series(fact, stimulus, response), decay_pcts
    )
    pairs = adstock.filter("conversions IS NOT NULL")
    fits = aggregate(
        _add_placeholder_rows(pairs, "decay_pct", decay_pcts),
        ["decay_pct"],
        "count(stock) AS pairs",
        f"{slope('stock', 'conversions')} AS slope",
        f"{intercept('stock', 'conversions')} AS intercept",
        f"{pearson('stock', 'conversions')} AS r",
    )
    rank_expr = f"row_number() OVER (ORDER BY {rounded_sort_key('r')} DESC NULLS LAST, decay_pct)"
    return fits.selectExpr("*", f"r IS NOT NULL AND {rank_expr} = 1 AS is_best")


def _compute_adstock(series: DataFrame, decay_pcts: Sequence[int]) -> DataFrame:
    """Return daily adstock (``stock``) and ``conversions`` within the stimulus date range, per ``decay_pct``.

    Adstock is recursive, so it is computed by folding over a single array with at most one element per date.
    """
    timeline = aggregate(
        series,
        [],
        f"sort_array(collect_list(struct(date, {to_micros('tt_spend')} AS spent, g_brand_conv AS conversions))) AS days",
        "min(date) FILTER (WHERE tt_rows > 0) AS first_date",
        "max(date) FILTER (WHERE tt_rows > 0) AS last_date",
    )
    gap_days = "zeroifnull(datediff(day.date, get(days, size(earlier) - 1).date) - 1)"
    carryover = f"zeroifnull(try_element_at(earlier, -1)) * decay_pct / 100 * pow(decay_pct / 100, {gap_days})"
    adstock_expr = f"""
        aggregate(days, cast(array() AS array<double>),
                  (earlier, day) -> array_append(earlier, zeroifnull(day.spent) + {carryover}))"""
    zip_lambda = (
        "(day, stock) -> struct(day.date, day.conversions, stock / 1e6 AS stock)"
    )
    return (
        timeline.selectExpr("*", explode_values("decay_pct", decay_pcts))
        .selectExpr(
            "* EXCEPT (days)", f"inline(zip_with(days, {adstock_expr}, {zip_lambda}))"
        )
        .filter("date BETWEEN first_date AND last_date")
    )


def _add_placeholder_rows(
    df: DataFrame, column: str, values: Sequence[int]
) -> DataFrame:
    """Append a row per value with only ``column`` set, so groups without any pairs still appear in the output."""
    return stack(
        [
            df,
            create_local_dataframe(
                df.sparkSession, [(value,) for value in values], f"{column} int"
            ),
        ]
    )
