"""Weekly and day-of-week performance trends. Weeks run from Monday to Sunday.

The unpartitioned windows in this module run on data already aggregated to one row per week or weekday.
"""

from pyspark.sql import DataFrame

from adlens.functions.dates import WEEK_START, previous_period_value
from adlens.functions.frames import aggregate
from adlens.functions.metrics import relative_change, summarize, aggregate_delivery
from adlens.functions.money import cost_per
from adlens.schemas import CAMPAIGN_KEY


def weekly_trend(fact: DataFrame) -> DataFrame:
    """Aggregate spend, delivery and efficiency metrics by week and platform, including partial weeks."""
    return summarize(fact, [WEEK_START, "platform"]).selectExpr(
        "week_start",
        "platform",
        "spend",
        "impressions",
        "clicks",
        "conversions",
        "cpa",
        "ctr",
        "cpc",
    )


def weekly_momentum(fact: DataFrame) -> DataFrame:
    """Compute weekly portfolio totals and their growth relative to the previous week with data."""
    weekly_df = summarize(fact, [WEEK_START]).selectExpr(
        "*",
        "lag(struct(conversions, spend_micros)) OVER (ORDER BY week_start) AS previous",
    )
    return weekly_df.selectExpr(
        "week_start",
        "weekofyear(week_start) AS week_num",
        *("spend", "conversions", "clicks", "impressions", "cpa", "ctr"),
        "previous.conversions AS prev_week_conv",
        f"{relative_change('conversions', 'previous.conversions')} AS wow_conv_change",
        f"{relative_change('spend_micros', 'previous.spend_micros')} AS wow_spend_change",
    )


def period_growth(fact: DataFrame) -> DataFrame:
    """Compute spend and CPA growth between the first and last complete weeks.

    Partial weeks at either end of the date range are excluded because they would distort growth.
    The result is empty if there is no complete week.
    """
    weekly_df = summarize(
        fact, [WEEK_START], "min(date) AS first_date", "max(date) AS last_date"
    ).selectExpr(
        "*",
        "week_start >= min(first_date) OVER () AND week_start + 6 <= max(last_date) OVER () AS complete",
    )
    week_struct = "struct(week_start, spend, cpa)"
    endpoints_df = aggregate(
        weekly_df.filter("complete"),
        [],
        f"min({week_struct}) AS opening",
        f"max({week_struct}) AS closing",
    )
    return endpoints_df.filter("opening IS NOT NULL").selectExpr(
        "opening.week_start AS first_week",
        "closing.week_start AS last_week",
        "opening.spend AS first_spend",
        "closing.spend AS last_spend",
        "opening.cpa AS first_cpa",
        "closing.cpa AS last_cpa",
        f"{relative_change('closing.spend', 'opening.spend')} AS spend_growth",
        f"{relative_change('closing.cpa', 'opening.cpa')} AS cpa_growth",
    )


def day_of_week(fact: DataFrame) -> DataFrame:
    """Compute totals, efficiency metrics and the number of dates per weekday (Sunday = 1)."""
    weekday_exprs = [
        "date_format(date, 'EEEE') AS day_name",
        "dayofweek(date) AS day_num",
    ]
    return summarize(
        aggregate_delivery(fact, ["date"]), weekday_exprs, "count(*) AS num_days"
    ).selectExpr(
        "day_name",
        "day_num",
        *(
            f"{metric} AS total_{metric}"
            for metric in ("spend", "conversions", "clicks", "impressions")
        ),
        *("cpa", "cvr", "ctr", "num_days"),
    )


def weekday_averages(fact: DataFrame) -> DataFrame:
    """Rank weekdays by CPA and compute their average daily spend and conversions.

    Totals are divided by each weekday's date count so that a month with five Tuesdays does not inflate Tuesday.
    """
    return day_of_week(fact).selectExpr(
        "day_name",
        "num_days",
        "total_spend / num_days AS avg_spend",
        "total_conversions / num_days AS avg_conversions",
        "cpa",
        "cvr",
        "row_number() OVER (ORDER BY cpa NULLS LAST, day_name) AS cpa_rank",
    )


def cpa_change_decomposition(fact: DataFrame) -> DataFrame:
    """Decompose each platform's CPA change between consecutive calendar weeks into three additive effects.

    For campaigns with conversions in both weeks, ``rate_effect`` captures changes in campaign-level CPA and
    ``mix_effect`` captures shifts in conversion share. ``turnover_effect`` covers all other campaigns.
    """
    prev_week_expr = previous_period_value(
        "struct(spend_micros, conversions, cpa)", CAMPAIGN_KEY, "week_start", "1 WEEK"
    )
    campaign_weekly_df = summarize(fact, [*CAMPAIGN_KEY, WEEK_START]).selectExpr(
        "*", f"{prev_week_expr} AS before"
    )

    def sum_if_continuing(value_expr: str) -> str:
        return f"sum(if(conversions > 0 AND before.conversions > 0, {value_expr}, 0))"

    platform_weekly_df = summarize(
        campaign_weekly_df,
        ["platform", "week_start"],
        f"{sum_if_continuing('before.conversions * (cpa - before.cpa)')} AS repricing",
        f"{sum_if_continuing('before.conversions * cpa')} AS old_mix_at_new_cpa",
        f"{sum_if_continuing('spend_micros')} AS continuing_micros",
        f"{sum_if_continuing('before.spend_micros')} AS continuing_micros_before",
    )
    prev_week_expr = previous_period_value(
        "struct(spend_micros, conversions, cpa)", ("platform",), "week_start", "1 WEEK"
    )
    turnover_expr = cost_per("spend_micros - continuing_micros", "conversions")
    prev_turnover_expr = cost_per(
        "before.spend_micros - continuing_micros_before", "before.conversions"
    )
    new_mix_expr = cost_per("continuing_micros", "conversions")
    return (
        platform_weekly_df.selectExpr("*", f"{prev_week_expr} AS before")
        .filter("conversions > 0 AND before.conversions > 0")
        .selectExpr(
            "week_start",
            "platform",
            "cpa",
            "before.cpa AS previous_cpa",
            "repricing / before.conversions AS rate_effect",
            f"{new_mix_expr} - old_mix_at_new_cpa / before.conversions AS mix_effect",
            f"{turnover_expr} - {prev_turnover_expr} AS turnover_effect",
        )
    )
