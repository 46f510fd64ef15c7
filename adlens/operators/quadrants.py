"""Assign action quadrants by comparing CPA and conversion rate with the portfolio medians."""

from pyspark.sql import DataFrame

from adlens.distributed.medians import with_medians
from adlens.functions.dates import MONTH_START, previous_period_value
from adlens.functions.frames import with_global_aggregates
from adlens.functions.metrics import (
    share_of_total,
    summarize,
    summarize_and_materialize,
)
from adlens.operators.views import campaign_performance
from adlens.schemas import AD_GROUP_KEY, CAMPAIGN_KEY, NAMED_CAMPAIGN_KEY
from adlens.session import materialize

# Quadrant labels, in order: low CPA and high CVR, low CPA only, high CVR only, neither.
SCALE = "Scale"
OPTIMIZE_FUNNEL = "Optimize Funnel"
REDUCE_COST = "Reduce Cost"
FIX_OR_KILL = "Fix or Kill"

# A tie with a median counts as favourable. Rows without conversions or clicks are classified as FIX_OR_KILL.
_QUADRANT_EXPR = f"""
    CASE WHEN cpa IS NULL OR cvr IS NULL THEN '{FIX_OR_KILL}'
         WHEN cpa <= median_cpa THEN if(cvr >= median_cvr, '{SCALE}', '{OPTIMIZE_FUNNEL}')
         ELSE if(cvr >= median_cvr, '{REDUCE_COST}', '{FIX_OR_KILL}') END AS quadrant"""

_REPORT_COLUMNS = (
    *NAMED_CAMPAIGN_KEY,
    *(
        "spend",
        "conversions",
        "clicks",
        "impressions",
        "cpa",
        "cvr",
        "ctr",
        "active_days",
    ),
    *("quadrant", "median_cpa", "median_cvr"),
)


def with_quadrant(df: DataFrame, **median_options) -> DataFrame:
    """Add the exact medians of ``cpa`` and ``cvr`` using ``with_medians``, and each row's ``quadrant``."""
    return with_medians(df, ["cpa", "cvr"], **median_options).selectExpr(
        "*", _QUADRANT_EXPR
    )


def campaign_quadrant(fact: DataFrame, median: str = "continuous") -> DataFrame:
    """Return each campaign's totals and quadrant, using unweighted medians across campaigns.

    ``median="upper"`` takes the greater of two middle values instead of their mean, so that each threshold is
    an observed campaign value.
    """
    return with_quadrant(
        materialize(campaign_performance(fact)), kind=median
    ).selectExpr(*_REPORT_COLUMNS)


def campaign_quadrant_view(fact: DataFrame) -> DataFrame:
    """Build ``campaign_quadrant`` lazily. Scans ``fact`` twice, but triggers no job and materializes nothing."""
    return with_quadrant(campaign_performance(fact), lazy=True).selectExpr(
        *_REPORT_COLUMNS
    )


def quadrant_totals(fact: DataFrame) -> DataFrame:
    """Return each campaign's spend, conversions and quadrant, avoiding the cost of counting active days."""
    return with_quadrant(
        summarize_and_materialize(fact, NAMED_CAMPAIGN_KEY, "clicks", "conversions")
    )


def quadrant_shares(campaigns: DataFrame) -> DataFrame:
    """Compute ``quadrant_summary`` from campaigns that are already classified."""
    return summarize(campaigns, ["quadrant"], "count(*) AS campaigns").selectExpr(
        *("quadrant", "campaigns", "spend", "conversions"),
        f"{share_of_total('campaigns')} AS campaign_share",
        f"{share_of_total('spend_micros')} AS spend_share",
        f"{share_of_total('conversions')} AS conversion_share",
    )


def quadrant_summary(fact: DataFrame) -> DataFrame:
    """Return each quadrant's campaign count, spend and conversions, and its share of each total."""
    return quadrant_shares(quadrant_totals(fact))


def monthly_quadrant_moves(fact: DataFrame) -> DataFrame:
    """Classify campaigns against each month's medians, and include the previous month's quadrant."""
    monthly_totals = summarize_and_materialize(
        fact, [MONTH_START, *CAMPAIGN_KEY], "clicks", "conversions"
    )
    previous = previous_period_value("quadrant", CAMPAIGN_KEY, "month_start", "1 MONTH")
    classified = with_quadrant(monthly_totals, period="month_start")
    return classified.selectExpr(
        "month_start",
        *CAMPAIGN_KEY,
        "cpa",
        "cvr",
        "quadrant",
        f"{previous} AS previous_quadrant",
    )


def approx_ad_group_quadrant(fact: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Classify ad groups against approximate medians with a relative rank error of at most ``1 / accuracy``."""
    ad_groups = summarize(fact, AD_GROUP_KEY).selectExpr(*AD_GROUP_KEY, "cpa", "cvr")
    medians = (
        f"percentile_approx({metric}, 0.5, {accuracy:d}) AS median_{metric}"
        for metric in ("cpa", "cvr")
    )
    return with_global_aggregates(ad_groups, *medians).selectExpr("*", _QUADRANT_EXPR)
