"""Google's auction signals: quality score and search impression share."""

from pyspark.sql import DataFrame

from adlens.distributed.ordering import with_running_totals
from adlens.functions.frames import with_global_aggregates
from adlens.functions.metrics import relative_change, summarize, sum_columns
from adlens.platforms import GOOGLE_FILTER
from adlens.schemas import DELIVERY_METRICS


def google_quality_score(fact: DataFrame) -> DataFrame:
    """Summarize cost and efficiency by quality score, in ascending order with the null group first."""
    scores = summarize(
        fact.filter(GOOGLE_FILTER), ["quality_score"], "count(*) AS observations"
    )
    total_exprs = (
        f"{measure} AS total_{measure}"
        for measure in ("spend", "conversions", "clicks")
    )
    report = scores.selectExpr(
        "quality_score", "observations", *total_exprs, "cpa", "cpc AS avg_cpc", "ctr"
    )
    return report.orderBy("quality_score")


def quality_score_campaigns(fact: DataFrame) -> DataFrame:
    """Return totals by quality score and campaign name. Names stay in separate rows, as there can be millions."""
    scored = fact.filter(f"{GOOGLE_FILTER} AND quality_score IS NOT NULL")
    campaign_totals = summarize(
        scored, ["quality_score", "campaign_name"], "count(*) AS observations"
    )
    return campaign_totals.selectExpr(
        "quality_score", "campaign_name", "observations", *DELIVERY_METRICS, "cpa"
    )


def quality_score_steps(campaigns: DataFrame) -> DataFrame:
    """Compute ``quality_score_leverage`` from the output of ``quality_score_campaigns``."""
    scores = summarize(
        campaigns,
        ["quality_score"],
        *sum_columns("observations"),
        "count(*) AS campaigns",
    )
    cpa_changes = scores.selectExpr(
        *("quality_score", "observations", "campaigns", "cpa"),
        "cpc AS avg_cpc",
        "lag(quality_score) OVER (ORDER BY quality_score) AS previous_score",
        f"{relative_change('cpa', 'lag(cpa) OVER (ORDER BY quality_score)')} AS cpa_change",
    )
    return cpa_changes.selectExpr("*", "avg(cpa_change) OVER () AS mean_cpa_change")


def quality_score_leverage(fact: DataFrame) -> DataFrame:
    """Compute the relative change in CPA between successive quality scores, and the mean of those changes."""
    return quality_score_steps(quality_score_campaigns(fact))


def impression_share_headroom(fact: DataFrame) -> DataFrame:
    """Estimate each campaign's additional conversions at 100% impression share and its current conversion rate."""
    headroom = _estimate_headroom(fact).selectExpr(
        "campaign_id",
        "avg_share",
        "1 - avg_share AS lost_share",
        "conversions",
        "extra_conversions",
    )
    return with_global_aggregates(
        headroom, "sum(extra_conversions) AS total_extra_conversions"
    )


def headroom_priorities(fact: DataFrame) -> DataFrame:
    """Rank campaigns with lost impression share by ascending CPA, with the cumulative budget to recover it.

    Extra conversions are priced at the campaign's current CPA, so the costs are lower bounds.
    """
    candidates = _estimate_headroom(fact).filter("extra_conversions > 0 AND cpa > 0")
    cost_estimates = candidates.selectExpr(
        "campaign_id",
        "avg_share",
        "cpa",
        "extra_conversions",
        "extra_conversions * cpa AS extra_spend",
    )
    return with_running_totals(
        cost_estimates,
        ["cpa", "campaign_id"],
        priority="1",
        cum_extra_conversions="extra_conversions",
        cum_extra_spend="extra_spend",
    )


def _estimate_headroom(fact: DataFrame) -> DataFrame:
    campaigns = summarize(
        fact.filter(GOOGLE_FILTER),
        ["campaign_id"],
        "avg(search_impression_share) AS avg_share",
    )
    return campaigns.selectExpr(
        "*", "try_divide(conversions * (1 - avg_share), avg_share) AS extra_conversions"
    )
