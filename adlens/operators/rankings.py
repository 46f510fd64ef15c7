"""Campaign rankings by efficiency and conversion volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.distributed.ordering import with_running_totals
from adlens.distributed.skyline import filter_pareto_optimal
from adlens.functions.dates import WEEK_START
from adlens.functions.frames import aggregate, with_scalar_columns
from adlens.functions.metrics import summarize_and_materialize
from adlens.schemas import CAMPAIGN_KEY
from adlens.session import materialize


def efficient_frontier(fact: DataFrame) -> DataFrame:
    """Return the campaigns that are Pareto-optimal on CPA, conversion rate and conversions."""
    campaigns = summarize_and_materialize(fact, CAMPAIGN_KEY, "clicks", "conversions")
    candidates = campaigns.filter("spend > 0 AND clicks > 0 AND conversions > 0")
    frontier = filter_pareto_optimal(candidates, ["cpa", "-cvr", "-conversions"])
    return frontier.selectExpr(*CAMPAIGN_KEY, "spend", "conversions", "cpa", "cvr")


def cumulative_efficiency_curve(fact: DataFrame) -> DataFrame:
    """Rank campaigns by ascending CPA and compute their cumulative shares of spend and conversions."""
    campaigns = summarize_and_materialize(fact, CAMPAIGN_KEY, "conversions")
    curve = with_running_totals(
        campaigns,
        [F.asc_nulls_last("cpa"), *CAMPAIGN_KEY],
        cpa_rank="1",
        micros_so_far="spend_micros",
        conversions_so_far="conversions",
    )
    totals = aggregate(
        campaigns,
        [],
        "sum(spend_micros) AS all_micros",
        "sum(conversions) AS all_conversions",
    )
    return with_scalar_columns(curve, totals).selectExpr(
        *(*CAMPAIGN_KEY, "spend", "conversions", "cpa", "cpa_rank"),
        "try_divide(micros_so_far, all_micros) AS cum_spend_share",
        "try_divide(conversions_so_far, all_conversions) AS cum_conversion_share",
    )


def weekly_top_campaigns(fact: DataFrame, top: int = 5) -> DataFrame:
    """Return the ``top`` campaigns per platform and week by conversions, then lower spend, with prior-week ranks.

    A full ranking would sort each platform's week in a single task. Instead, each task keeps its local top N, and
    a top campaign's previous rank is the count of campaigns that ranked at or above it in the previous week.
    """
    # Every campaign is compared with every top campaign of its platform and week, so this only scales to small N.
    if not 1 <= top <= 100:
        raise ValueError("A leader board has between 1 and 100 places.")
    group_key = ["week_start", "platform"]
    weekly_metrics = summarize_and_materialize(
        fact, [WEEK_START, *CAMPAIGN_KEY], "conversions"
    )
    rank_expr = "row_number() OVER (PARTITION BY week_start, platform ORDER BY conversions DESC, spend, campaign_id)"
    top_campaigns = materialize(
        weekly_metrics.selectExpr("*", f"{rank_expr} AS place").filter(
            f"place <= {top:d}"
        )
    )

    # Every DataFrame broadcast below has at most ``top`` rows per week and platform.
    previous_week = weekly_metrics.selectExpr(
        "week_start + 7 AS week_start",
        *CAMPAIGN_KEY,
        "struct(-conversions, spend, campaign_id) AS standing",
    )
    top_history = previous_week.join(
        F.broadcast(top_campaigns), [*group_key, "campaign_id"], "left_semi"
    )
    pairs = previous_week.selectExpr(*group_key, "standing AS rival").join(
        F.broadcast(top_history), group_key
    )
    previous_ranks = aggregate(
        pairs,
        [*group_key, "campaign_id"],
        "count_if(rival <= standing) AS previous_rank",
    )
    totals = aggregate(weekly_metrics, group_key, "sum(conversions) AS all_conversions")
    return (
        top_campaigns.join(F.broadcast(totals), group_key)
        .join(F.broadcast(previous_ranks), [*group_key, "campaign_id"], "left")
        .selectExpr(
            *group_key,
            "campaign_id",
            "bigint(place) AS week_rank",
            *("spend", "conversions", "cpa"),
            "try_divide(conversions, all_conversions) AS conversion_share",
            "previous_rank",
        )
    )
