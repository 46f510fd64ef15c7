"""The insight report: twelve findings, stored as one consistent set of tables."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from adlens.functions.frames import stack
from adlens.functions.metrics import sum_columns, aggregate_delivery, with_metrics
from adlens.functions.money import exact_sum
from adlens.operators import (
    budget,
    elasticity,
    frequency,
    halo,
    profiling,
    quadrants,
    search,
    targets,
    trends,
    video,
    views,
)
from adlens.schemas import NAMED_CAMPAIGN_KEY
from adlens.session import materialize, run_concurrently
from adlens.warehouse.store import Table, Update, Warehouse

# Maps each finding, in report order, to its supporting tables.
FINDINGS = {
    "Allocation gap": ("allocation_gap", "platform_summary", "dataset_profile"),
    "Action quadrants": ("campaign_quadrant", "quadrant_summary"),
    "Halo effect": ("halo_correlation",),
    "Quality score leverage": (
        "quality_score_leverage",
        "quality_score_campaigns",
        "target_cpa_savings",
    ),
    "Spend elasticity": ("spend_elasticity",),
    "Impression share headroom": ("impression_share_headroom",),
    "Video funnel": ("tiktok_video_funnel", "video_retention"),
    "Social signals": ("social_signal_correlation",),
    "Frequency fatigue": ("frequency_fatigue",),
    "Weekly momentum": ("weekly_momentum", "period_growth", "daily_channel_summary"),
    "Weekday patterns": ("weekday_averages",),
    "Budget reallocation": ("budget_reallocation",),
}


def publish_insight_report(
    warehouse: Warehouse, fact: DataFrame, cpa_targets: DataFrame, scenarios: DataFrame
) -> DataFrame:
    """Write the tables for the twelve findings, and return the report's table of contents.

    A DataFrame resolves its input files when it is created, so all findings use the same snapshot of ``fact``, and
    readers switch from the previous report to this one atomically.
    """
    with warehouse.update() as update:
        fact_builders = {
            "dataset_profile": profiling.dataset_profile,
            "quality_score_campaigns": search.quality_score_campaigns,
            "impression_share_headroom": search.impression_share_headroom,
            "social_signal_correlation": video.social_signal_correlation,
            "frequency_fatigue": frequency.frequency_fatigue,
        }
        daily_builders = {
            "daily_channel_summary": views.daily_channel_summary,
            "campaign_quadrant": quadrants.campaign_quadrant,
            "halo_correlation": halo.halo_correlation,
            "spend_elasticity": elasticity.spend_elasticity,
            "tiktok_video_funnel": video.tiktok_video_funnel,
        }
        sources = (
            (fact_builders, fact),
            (daily_builders, _aggregate_campaign_daily(fact)),
        )
        reports = _write_reports(
            update,
            {
                name: partial(builders[name], df)
                for builders, df in sources
                for name in builders
            },
        )

        # The metrics are additive, so the remaining tables roll up the summaries without rescanning the fact table.
        daily_df = reports["daily_channel_summary"]
        campaigns_df = reports["campaign_quadrant"]
        rollup_builders = {
            "allocation_gap": partial(views.allocation_gap, daily_df),
            "platform_summary": partial(views.platform_summary, daily_df),
            "quadrant_summary": partial(quadrants.quadrant_shares, campaigns_df),
            "quality_score_leverage": partial(
                search.quality_score_steps, reports["quality_score_campaigns"]
            ),
            "target_cpa_savings": partial(
                targets.target_cpa_savings, campaigns_df, cpa_targets
            ),
            "video_retention": partial(
                video.compare_with_baseline, reports["tiktok_video_funnel"]
            ),
            "weekly_momentum": partial(trends.weekly_momentum, daily_df),
            "period_growth": partial(trends.period_growth, daily_df),
            "weekday_averages": partial(trends.weekday_averages, daily_df),
            "budget_reallocation": partial(
                budget.project_scenarios, campaigns_df, scenarios
            ),
        }
        reports |= _write_reports(update, rollup_builders)

    return stack(
        reports[name].selectExpr(
            f"{number} AS finding",
            f"'{title}' AS title",
            f"'insight_{name}' AS table_name",
            "count(*) AS row_count",
        )
        for number, (title, names) in enumerate(FINDINGS.items(), start=1)
        for name in names
    )


def _aggregate_campaign_daily(fact: DataFrame) -> DataFrame:
    """Pre-aggregate the fact table by campaign and date, for reports that only need additive metrics."""
    count_columns = (
        "video_views",
        *(f"video_watch_{stage}" for stage in (25, 50, 75, 100)),
        "likes",
        "shares",
        "comments",
    )
    revenue_expr = f"{exact_sum('conversion_value')} AS conversion_value"
    daily_df = aggregate_delivery(
        fact, [*NAMED_CAMPAIGN_KEY, "date"], revenue_expr, *sum_columns(*count_columns)
    )
    return with_metrics(materialize(daily_df))


def _write_reports(
    update: Update, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and write the reports concurrently, and return the stored tables by report name."""
    tables = {name: Table(f"insight_{name}") for name in builders}

    def write_report(name: str) -> None:
        update.replace(tables[name], builders[name]())

    run_concurrently(update.spark, (partial(write_report, name) for name in builders))
    return {name: update.read(table) for name, table in tables.items()}
