"""Attribute conversions to the platforms that caused them, not only to the one with the last click.

A channel is a platform, with brand search treated separately because it captures demand generated elsewhere.
A channel's daily lift is the ratio of its actual to expected conversions, where the expectation is each campaign's
spend times its average conversions per unit of spend. Lift is regressed on the other platforms' adstock, and
conversions are reattributed to another platform only if its effect is significantly positive.

During shopping seasons all platforms spend more and convert better, which resembles a halo effect in every direction.
The regression therefore controls for day of week, a piecewise linear trend with knots every two weeks, and the lift
of the rest of the market.

These estimates are observational and extrapolate linearly to zero spend. They indicate where a holdout experiment
is worth running, and do not replace ``geo_holdout_effects``.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from adlens.functions.frames import aggregate, create_local_dataframe, stack
from adlens.functions.metrics import (
    relative_change,
    summarize,
    sum_columns,
    aggregate_delivery,
)
from adlens.models.carryover import Estimate, estimate_halo, compute_adstock
from adlens.platforms import BRAND_SEARCH_FILTER
from adlens.schemas import CAMPAIGN_KEY
from adlens.session import materialize

DECAY_PCTS = range(0, 100, 10)
CONFIDENCE = 0.95

# Corrects for testing eight channel-platform pairs, keeping the family-wise error rate below 1%.
_ATTRIBUTION_CONFIDENCE = 0.998

_TREND_DAYS = 14

_EFFECT_SCHEMA = (
    "platform string, brand_search boolean, caused_by string, days int, channel_conversions bigint, status string,"
    " decay_pct int, halo_conversions double, halo_low double, halo_high double"
)


def halo_effects(fact: DataFrame, brand_search: str = BRAND_SEARCH_FILTER) -> DataFrame:
    """Estimate each channel's conversions ``caused_by`` every other platform, with a 95% confidence interval.

    The ``status`` is 'clear' if the effect is significantly positive and 'unclear' otherwise. It is 'undetermined',
    with null estimates, if the channel has too few days or the platform's spend is too regular to identify an effect.
    """
    return _estimate_halo_effects(_aggregate_channel_days(fact, brand_search))


def cross_platform_attribution(
    fact: DataFrame, brand_search: str = BRAND_SEARCH_FILTER
) -> DataFrame:
    """Return each platform's conversions and CPA, both last-click and adjusted for significant halo effects.

    Total conversions are preserved. Effects that together exceed a channel's conversions are scaled down
    proportionally. The interval from ``attributed_low`` to ``attributed_high`` covers the uncertainty of the credited
    effects, and the last three columns count the platform's incoming and outgoing effects by status.
    """
    channel_days = _aggregate_channel_days(fact, brand_search)
    halo_sum = "sum(if(status = 'clear', halo_conversions, 0)) OVER (PARTITION BY platform, brand_search)"
    credited = _estimate_halo_effects(channel_days).selectExpr(
        "*",
        f"if(status = 'clear', least(try_divide(greatest(channel_conversions, 0), {halo_sum}), 1), NULL) AS share",
    )
    transfers = credited.selectExpr(
        "status",
        "pow(share * (halo_high - halo_conversions), 2) AS squared_margin",
        "stack(2, caused_by, share * halo_conversions, 0D, platform, 0D, share * halo_conversions)"
        " AS (platform, gained, ceded)",
    )
    status_columns = {
        status: f"{status}_effects" for status in ("clear", "unclear", "undetermined")
    }
    platform_totals = summarize(
        stack([channel_days, transfers]),
        ["platform"],
        *sum_columns("gained", "ceded"),
        "sqrt(zeroifnull(sum(squared_margin))) AS margin",
        *(
            f"count_if(status = '{status}') AS {name}"
            for status, name in status_columns.items()
        ),
    )
    return platform_totals.selectExpr(
        "platform",
        "spend",
        "conversions AS last_click_conversions",
        "zeroifnull(gained) AS halo_gained",
        "zeroifnull(ceded) AS halo_ceded",
        "conversions + halo_gained - halo_ceded AS attributed_conversions",
        "attributed_conversions - margin AS attributed_low",
        "attributed_conversions + margin AS attributed_high",
        "cpa AS last_click_cpa",
        "try_divide(spend, attributed_conversions) AS attributed_cpa",
        f"{relative_change('attributed_cpa', 'cpa')} AS cpa_change",
        *status_columns.values(),
    )


def _aggregate_channel_days(fact: DataFrame, brand_search: str) -> DataFrame:
    """Aggregate daily totals per channel, including the conversions ``expected`` from its own spend."""
    campaign_days = aggregate_delivery(
        fact, [*CAMPAIGN_KEY, f"({brand_search}) IS TRUE AS brand_search", "date"]
    )
    window = f"OVER (PARTITION BY {', '.join(CAMPAIGN_KEY)}, brand_search)"
    clipped_spend = "greatest(spend_micros, 0)"
    expected_expr = f"{clipped_spend} * try_divide(sum(conversions) {window}, sum({clipped_spend}) {window}) AS expected"
    channel_days = aggregate(
        campaign_days.selectExpr("*", expected_expr),
        ["platform", "brand_search", "unix_date(date) AS day"],
        *sum_columns("spend_micros", "conversions", "expected"),
    )
    return materialize(channel_days)


def _estimate_halo_effects(channel_days: DataFrame) -> DataFrame:
    # At most two rows per platform and date are collected to the driver.
    daily_pdf = channel_days.toArrow().to_pandas().set_index("day").sort_index()
    spend = daily_pdf.pivot_table(
        "spend_micros", index="day", columns="platform", aggfunc="sum", fill_value=0.0
    )
    adstocks = {
        platform: pd.DataFrame(
            {
                pct: compute_adstock(series.index, series.to_numpy(), pct / 100)
                for pct in DECAY_PCTS
            },
            series.index,
        )
        for platform, series in spend.items()
    }

    effects = []
    non_brand = daily_pdf[(daily_pdf["expected"] > 0) & ~daily_pdf["brand_search"]]
    for (platform, is_brand_search), group in daily_pdf.groupby(
        ["platform", "brand_search"]
    ):
        channel = group[group["expected"] > 0]
        market = non_brand[is_brand_search | (non_brand["platform"] != platform)]
        other_adstocks = {
            other: adstock.loc[channel.index]
            for other, adstock in adstocks.items()
            if other != platform
        }
        channel_stats = (len(channel), int(group["conversions"].sum()))
        for other, estimate in _estimate_channel_effects(
            channel, other_adstocks, _build_controls(channel.index.to_numpy(), market)
        ).items():
            effects.append(
                (
                    platform,
                    bool(is_brand_search),
                    other,
                    *channel_stats,
                    *_summarize_estimate(estimate),
                )
            )
    return create_local_dataframe(channel_days.sparkSession, effects, _EFFECT_SCHEMA)


def _build_controls(days: np.ndarray, market: pd.DataFrame) -> np.ndarray:
    totals = market.groupby("day")[["conversions", "expected"]].sum()
    market_lift = (totals["conversions"] / totals["expected"]).reindex(
        days, fill_value=1.0
    )
    weekday_dummies = (days % 7 == weekday for weekday in range(7))
    trend = (
        np.maximum(days - knot, 0) for knot in days[: -_TREND_DAYS // 2 : _TREND_DAYS]
    )
    return np.column_stack([market_lift, *weekday_dummies, *trend])


def _estimate_channel_effects(
    channel: pd.DataFrame,
    platform_adstocks: dict[str, pd.DataFrame],
    controls: np.ndarray,
) -> dict[str, Estimate | None]:
    """Estimate each platform's effect on one channel by forward selection.

    Each round adds the most significant platform to the controls, until no remaining effect is significant.
    """
    if channel.empty:
        return dict.fromkeys(platform_adstocks)
    series = (
        channel.index.to_numpy(),
        channel["conversions"].to_numpy(),
        channel["expected"].to_numpy(),
    )
    estimates = {}
    candidates = dict(platform_adstocks)
    while candidates:
        for platform, adstocks in candidates.items():
            estimates[platform] = estimate_halo(
                *series,
                {pct: adstock.to_numpy() for pct, adstock in adstocks.items()},
                controls,
            )
        if not (
            significant := [
                platform
                for platform in candidates
                if _summarize_estimate(estimates[platform])[0] == "clear"
            ]
        ):
            break
        selected = min(
            significant,
            key=lambda platform: estimates[platform].error
            / estimates[platform].conversions,
        )
        controls = np.column_stack(
            [controls, candidates.pop(selected)[estimates[selected].decay_pct]]
        )
    return estimates


def _summarize_estimate(estimate: Estimate | None) -> tuple:
    """Return the status, decay percentage, halo conversions and confidence bounds."""
    if estimate is None:
        return "undetermined", None, None, None, None
    effect = estimate.conversions
    margin = estimate.margin(CONFIDENCE)
    status = "clear" if effect > estimate.margin(_ATTRIBUTION_CONFIDENCE) else "unclear"
    return status, estimate.decay_pct, effect, effect - margin, effect + margin
