"""Facebook ad fatigue: how performance changes as ad frequency increases."""

from pyspark.sql import DataFrame

from adlens.functions.dates import WEEK_START, previous_period_value
from adlens.functions.frames import aggregate
from adlens.functions.metrics import relative_change, summarize
from adlens.functions.money import to_micros
from adlens.platforms import FACEBOOK_FILTER


def frequency_fatigue(
    fact: DataFrame, start: float = 1.15, width: float = 0.05
) -> DataFrame:
    """Compute mean row-level CPA and CTR per frequency bin, and their change from the previous non-empty bin.

    Bin ``k`` starts at ``start + k * width``, inclusive. Edges are compared in fixed point because floating-point
    error would put a value such as 1.20 in the bin below.
    """
    if width <= 0:
        raise ValueError("The width of a bin must be positive.")
    start_micros = to_micros(f"{start}D")
    width_micros = to_micros(f"{width}D")
    bins = aggregate(
        fact.filter(f"{FACEBOOK_FILTER} AND frequency IS NOT NULL"),
        [
            f"floor(({to_micros('frequency')} - {start_micros}) / {width_micros}) AS bin_index"
        ],
        "count(*) AS observations",
        "avg(cpa) AS avg_cpa",
        "avg(ctr) AS avg_ctr",
    )
    return bins.selectExpr(
        "bin_index",
        f"({start_micros} + bin_index * {width_micros}) / 1e6 AS bin_low",
        f"({start_micros} + (bin_index + 1) * {width_micros}) / 1e6 AS bin_high",
        *("observations", "avg_cpa", "avg_ctr"),
        f"{relative_change('avg_cpa', 'lag(avg_cpa) OVER (ORDER BY bin_index)')} AS cpa_change",
        f"{relative_change('avg_ctr', 'lag(avg_ctr) OVER (ORDER BY bin_index)')} AS ctr_change",
    )


def frequency_fatigue_alerts(
    fact: DataFrame, cap: float = 3.0, warning_threshold: float = 2.5
) -> DataFrame:
    """Return ad set weeks whose mean frequency exceeds ``cap``, or exceeds ``warning_threshold`` while CPA rises."""
    ad_set_key = ("campaign_id", "ad_group_id")
    # Divide exact totals once, so rounding error cannot push a mean of exactly 2.5 over a threshold of 2.5.
    mean_frequency = f"try_divide(sum({to_micros('frequency')}), count(frequency) * 1e6) AS avg_frequency"
    weekly_metrics = summarize(
        fact.filter(FACEBOOK_FILTER), [*ad_set_key, WEEK_START], mean_frequency
    ).selectExpr(
        "campaign_id",
        "ad_group_id AS ad_set_id",
        *("week_start", "avg_frequency", "cpa"),
        f"{previous_period_value('cpa', ad_set_key, 'week_start', '1 WEEK')} AS previous_cpa",
    )
    flagged = weekly_metrics.selectExpr(
        "*",
        f"(avg_frequency > {cap}D) IS TRUE AS over_cap",
        f"(avg_frequency > {warning_threshold}D AND cpa > previous_cpa) IS TRUE AS fatigued",
    )
    return flagged.filter("over_cap OR fatigued")
