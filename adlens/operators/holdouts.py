"""Geo holdout tests: measure how pausing a platform in some regions affects each channel's conversions."""

from pyspark.sql import DataFrame

from adlens.functions.frames import aggregate
from adlens.functions.metrics import sum_columns
from adlens.platforms import BRAND_SEARCH_FILTER

_CHANNEL_EXPR = f"if({BRAND_SEARCH_FILTER}, 'google_brand', platform) AS channel"


def geo_holdout_effects(
    regional: DataFrame, tests: DataFrame, window_days: int = 14
) -> DataFrame:
    """Estimate the share of conversions lost in the test regions, with its standard error, per test and channel.

    Compares the first ``window_days`` of each test with a pre-period of the same length. ``expected`` is the
    counterfactual: the test regions' conversions had they grown at the rate of all other (control) regions. The
    standard error is derived from the dispersion of growth across control regions. A loss in a channel other than
    the paused platform is an experimentally measured halo effect. Rows with a null region are excluded.
    """
    daily = aggregate(
        regional.filter("region IS NOT NULL"),
        ["date", _CHANNEL_EXPR, "region"],
        *sum_columns("conversions"),
    )
    test_dates = tests.selectExpr(
        "test_id",
        "platform AS paused_platform",
        "start_date",
        "regions",
        f"explode(sequence(start_date - {window_days:d}, start_date + {window_days - 1:d})) AS date",
    )
    experiment_key = ["test_id", "channel", "paused_platform"]
    region_totals = aggregate(
        daily.join(test_dates, "date"),
        [
            *experiment_key,
            "region",
            "array_contains(regions, region) IS TRUE AS paused",
        ],
        "sum(if(date < start_date, conversions, 0)) AS before",
        "sum(if(date < start_date, 0, conversions)) AS during",
    )

    control_sums = (
        f"sum(if(paused, 0, {period})) OVER (PARTITION BY test_id, channel)"
        for period in ("during", "before")
    )
    weighted_sq_residual = (
        "if(NOT paused AND before > 0, pow(during - growth * before, 2) / before, NULL)"
    )
    totals = aggregate(
        region_totals.selectExpr(
            "*", f"try_divide({', '.join(control_sums)}) AS growth"
        ),
        experiment_key,
        *(
            f"sum(if(paused, {period}, 0)) AS test_{period}"
            for period in ("before", "during")
        ),
        *(
            f"sum(if(paused, 0, {period})) AS control_{period}"
            for period in ("before", "during")
        ),
        f"try_divide(sum({weighted_sq_residual}), count({weighted_sq_residual}) - 1) AS dispersion",
    )
    variance = "try_divide(dispersion * test_before * (1 + try_divide(test_before, control_before)), pow(expected, 2))"
    return totals.selectExpr(
        "* EXCEPT (dispersion)",
        "try_divide(control_during, control_before) * test_before AS expected",
        "1 - try_divide(test_during, expected) AS lost_share",
        f"if({variance} >= 0, sqrt({variance}), NULL) AS std_error",
    )
