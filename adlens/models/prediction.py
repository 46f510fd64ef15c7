"""Conversion prediction and forecasting, evaluated on a holdout of the most recent days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.distributed.groups import with_group_totals
from adlens.functions.frames import aggregate, explode_values
from adlens.functions.metrics import sum_columns
from adlens.schemas import AD_GROUP_KEY, CAMPAIGN_KEY, FACT_GRAIN
from adlens.session import materialize

# Prior strengths: the number of conversions needed to move an estimate halfway from its prior.
# Rates vary widely between campaigns, little between a campaign's ad groups, and even less between weekdays.
_CAMPAIGN_PRIOR = 2
_AD_GROUP_PRIOR = 30
_WEEKDAY_PRIOR = 200

_RATE_HALF_LIFE_DAYS = 56
_LEVEL_HALF_LIFE_DAYS = 4

# Forecast multiplier for a campaign that missed only its platform's last reporting day.
_ONE_MISSED_DAY_FACTOR = 0.7


def conversion_prediction(fact: DataFrame, holdout_days: int = 14) -> DataFrame:
    """Predict each ad group's conversions from clicks for the latest days, which are subject to conversion lag.

    The conversion rate is an empirical Bayes estimate times a weekday factor. The ad group's historical rate is
    shrunk towards the campaign rate, which is shrunk towards the platform rate, so a new ad group starts at its
    campaign's rate. ``baseline`` uses only the platform rate.
    """
    daily_df = materialize(
        aggregate(fact, ["platform", "date"], *sum_columns("clicks", "conversions"))
    )
    cutoff_date = f"{_max_date_literal(daily_df)} - {holdout_days:d}"
    train_filter = f"date <= {cutoff_date}"

    # Weights are powers of two, so the weighted sums are exact and deterministic across runs.
    weight = f"if({train_filter}, pow(0.5D, datediff({cutoff_date}, date) DIV {_RATE_HALF_LIFE_DAYS}), 0)"
    ad_group_df = aggregate(
        fact,
        [*AD_GROUP_KEY, f"if({train_filter}, NULL, date) AS date"],
        *sum_columns("clicks", "conversions"),
        f"sum({weight} * greatest(clicks, 0)) AS tried",
        f"sum({weight} * greatest(conversions, 0)) AS won",
    )
    with_totals_df = with_group_totals(
        materialize(ad_group_df).selectExpr(
            "*", f"struct({', '.join(CAMPAIGN_KEY)}) AS campaign"
        ),
        group="campaign",
        member=["ad_group_id"],
        campaign_tried=("sum", "tried"),
        campaign_won=("sum", "won"),
    )
    window = f"OVER (PARTITION BY {', '.join(AD_GROUP_KEY)})"
    holdout_df = with_totals_df.selectExpr(
        "*",
        "dayofweek(date) AS weekday",
        f"sum(tried) {window} AS own_tried",
        f"sum(won) {window} AS own_won",
    ).filter("date IS NOT NULL")

    def shrink_to_prior(prior: str, strength: int, level: str) -> str:
        return f"{prior} * ({level}_won + {strength}) / ({level}_tried * {prior} + {strength})"

    return (
        # Safe to broadcast: one row per platform and weekday.
        holdout_df.join(
            F.broadcast(_compute_platform_rates(daily_df, train_filter)),
            ["platform", "weekday"],
        )
        .selectExpr(
            "*",
            f"{shrink_to_prior('prior_rate', _CAMPAIGN_PRIOR, 'campaign')} AS campaign_rate",
        )
        .selectExpr(
            *(*FACT_GRAIN, "clicks", "conversions"),
            "clicks * platform_rate AS baseline",
            f"greatest(clicks, 0) * weekday_factor * {shrink_to_prior('campaign_rate', _AD_GROUP_PRIOR, 'own')}"
            " AS predicted",
        )
    )


def campaign_conversion_forecast(fact: DataFrame) -> DataFrame:
    """Forecast each active campaign's daily conversions for the latest week from all earlier days.

    A campaign is active if it reported in the previous week. Its level is an exponentially weighted mean of
    daily conversions on a square-root scale, which dampens spikes, and is multiplied by the portfolio's weekday
    seasonality. A campaign that stopped reporting while its platform continued is assumed to stay inactive.
    ``baseline`` is a seasonal naive forecast that repeats the previous week.
    """
    max_date = _max_date_literal(fact)
    # Age is the number of days before the latest date, so the holdout week covers ages 0 to 6.
    daily_df = aggregate(
        fact,
        [*CAMPAIGN_KEY, f"datediff({max_date}, date) AS age"],
        *sum_columns("conversions"),
    )
    mean_expr = f"avg(if(age >= 7, greatest(conversions, 0), NULL)) OVER (PARTITION BY {', '.join(CAMPAIGN_KEY)})"
    daily_df = materialize(
        daily_df.selectExpr("*", "age % 7 AS weekday", f"{mean_expr} AS usual")
    )
    train_df = daily_df.filter("age >= 7")

    # Weekday factors and missed-day counts are safe to broadcast: at most one row per platform and date.
    weekday_factors_df = F.broadcast(_compute_weekday_factors(train_df))
    campaigns = _compute_campaign_levels(
        daily_df.join(weekday_factors_df, "weekday", "left")
    )
    active_df = campaigns.filter("last_seen < 14").join(
        F.broadcast(_count_missed_reporting_days(train_df)), ["platform", "last_seen"]
    )
    activity_factor = f"CASE silent_days WHEN 0 THEN 1 WHEN 1 THEN {_ONE_MISSED_DAY_FACTOR}D ELSE 0 END"
    return (
        active_df.selectExpr("*", explode_values("weekday", range(7)))
        .join(weekday_factors_df, "weekday", "left")
        .selectExpr(
            *CAMPAIGN_KEY,
            f"{max_date} - weekday AS date",
            "by_age[weekday] AS actual",
            "by_age[weekday + 7] AS baseline",
            f"round(level * coalesce(factor, 1) * {activity_factor}, 4) AS forecast",
        )
    )


def _max_date_literal(df: DataFrame) -> str:
    """Return the latest date as a SQL constant so that filters on it allow partition pruning."""
    (epoch_day,) = df.selectExpr("unix_date(max(date))").first()
    return f"date_from_unix_date({epoch_day or 0})"


def _compute_platform_rates(daily_df: DataFrame, train_filter: str) -> DataFrame:
    """Return the training-period platform rate, prior rate and weekday factor for each platform and weekday."""

    def rate_expr(window_spec: str) -> str:
        return f"try_divide(sum(won) OVER ({window_spec}), sum(tried) OVER ({window_spec}))"

    rates_df = aggregate(
        daily_df,
        ["platform", "dayofweek(date) AS weekday"],
        f"sum(if({train_filter}, clicks, 0)) AS tried",
        f"sum(if({train_filter}, conversions, 0)) AS won",
    ).selectExpr(
        "*",
        f"{rate_expr('PARTITION BY platform')} AS own_rate",
        f"{rate_expr('')} AS overall_rate",
    )
    weekday_window = "OVER (PARTITION BY weekday)"
    observed = f"greatest(sum(won) {weekday_window}, 0) + {_WEEKDAY_PRIOR}"
    expected = f"greatest(sum(tried * own_rate) {weekday_window}, 0) + {_WEEKDAY_PRIOR}"
    return rates_df.selectExpr(
        "platform",
        "weekday",
        "coalesce(own_rate, 0) AS platform_rate",
        "greatest(coalesce(own_rate, overall_rate), 0) AS prior_rate",
        f"round(({observed}) / ({expected}), 6) AS weekday_factor",
    )


def _compute_weekday_factors(train_df: DataFrame) -> DataFrame:
    """Return each weekday's smoothed ratio of conversions to its campaigns' daily averages."""
    factor_expr = f"(sum(greatest(conversions, 0)) + {_WEEKDAY_PRIOR}) / (sum(usual) + {_WEEKDAY_PRIOR})"
    return aggregate(train_df, ["weekday"], f"{factor_expr} AS factor")


def _compute_campaign_levels(daily_df: DataFrame) -> DataFrame:
    """Return each campaign's pre-holdout ``level`` and ``last_seen`` age, and its conversions ``by_age`` (0 to 13)."""
    weight = f"if(age >= 7, pow(0.5D, age / {_LEVEL_HALF_LIFE_DAYS}), NULL)"
    sums_by_age = ", ".join(
        f"sum(if(age = {age}, conversions, 0))" for age in range(14)
    )
    return aggregate(
        daily_df,
        CAMPAIGN_KEY,
        f"pow(try_divide(sum({weight} * sqrt(greatest(conversions, 0) / factor)), sum({weight})), 2) AS level",
        "min(if(age >= 7, age, NULL)) AS last_seen",
        f"array({sums_by_age}) AS by_age",
    )


def _count_missed_reporting_days(train_df: DataFrame) -> DataFrame:
    """Return a lookup of the platform reporting days a campaign has missed, by platform and ``last_seen`` age."""
    reporting_days_df = train_df.select("platform", "age").distinct()
    missed_days_expr = "row_number() OVER (PARTITION BY platform ORDER BY age) - 1"
    return reporting_days_df.selectExpr(
        "platform", "age AS last_seen", f"{missed_days_expr} AS silent_days"
    )
