"""Test the reports with hand-calculated values, boundary cases and options."""

from datetime import date

import pytest
from pytest import approx

from adlens.operators import (
    budget,
    campaigns,
    elasticity,
    families,
    flights,
    frequency,
    halo,
    quadrants,
    rankings,
    search,
    targets,
    trends,
    video,
    views,
)
from adlens.schemas import BUDGET_SCENARIOS_SCHEMA, CPA_TARGETS_SCHEMA
from tests.support import day, make_fact_df, make_df, collect_as_dict


def make_campaigns_df(spark, column, values, **defaults):
    """Build a fact DataFrame with one single-row campaign per value, using the value's index as the campaign ID."""
    return make_fact_df(
        spark,
        *({"campaign_id": str(n), column: value} for n, value in enumerate(values)),
        **defaults,
    )


def collect_by_position(df, column):
    values = collect_as_dict(df, "campaign_id", column)
    return [values[str(n)] for n in range(len(values))]


@pytest.mark.parametrize(
    "report, options",
    [
        (quadrants.campaign_quadrant, {"median": "mean"}),
        (frequency.frequency_fatigue, {"width": 0}),
        (rankings.weekly_top_campaigns, {"top": 0}),
    ],
)
def test_invalid_option_raises_value_error(spark, report, options):
    with pytest.raises(ValueError):
        report(make_fact_df(spark, {}), **options)


class TestViews:
    def test_unsupported_platform_metric_stays_null(self, spark):
        summary = views.daily_channel_summary(
            make_fact_df(spark, {}, {"platform": "tiktok", "likes": 0})
        )
        assert collect_as_dict(summary, "platform", "likes") == {
            "facebook": None,
            "tiktok": 0,
        }

    def test_active_days_counts_distinct_dates(self, spark):
        dates = [day(0), day(0), day(64), day(128), date(1969, 12, 31)]
        fact = make_fact_df(
            spark, *({"date": dt, "ad_group_id": str(n)} for n, dt in enumerate(dates))
        )
        assert views.campaign_performance(fact).first().active_days == 4

    def test_averages_are_ratios_of_sums(self, spark):
        fact = make_fact_df(
            spark, {"spend": 10.0, "conversions": 1}, {"spend": 10.0, "conversions": 9}
        )
        assert views.platform_summary(fact).first().avg_cpa == 2

    def test_allocation_gap_is_expressed_as_fraction(self, spark):
        fact = make_fact_df(
            spark, {"spend": 25.0}, {"platform": "tiktok", "spend": 75.0}
        )
        assert collect_as_dict(
            views.allocation_gap(fact), "platform", "conv_spend_gap_pp"
        ) == {"facebook": 0.25, "tiktok": -0.25}


class TestTrends:
    def test_week_spans_year_boundary(self, spark):
        fact = make_fact_df(
            spark,
            *(
                {"date": dt}
                for dt in (date(2024, 12, 29), date(2024, 12, 30), date(2025, 1, 1))
            ),
        )
        assert collect_as_dict(
            trends.weekly_momentum(fact), "week_num", "conversions"
        ) == {52: 1, 1: 2}

    def test_momentum_skips_empty_week(self, spark):
        weeks = {0: 2390, 1: 2904, 3: 3421, 4: 3624}
        fact = make_fact_df(
            spark,
            *(
                {"date": day(7 * week), "conversions": conv}
                for week, conv in weeks.items()
            ),
        )
        growth = collect_as_dict(
            trends.weekly_momentum(fact), "week_num", "wow_conv_change"
        )
        assert growth == approx({1: None, 2: 0.215, 4: 0.178, 5: 0.059}, abs=5e-4)

    def test_growth_excludes_partial_weeks(self, spark):
        spends = {-2: 5.0, 0: 23183.0, 27: 35213.0, 29: 5.0}
        growth = trends.period_growth(
            make_fact_df(
                spark, *({"date": day(n), "spend": s} for n, s in spends.items())
            )
        )
        assert collect_as_dict(growth, "last_week", "spend_growth") == {
            day(21): approx(0.52, abs=5e-3)
        }
        assert trends.period_growth(
            make_fact_df(spark, {"date": day(1)}, {"date": day(12)})
        ).isEmpty()

    def test_weekday_averages_divide_by_occurrence_count(self, spark):
        averages = trends.weekday_averages(
            make_fact_df(spark, *({"date": day(n)} for n in range(30)))
        )
        assert set(collect_as_dict(averages, "day_name", "avg_spend").values()) == {
            10.0
        }


class TestQuadrants:
    def test_classifies_median_ties_as_scale_and_zero_conversions_as_fix_or_kill(
        self, spark
    ):
        fact = make_campaigns_df(spark, "conversions", [0, 2, 2, 2])
        assert (
            collect_by_position(quadrants.campaign_quadrant(fact), "quadrant")
            == ["Fix or Kill"] + ["Scale"] * 3
        )

    def test_upper_median_reclassifies_middle_campaign(self, spark):
        rows = (
            {"campaign_id": str(n), "spend": 10.0 * (n + 1), "clicks": 10 * (n + 1)}
            for n in range(4)
        )
        fact = make_fact_df(spark, *rows)
        assert (
            collect_by_position(quadrants.campaign_quadrant(fact), "quadrant")[2]
            == "Fix or Kill"
        )
        assert (
            collect_by_position(quadrants.campaign_quadrant(fact, "upper"), "quadrant")[
                2
            ]
            == "Optimize Funnel"
        )


class TestHalo:
    STIMULUS, RESPONSE = "campaign_id = 'ads'", "campaign_id = 'shop'"

    def series(self, spark, spends, conversions):
        stimulus_rows = (
            {"campaign_id": "ads", "date": day(n), "spend": float(spend)}
            for n, spend in spends.items()
        )
        response_rows = (
            {"campaign_id": "shop", "date": day(n), "conversions": conv}
            for n, conv in conversions.items()
        )
        return make_fact_df(spark, *stimulus_rows, *response_rows)

    def test_lags_are_calendar_days_not_rows(self, spark):
        fact = self.series(spark, {0: 1, 1: 5, 5: 2, 9: 7}, {2: 10, 3: 50, 7: 20, 9: 1})
        result = halo.halo_correlation(
            fact, self.STIMULUS, self.RESPONSE, lags=(0, 2, 30)
        )
        assert collect_as_dict(result, "lag_days", "pairs", "r") == {
            0: (1, None),
            2: (3, approx(1)),
            30: (0, None),
        }
        assert halo.halo_daily(fact, self.STIMULUS, self.RESPONSE).collect() == [
            (day(9), 7, 1)
        ]

    def test_correlation_is_null_for_constant_series(self, spark):
        fact = self.series(
            spark, dict.fromkeys(range(30), 0.1), {n: n for n in range(30)}
        ).repartition(7)
        assert {
            row.r
            for row in halo.halo_correlation(
                fact, self.STIMULUS, self.RESPONSE
            ).collect()
        } == {None}

    def test_carryover_fit_recovers_known_decay(self, spark):
        fact = self.series(
            spark, {0: 64, 3: 24, 6: 4}, dict(enumerate([64, 32, 16, 32, 16, 8, 8]))
        )
        best_fit = halo.halo_carryover_fit(fact, self.STIMULUS, self.RESPONSE).filter(
            "is_best"
        )
        assert collect_as_dict(best_fit, "decay_pct", "slope", "r") == {
            50: approx((1, 1))
        }


class TestPlatformSignals:
    def test_cpa_change_between_quality_scores(self, spark):
        rows = (
            {"quality_score": 5, "spend": 18.51},
            {"quality_score": 8, "spend": 6.34},
            {},
        )
        result = search.quality_score_leverage(
            make_fact_df(spark, *rows, platform="google")
        )
        assert collect_as_dict(result, "previous_score", "cpa_change") == {
            None: None,
            5: approx(-0.66, abs=5e-3),
        }

    def test_headroom_at_impression_share_boundaries(self, spark):
        shares = [0.914, 0.0, 1.0, None]
        fact = make_campaigns_df(
            spark,
            "search_impression_share",
            shares,
            platform="google",
            conversions=1445,
        )
        extra_conversions = collect_by_position(
            search.impression_share_headroom(fact), "extra_conversions"
        )
        assert extra_conversions == [approx(136, abs=0.5), None, 0, None]

    def test_retention_against_custom_baseline(self, spark):
        rows = (
            {"campaign_name": name, "video_watch_100": n}
            for name, n in {"Creator": 304, "Plain": 222}.items()
        )
        fact = make_fact_df(spark, *rows, platform="tiktok", video_views=1000)
        lifts = collect_as_dict(
            video.video_retention(fact, baseline="Plain"),
            "campaign_name",
            "completion_lift",
        )
        assert lifts == {"Creator": approx(0.37, abs=5e-3), "Plain": 0}
        assert (
            video.video_retention(fact, baseline="Absent").first().completion_lift
            is None
        )

    def test_video_funnel_groups_by_campaign_name(self, spark):
        fact = make_campaigns_df(spark, "video_views", [10, 30], platform="tiktok")
        assert [
            row.total_views for row in video.tiktok_video_funnel(fact).collect()
        ] == [40]

    def test_frequency_bins_include_lower_bound(self, spark):
        fact = make_campaigns_df(spark, "frequency", [1.1, 1.1999999, 1.2, 1.25, 1.3])
        assert collect_as_dict(
            frequency.frequency_fatigue(fact), "bin_index", "bin_low"
        ) == dict(enumerate([1.1, 1.15, 1.2, 1.25, 1.3], start=-1))

    def test_frequency_bins_average_row_level_ratios(self, spark):
        fact = make_fact_df(
            spark,
            {"spend": 234.5, "conversions": 38},
            {"spend": 245.6, "conversions": 42},
            frequency=1.3,
        )
        assert frequency.frequency_fatigue(fact).first().avg_cpa == approx(
            6.01, abs=1e-3
        )

    def test_mean_frequency_at_cap_does_not_trigger_alert(self, spark):
        at_cap = make_fact_df(
            spark, *({"frequency": value} for value in (2.7, 3.1, 3.2))
        )
        assert frequency.frequency_fatigue_alerts(at_cap).isEmpty()
        assert frequency.frequency_fatigue_alerts(at_cap, cap=2.99).first().over_cap


class TestBudget:
    def test_elasticity_between_low_and_high_spend_days(self, spark):
        low = {"spend": 1914.9, "conversions": 192}
        high = {"date": day(1), "spend": 2173.0, "conversions": 241}
        row = elasticity.spend_elasticity(make_fact_df(spark, low, high)).first()
        assert (row.low_cpa, row.high_cpa, row.elasticity) == approx(
            (9.97, 9.02, 1.89), abs=5e-3
        )

    @pytest.mark.parametrize(
        "high_conversions, diminishing", [(219, False), (218, True)]
    )
    def test_elasticity_at_threshold_is_not_diminishing(
        self, spark, high_conversions, diminishing
    ):
        low = {"spend": 0.7, "conversions": 200}
        high = {"date": day(1), "spend": 0.77, "conversions": high_conversions}
        assert (
            elasticity.spend_elasticity(make_fact_df(spark, low, high))
            .first()
            .diminishing
            is diminishing
        )

    def test_savings_per_distinct_target(self, spark):
        fact = make_fact_df(spark, {"spend": 627 * 24.8, "conversions": 627})
        target_rows = [
            {"platform": "facebook", "campaign_id": "c", "target_cpa": cpa}
            for cpa in (15.0, 15.0, 12.0, None)
        ]
        savings = targets.target_cpa_savings(
            fact, make_df(spark, target_rows, CPA_TARGETS_SCHEMA)
        )
        assert collect_as_dict(savings, "target_cpa", "savings") == approx(
            {15: 6144.6, 12: 8025.6}
        )

    def move(self, spark, degradation):
        fact = make_fact_df(
            spark,
            {"platform": "tiktok", "spend": 74267.0, "conversions": 6750},
            {"campaign_id": "warm", "spend": 6371.0, "conversions": 1070},
            {"spend": 49607.0, "conversions": 5543},
        )
        values = (
            "shift",
            "platform",
            "tiktok",
            "campaign_id",
            "warm",
            0.1,
            degradation,
        )
        return fact, make_df(
            spark,
            [dict(zip(BUDGET_SCENARIOS_SCHEMA, values, strict=True))],
            BUDGET_SCENARIOS_SCHEMA,
        )

    def test_degradation_applies_to_entire_target_budget(self, spark):
        projection = budget.budget_reallocation(*self.move(spark, 0.15))
        changes = collect_as_dict(projection, "segment", "conversion_change")
        assert changes == approx(
            {"source": -675, "target": 945, "others": 0, "total": 270}, abs=0.5
        )
        assert collect_as_dict(projection, "segment", "new_spend", "new_cpa")[
            "total"
        ] == approx((130245, 9.55), abs=5e-3)

    def test_reallocation_gain_is_zero_at_break_even_degradation(self, spark):
        row = budget.reallocation_break_even(*self.move(spark, 0.15)).first()
        assert row.pays and row.best_case_gain == approx(572, abs=0.5)
        projection = budget.budget_reallocation(
            *self.move(spark, row.break_even_degradation)
        )
        assert collect_as_dict(projection, "segment", "conversion_change")[
            "total"
        ] == approx(0, abs=1e-9)


class TestCampaigns:
    def test_previous_rank_includes_campaigns_outside_top_n(self, spark):
        last_week = ({"campaign_id": str(n), "conversions": 50 - n} for n in range(40))
        result = rankings.weekly_top_campaigns(
            make_fact_df(spark, *last_week, {"campaign_id": "29", "date": day(7)}),
            top=2,
        )
        ranks = collect_as_dict(result, "campaign_id", "week_rank", "previous_rank")
        assert ranks == {"0": (1, None), "1": (2, None), "29": (1, 30)}

    def test_score_at_threshold_is_not_flagged_as_anomaly(self, spark):
        history = [93.255] * 4 + [100.0] * 2 + [106.745] * 2
        fact = make_fact_df(
            spark,
            *(
                {"date": day(n), "spend": spend}
                for n, spend in enumerate([*history, 135.0, 135.01])
            ),
        )
        assert collect_as_dict(
            campaigns.campaign_spend_anomalies(fact), "spend", "median_spend", "mad"
        ) == {135.01: (100, 6.745)}

    def test_rolling_windows_use_calendar_days(self, spark):
        spends = {0: 999.0, 1: 20.0, 7: 40.0, 8: 10.0, 14: 20.0}
        fact = make_fact_df(
            spark, *({"date": day(n), "spend": spend} for n, spend in spends.items())
        )
        rolling = collect_as_dict(
            campaigns.rolling_campaign_metrics(fact),
            "date",
            "cpa_7d",
            "prior_cpa_7d",
            "cpa_change",
        )
        assert (rolling[day(0)], rolling[day(14)]) == (
            (999, None, None),
            (15, 30, -0.5),
        )

    def test_reverting_to_previous_name_creates_new_version(self, spark):
        names = {0: "A", 9: "A", 10: "B", 20: "A"}
        history = campaigns.campaign_name_history(
            make_fact_df(
                spark,
                *({"date": day(n), "campaign_name": name} for n, name in names.items()),
            )
        )
        assert collect_as_dict(
            history, "version", "campaign_name", "valid_to", "active_days"
        ) == {
            1: ("A", day(10), 2),
            2: ("B", day(20), 1),
            3: ("A", None, 1),
        }

    def test_flight_ends_after_three_inactive_days(self, spark):
        fact = make_fact_df(
            spark,
            {},
            {"date": day(3)},
            {"date": day(5), "spend": 0.0},
            {"date": day(7)},
        )
        assert collect_as_dict(
            flights.campaign_flights(fact), "flight_start", "flight_end"
        ) == {day(0): day(3), day(7): day(7)}

    def test_transitive_renames_form_single_family(self, spark):
        linked_rows = [
            {"campaign_id": f"{n:02d}", "campaign_name": name}
            for n in range(40)
            for name in (f"Wave_{n}", f" WAVE  {n + 1}_")
        ]
        isolated_rows = [
            {"campaign_id": name, "campaign_name": name}
            for name in ("_", "__", "É", "é")
        ]
        result = families.campaign_families(
            make_fact_df(spark, *linked_rows, *isolated_rows)
        )
        sizes = collect_as_dict(
            result.drop("campaign_id").distinct(), "family_id", "family_size"
        )
        assert sizes == {
            "facebook/00": 40,
            **{f"facebook/{row['campaign_id']}": 1 for row in isolated_rows},
        }
