"""Test the models against single-node reference implementations, synthetic effects and holdout data."""

import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from adlens.models import (
    attribution,
    carryover,
    day_effects,
    growth,
    prediction,
    regressions,
    segments,
)
from adlens.models.budget_split import optimal_budget_split
from adlens.operators import budget, quadrants
from adlens.schemas import CAMPAIGN_KEY, DELIVERY_METRICS, FACT_GRAIN
from adlens.sources.tables import InputTables
from tests.support import day, make_fact_df, collect_as_dict


@pytest.fixture
def fact(request, spark, datasets):
    return InputTables(spark, datasets[getattr(request, "param", "sample")]).fact()


def parametrize_datasets(*names):
    return pytest.mark.parametrize("fact", names, indirect=True)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas(date_as_object=False)


@parametrize_datasets("empty")
@pytest.mark.parametrize(
    "model",
    [
        attribution.cross_platform_attribution,
        attribution.halo_effects,
        day_effects.day_effects_net_of_mix,
        optimal_budget_split,
        prediction.campaign_conversion_forecast,
        prediction.conversion_prediction,
        segments.campaign_segments,
    ],
)
def test_empty_input_returns_empty_result(fact, model):
    assert model(fact).collect() == []


class TestSocialSignalRegression:
    FEATURES = ["cost", "completion_rate", "shares", "comments", "likes"]

    @parametrize_datasets("sample", "awkward")
    def test_matches_numpy_least_squares(self, fact):
        pdf = to_pandas(fact.where("platform = 'tiktok' AND video_views != 0"))
        pdf = pdf.assign(
            cost=pdf.spend,
            completion_rate=pdf.video_watch_100 / pdf.video_views,
            one=1.0,
        )
        pdf = pdf[[*self.FEATURES, "one", "conversions"]].dropna()
        solution, (rss,), *_ = np.linalg.lstsq(
            pdf[[*self.FEATURES, "one"]], pdf.conversions
        )

        result = (
            to_pandas(regressions.social_signal_regression(fact))
            .set_index("feature")
            .loc[self.FEATURES]
        )
        scale = pdf[self.FEATURES].std() / pdf.conversions.std()
        assert list(result.coefficient) == approx(list(solution[:-1]))
        assert list(result.std_coefficient) == approx(list(solution[:-1] * scale))
        assert result.intercept.unique() == approx([solution[-1]])
        assert result.r_squared.unique() == approx(
            [1 - rss / len(pdf) / pdf.conversions.var(ddof=0)]
        )
        assert set(result.observations) == {len(pdf)}

    @pytest.mark.parametrize(
        "column, value",
        [
            ("likes", "2 * shares - comments"),
            ("spend", "0.1D"),
            ("conversions", "3L"),
            ("likes", "NULL"),
        ],
    )
    def test_degenerate_fit_returns_nulls(self, fact, column, value):
        result = regressions.social_signal_regression(
            fact.withColumn(column, F.expr(value))
        ).collect()
        assert [row[1:5] for row in result] == [(None,) * 4] * 5


class TestDayEffects:
    @staticmethod
    def rescaled_until_settled(fact) -> dict:
        cells = (
            to_pandas(fact)
            .groupby([*CAMPAIGN_KEY, "date"])[["spend", "conversions"]]
            .sum()
        )
        cells = cells[cells.spend > 1e-9]
        spend, conv = (
            cells[column].unstack(fill_value=0).sort_index(axis=1) for column in cells
        )

        def safe_divide(a, b):
            return np.divide(a, b, out=np.zeros(len(a)), where=b != 0)

        weights = spend.to_numpy()
        per_campaign = conv.to_numpy().sum(axis=1)
        per_day = conv.to_numpy().sum(axis=0)
        effects = np.ones(len(per_day))
        for _ in range(20_000):
            effects = safe_divide(
                per_day, safe_divide(per_campaign, weights @ effects) @ weights
            )
        return dict(zip(spend.columns.date, effects / effects.mean(), strict=True))

    def effects(self, fact) -> dict:
        return collect_as_dict(
            day_effects.day_effects_net_of_mix(fact), "date", "day_effect"
        )

    @parametrize_datasets("tiny", "sample", "awkward")
    def test_matches_iterative_proportional_fitting(self, fact):
        assert self.effects(fact) == approx(self.rescaled_until_settled(fact), abs=1e-9)

    def test_disconnected_periods_match_iterative_proportional_fitting(self, spark):
        rng = random.Random(0)
        rows = [
            {
                "campaign_id": f"{start}/{n}",
                "date": day(start + n + offset),
                "spend": rng.uniform(1, 99),
                "conversions": rng.randrange(30),
            }
            for start in (0, 50)
            for n in range(3)
            for offset in range(5)
        ]
        fact = make_fact_df(
            spark,
            *rows,
            {"date": day(90)},
            {"date": day(91), "campaign_id": "dud", "conversions": 0},
        )
        assert self.effects(fact) == approx(self.rescaled_until_settled(fact), abs=1e-7)

    def test_boundary_effect_converges_to_zero(self, spark):
        fact = make_fact_df(
            spark,
            {},
            {"date": day(1), "conversions": 0},
            {"date": day(1), "campaign_id": "late"},
        )
        assert self.effects(fact) == approx({day(0): 2, day(1): 0}, abs=1e-7)

    def test_sparse_design_with_scale_drift_matches_iterative_proportional_fitting(
        self, spark
    ):
        drift_rows = [
            {},
            {"date": day(1), "conversions": 0},
            {"date": day(1), "campaign_id": "late"},
        ]
        fact = make_fact_df(
            spark, *drift_rows, {"date": day(9), "campaign_id": "apart"}
        )
        assert self.effects(fact) == approx({day(0): 3, day(1): 0, day(9): 0}, abs=1e-5)
        assert self.rescaled_until_settled(fact) == approx(
            {day(0): 3, day(1): 0, day(9): 0}, abs=0.05
        )

    def test_effects_are_null_without_conversions(self, spark):
        assert self.effects(
            make_fact_df(spark, {}, {"date": day(1), "spend": 0.0}, conversions=0)
        ) == {day(0): None}


class TestOptimalBudgetSplit:
    @parametrize_datasets("tiny", "sample", "awkward")
    def test_matches_bisection(self, fact):
        totals = (
            to_pandas(fact).groupby(list(CAMPAIGN_KEY))[["spend", "conversions"]].sum()
        )
        totals = totals[(totals.spend > 1e-9) & (totals.conversions > 0)]

        def allocate(level):
            return totals.spend * (
                level * (totals.conversions / totals.spend) ** 2
            ).clip(0.5, 2)

        low, high = 0.0, 1e12
        for _ in range(200):
            mid = (low + high) / 2
            low, high = (
                (mid, high) if allocate(mid).sum() < totals.spend.sum() else (low, mid)
            )

        result = to_pandas(optimal_budget_split(fact)).set_index(list(CAMPAIGN_KEY))
        assert result.new_spend.to_dict() == approx(allocate(low).to_dict(), rel=1e-9)
        assert list(result.new_conversions) == approx(
            list(result.conversions * (result.new_spend / result.spend) ** 0.5)
        )
        assert result.new_conversions.sum() > result.conversions.sum()

    @pytest.mark.parametrize(
        "campaigns, new_spends",
        [
            ([(10.0, 1)], [10]),
            ([(10.0, 1), (30.0, 3)], [10, 30]),
            ([(100.0, 1000), (200.0, 1)], [200, 100]),
            ([(0.01, 10**6), (1e6, 10), (1e6, 10)], [0.02, 1e6 - 0.005, 1e6 - 0.005]),
        ],
    )
    def test_corner_cases(self, spark, campaigns, new_spends):
        rows = (
            {"campaign_id": str(n), "spend": spend, "conversions": conv}
            for n, (spend, conv) in enumerate(campaigns)
        )
        result = (
            optimal_budget_split(make_fact_df(spark, *rows))
            .orderBy("campaign_id")
            .collect()
        )
        assert [row.new_spend for row in result] == approx(new_spends, rel=1e-11)

    @settings(max_examples=8, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.tuples(
                st.integers(1, 9), st.integers(0, 7), st.sampled_from([1, 15, 10**6])
            ),
            min_size=2,
        )
    )
    @example([(1, 0, 10_000), (3, 0, 20_000), (1, 7, 10), (2, 7, 15)])
    @example([(1, 0, 10**6), (1, 8, 1), (9, 7, 1), (7, 0, 10**6)])
    def test_matches_exact_solution_across_cost_magnitudes(self, spark, campaigns):
        campaigns = [
            (Fraction(digit * 10**exponent, 100), conv)
            for digit, exponent, conv in campaigns
        ]
        total = sum(spend for spend, _ in campaigns)

        def allocate(level):
            return [
                spend * min(max(level * (conv / spend) ** 2, Fraction(1, 2)), 2)
                for spend, conv in campaigns
            ]

        breakpoints = [
            limit * (spend / conv) ** 2
            for spend, conv in campaigns
            for limit in (Fraction(1, 2), 2)
        ]
        low = max(point for point in breakpoints if sum(allocate(point)) <= total)
        high = min(point for point in breakpoints if sum(allocate(point)) > total)
        level = low + (high - low) * (total - sum(allocate(low))) / (
            sum(allocate(high)) - sum(allocate(low))
        )

        rows = (
            {"campaign_id": str(n), "spend": float(spend), "conversions": conv}
            for n, (spend, conv) in enumerate(campaigns)
        )
        result = collect_as_dict(
            optimal_budget_split(make_fact_df(spark, *rows)), "campaign_id", "new_spend"
        )
        assert sum(result.values()) == approx(float(total), rel=1e-12)
        expected = {
            str(n): float(new_spend) for n, new_spend in enumerate(allocate(level))
        }
        assert result == approx(expected, rel=1e-9, abs=1e-12 * total)


class TestScalingUp:
    def test_scaled_campaign_count_matches_scale_quadrant(self, fact):
        expected_count = (
            quadrants.campaign_quadrant(fact)
            .where("quadrant = 'Scale' AND spend > 0")
            .count()
        )
        assert {
            row.scaled_campaigns for row in growth.scale_up_projection(fact).collect()
        } == {expected_count}

    def test_precise_elasticity_estimate_is_unchanged_unless_bounded(self, spark):
        rows = [
            {
                "campaign_id": str(power),
                "date": day(n),
                "spend": float(n),
                "conversions": int(n**power * 999),
            }
            for power in (1.89, 0.5)
            for n in range(100, 105)
        ]
        fact = make_fact_df(spark, *rows)
        conversions = sum(row["conversions"] for row in rows[:5])
        unbounded, bounded = (
            growth.scale_up_projection(fact, [100], *bounds).first()
            for bounds in ([], [(0, 1)])
        )
        assert (unbounded.bounded_campaigns, unbounded.extra_conversions) == (
            0,
            approx(conversions * (2**1.89 - 1), rel=1e-3),
        )
        assert (bounded.bounded_campaigns, bounded.extra_conversions) == (
            1,
            approx(conversions),
        )

    def test_funded_doubling_preserves_total_spend(self, fact):
        result = to_pandas(budget.funded_scale_doubling(fact))
        assert result.new_spend.sum() == approx(result.spend.sum(), rel=1e-12)
        assert result.new_blended_cpa[0] == approx(
            result.spend.sum() / result.new_conversions.sum()
        )


class TestSegments:
    @parametrize_datasets("tiny", "sample", "awkward")
    def test_segments_are_converged_compact_and_deterministic(self, fact):
        result = (
            to_pandas(segments.campaign_segments(fact))
            .set_index(list(CAMPAIGN_KEY))
            .sort_index()
        )
        totals = (
            to_pandas(fact).groupby(list(CAMPAIGN_KEY))[list(DELIVERY_METRICS)].sum()
        )
        assert list(result.index) == list(totals[(totals > 1e-9).all(axis=1)].index)

        log_features = np.log(result[list(segments.FEATURES)])
        points = (log_features - log_features.mean()) / log_features.std(ddof=0)
        centroids = points.groupby(result.segment).mean()
        distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        assigned_distances = distances[np.arange(len(result)), result.segment]
        assert list(centroids.index) == [0, 1, 2, 3]
        assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.98
        assert assigned_distances.sum() <= 0.6 * (points**2).to_numpy().sum()

        repartitioned = to_pandas(
            segments.campaign_segments(fact.repartition(5))
        ).set_index(list(CAMPAIGN_KEY))
        assert repartitioned.segment.to_dict() == result.segment.to_dict()

    @pytest.mark.parametrize(
        "spends, used",
        [([5.0], 1), ([5.0, 5.0, 9.0], 2), ([5.0] * 30 + [5.01, 5.02, 9000.0], 4)],
    )
    def test_segment_count_is_limited_by_distinct_points(self, spark, spends, used):
        fact = make_fact_df(
            spark,
            *(
                {"campaign_id": str(n), "spend": spend}
                for n, spend in enumerate(spends)
            ),
        )
        assert {
            row.segment for row in segments.campaign_segments(fact).collect()
        } == set(range(used))


class TestPrediction:
    @staticmethod
    def with_other_latest(fact, days, *columns):
        holdout = F.col("date") > F.lit(fact.agg(F.max("date")).first()[0]) - days
        return fact.withColumns(
            {
                name: F.when(holdout, 7 * F.col(name) + 1).otherwise(F.col(name))
                for name in columns
            }
        )

    @staticmethod
    def error_ratio(pdf, estimate_col, actual_col):
        return (pdf[estimate_col] - pdf[actual_col]).abs().sum() / (
            pdf.baseline - pdf[actual_col]
        ).abs().sum()

    @parametrize_datasets("sample", "awkward")
    def test_predictions_cover_holdout_rows(self, fact):
        pdf = to_pandas(fact)
        holdout = pdf.date > pdf.date.max() - pd.Timedelta(days=14)
        train_totals = (
            pdf[~holdout].groupby("platform")[["clicks", "conversions"]].sum()
        )
        expected = (
            pdf[holdout].groupby(list(FACT_GRAIN))[["clicks", "conversions"]].sum()
        )
        expected["baseline"] = expected.clicks.mul(
            train_totals.conversions / train_totals.clicks, level="platform"
        )

        result = (
            to_pandas(prediction.conversion_prediction(fact))
            .set_index(list(FACT_GRAIN))
            .sort_index()
        )
        pd.testing.assert_frame_equal(result.drop(columns="predicted"), expected)
        assert result.predicted.between(0, 1e9).all()

    @parametrize_datasets("tiny", "sample")
    def test_predictions_beat_baseline_without_target_leakage(self, fact):
        result = prediction.conversion_prediction(fact)
        assert self.error_ratio(to_pandas(result), "predicted", "conversions") <= 0.9
        perturbed = prediction.conversion_prediction(
            self.with_other_latest(fact, 14, "conversions").repartition(5)
        )
        assert sorted(perturbed.drop("conversions").collect()) == sorted(
            result.drop("conversions").collect()
        )

    def test_cold_start_falls_back_to_parent_level(self, spark):
        history = (
            {"clicks": 1000, "conversions": 300},
            {"campaign_id": "weak", "clicks": 9000, "conversions": 200},
        )
        unseen = (
            {"date": day(14), "ad_group_id": "new group"},
            {"date": day(14), "ad_group_id": "new campaign", "campaign_id": "new"},
            {"date": day(14), "ad_group_id": "new platform", "platform": "google"},
        )
        result = collect_as_dict(
            prediction.conversion_prediction(make_fact_df(spark, *history, *unseen)),
            "ad_group_id",
            "predicted",
        )
        assert result == approx(
            {"new group": 30, "new campaign": 5, "new platform": 5}, rel=0.05
        )
        assert prediction.conversion_prediction(make_fact_df(spark, {})).first()[
            -2:
        ] == (0, 0)

    @parametrize_datasets("sample")
    def test_forecasts_cover_active_campaigns(self, fact):
        pdf = to_pandas(fact)
        recent_dates = pd.date_range(end=pdf.date.max(), periods=14)
        daily = (
            pdf.groupby([*CAMPAIGN_KEY, "date"])
            .conversions.sum()
            .unstack()
            .reindex(columns=recent_dates)
        )
        daily = daily[daily[recent_dates[:7]].notna().any(axis=1)].fillna(0)

        result = (
            to_pandas(prediction.campaign_conversion_forecast(fact))
            .set_index([*CAMPAIGN_KEY, "date"])
            .sort_index()
        )
        assert result.actual.to_dict() == daily[recent_dates[7:]].stack().to_dict()
        assert list(result.baseline) == list(daily[recent_dates[:7]].stack())
        assert result.forecast.between(0, 1e9).all()

    @parametrize_datasets("sample")
    def test_forecasts_beat_baseline_without_holdout_leakage(self, fact):
        result = prediction.campaign_conversion_forecast(fact)
        assert self.error_ratio(to_pandas(result), "forecast", "actual") <= 0.95
        perturbed = prediction.campaign_conversion_forecast(
            self.with_other_latest(fact, 7, *DELIVERY_METRICS).repartition(5)
        )
        assert sorted(perturbed.drop("actual").collect()) == sorted(
            result.drop("actual").collect()
        )

    def test_weekday_seasonality_uses_older_history(self, spark):
        rows = [
            {"date": day(n), "conversions": 900 if n == 6 else 100} for n in range(70)
        ]
        forecasts = collect_as_dict(
            prediction.campaign_conversion_forecast(make_fact_df(spark, *rows)),
            "date",
            "forecast",
        )
        assert forecasts[day(69)] > 1.5 * forecasts[day(68)]

    def test_distinguishes_platform_outage_from_stopped_campaign(self, spark):
        def make_rows(campaign_id, num_days, platform):
            return [
                {"campaign_id": campaign_id, "platform": platform, "date": day(n)}
                for n in range(num_days)
            ]

        rows = (
            make_rows("steady", 28, "google")
            + make_rows("stopped", 18, "google")
            + make_rows("outage", 18, "tiktok")
        )
        result = prediction.campaign_conversion_forecast(
            make_fact_df(spark, *rows, conversions=9)
        )
        forecasts = collect_as_dict(
            result.select("campaign_id", "forecast").distinct(),
            "campaign_id",
            "forecast",
        )
        assert forecasts == {"steady": 9, "stopped": 0, "outage": 9}


class TestAttribution:
    @staticmethod
    def market(spark, strength, season=0.0, days=120):
        """Return a synthetic fact DataFrame and its true halo conversions, excluding seasonal uplift.

        TikTok adstock, which decays by 50% per day, lifts brand search conversions. Facebook has no halo effect.
        For ten days, spend and conversions per unit of spend rise on all platforms by the fraction ``season``.
        """
        rng = random.Random(0)
        rows = []
        adstock = 0.0
        true_halo = 0.0
        for n in range(days):
            demand = 1 + season * (55 <= n < 65)
            spends = {
                name: demand * rng.uniform(500, 1500)
                for name in ("tiktok", "facebook", "google")
            }
            adstock = spends["tiktok"] + adstock / 2
            for platform, spend in spends.items():
                halo = spend * strength * adstock / 2000 if platform == "google" else 0
                conversions = int((spend + halo) * demand * rng.gauss(1, 0.01))
                rows.append(
                    {
                        "date": day(n),
                        "platform": platform,
                        "spend": spend,
                        "conversions": conversions,
                    }
                )
                true_halo += halo
        return make_fact_df(spark, *rows, campaign_name="Search_Brand_Terms"), true_halo

    @pytest.mark.parametrize("days, tolerance", [(120, 0.1), (27, 0.25)])
    def test_synthetic_halo_is_attributed_to_source_platform(
        self, spark, days, tolerance
    ):
        fact, true_halo = self.market(spark, strength=0.5, days=days)
        effects = attribution.halo_effects(fact).collect()
        (effect,) = (effect for effect in effects if effect.status == "clear")
        assert len(effects) == 6 and (*effect[:3], effect.decay_pct) == (
            "google",
            True,
            "tiktok",
            50,
        )
        assert effect.halo_low < true_halo < effect.halo_high

        transfers = collect_as_dict(
            attribution.cross_platform_attribution(fact),
            "platform",
            "halo_gained",
            "halo_ceded",
        )
        expected_halo = approx(true_halo, rel=tolerance)
        assert transfers == {
            "tiktok": (expected_halo, 0),
            "google": (0, expected_halo),
            "facebook": (0, 0),
        }

    @pytest.mark.parametrize("season", [0.0, 0.5])
    def test_detects_no_effect_without_halo(self, spark, season):
        fact, _ = self.market(spark, strength=0, season=season)
        assert {
            effect.status for effect in attribution.halo_effects(fact).collect()
        } == {"unclear"}

    def test_insufficient_history_returns_null_estimates(self, spark):
        fact, _ = self.market(spark, strength=0.5, days=6)
        assert {effect[-5:] for effect in attribution.halo_effects(fact).collect()} == {
            ("undetermined", *[None] * 4)
        }

    @pytest.mark.parametrize("persistence", [0.0, 0.7])
    def test_confidence_intervals_cover_true_halo_under_autocorrelated_noise(
        self, persistence
    ):
        days = np.arange(90)
        expected = np.full(90, 1000.0)
        covered = 0
        controls = np.column_stack(
            [*(days % 7 == weekday for weekday in range(7)), days]
        )
        for seed in range(200):
            rng = np.random.default_rng(seed)
            spend = 1000 + carryover.compute_adstock(days, rng.normal(0, 150, 90), 0.6)
            adstocks = {
                pct: carryover.compute_adstock(days, spend, pct / 100)
                for pct in attribution.DECAY_PCTS
            }
            halo = 0.2 * carryover.compute_adstock(days, spend, 0.45)
            noise = carryover.compute_adstock(days, rng.normal(0, 40, 90), persistence)
            estimate = carryover.estimate_halo(
                days, expected + halo + noise, expected, adstocks, controls
            )
            covered += abs(estimate.conversions - halo.sum()) <= estimate.margin(0.95)
        assert covered >= 180

    @parametrize_datasets("sample", "awkward")
    def test_attribution_preserves_total_conversions(self, fact):
        result = to_pandas(attribution.cross_platform_attribution(fact))
        assert result.attributed_conversions.sum() == approx(
            to_pandas(fact).conversions.sum()
        )
        assert (result.attributed_conversions >= 0).all()
