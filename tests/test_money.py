from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.functions.metrics import summarize
from tests.support import make_fact_df, collect_as_dict


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.decimals(-(10**7), 10**7, places=6), min_size=1, max_size=40))
def test_total_spend_matches_decimal_sum(spark, amounts):
    fact = make_fact_df(spark, *({"spend": float(amount)} for amount in amounts))
    assert summarize(fact.repartition(3), []).first().spend == float(
        sum(amounts, Decimal())
    )


def test_credit_offsets_spend_exactly(spark):
    assert (
        summarize(
            make_fact_df(spark, {"spend": 0.1}, {"spend": 0.2}, {"spend": -0.3}), []
        )
        .first()
        .spend
        == 0
    )


def test_equal_ratios_produce_identical_cpa(spark):
    fact = make_fact_df(
        spark,
        {"campaign_id": "a", "spend": 0.3, "conversions": 3},
        {"campaign_id": "b", "spend": 0.1},
    )
    assert collect_as_dict(summarize(fact, ["campaign_id"]), "campaign_id", "cpa") == {
        "a": 0.1,
        "b": 0.1,
    }


@pytest.mark.parametrize("amount", [1e-9, 1 / 3, 4e15, 1e200])
def test_amounts_outside_exact_range_do_not_truncate_or_overflow(spark, amount):
    total = summarize(make_fact_df(spark, {}, {}, {}, spend=amount), []).first().spend
    assert total == pytest.approx(3 * amount, rel=1e-14, abs=0)


def test_large_total_is_independent_of_partitioning(spark):
    cents_expr = "id * 7919 % 100003 + 1000000000"
    (expected_cents,) = spark.range(200_000).selectExpr(f"sum({cents_expr})").first()
    for num_partitions in (1, 7, 24):
        fact = spark.range(200_000, numPartitions=num_partitions).selectExpr(
            f"({cents_expr}) / 100 AS spend"
        )
        assert summarize(fact, []).first().spend_micros == float(
            expected_cents * 10_000
        )
