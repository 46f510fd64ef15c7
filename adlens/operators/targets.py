"""CPA targets from a manually maintained sheet. A campaign may have missing, multiple or incomplete entries."""

from pyspark.sql import DataFrame

from adlens.functions.frames import aggregate
from adlens.functions.metrics import summarize_and_materialize
from adlens.functions.money import to_micros
from adlens.schemas import CAMPAIGN_KEY

# Spend in excess of what the conversions would have cost at ``target_cpa``.
SPEND_OVER_TARGET_EXPR = (
    f"(spend_micros - conversions * {to_micros('target_cpa')}) / 1e6"
)


def get_min_cpa_targets(targets: DataFrame) -> DataFrame:
    """Return the lowest CPA target per campaign, to prevent fan-out in downstream joins."""
    return aggregate(targets.dropna(), CAMPAIGN_KEY, "min(target_cpa) AS target_cpa")


def target_cpa_savings(fact: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute savings per campaign and distinct target. Savings are negative if CPA is already below the target."""
    distinct_targets = targets.select(*CAMPAIGN_KEY, "target_cpa").dropna().distinct()
    # Materialize the totals so Spark can split partitions skewed by a campaign with many targets. It cannot do so
    # when joining directly to an aggregation.
    matched = distinct_targets.join(
        summarize_and_materialize(fact, CAMPAIGN_KEY, "conversions"), list(CAMPAIGN_KEY)
    )
    return matched.selectExpr(
        *CAMPAIGN_KEY,
        "target_cpa",
        "spend",
        "conversions",
        "cpa",
        f"{SPEND_OVER_TARGET_EXPR} AS savings",
    )
