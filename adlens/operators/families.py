"""Group related campaigns into families based on shared names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from adlens.distributed.components import connected_components
from adlens.distributed.groups import with_group_totals
from adlens.functions.frames import aggregate
from adlens.functions.metrics import sum_columns, aggregate_delivery
from adlens.platforms import PLATFORM_NAMES
from adlens.schemas import CAMPAIGN_KEY, NAMED_CAMPAIGN_KEY
from adlens.session import materialize

# Lowercase ASCII letters only: full case folding is locale-dependent (e.g. the Turkish dotted I).
_LOWERCASE_NAME = f"translate(campaign_name, '{ascii_uppercase}', '{ascii_lowercase}')"
_NORMALIZED_NAME = (
    f"trim(regexp_replace({_LOWERCASE_NAME}, '[ _]+', ' ')) AS plain_name"
)

_MEMBER_KEY = "platform || '/' || campaign_id"
_PLATFORM_BITS = ", ".join(
    f"'{name}', {1 << bit}" for bit, name in enumerate(PLATFORM_NAMES)
)


def campaign_families(fact: DataFrame) -> DataFrame:
    """Assign each campaign to a family: a connected component of campaigns linked by name, across platforms.

    Names are normalized for ASCII case, underscores and spacing. ``family_id`` is the smallest member key,
    formatted as ``platform/campaign_id``.
    """
    names = aggregate_delivery(fact, NAMED_CAMPAIGN_KEY).selectExpr(
        *CAMPAIGN_KEY, _NORMALIZED_NAME, "spend_micros", "conversions"
    )
    names = materialize(names)

    # Linking each campaign to the smallest key with the same name gives the same components as linking all pairs.
    named_nodes = names.filter("plain_name != ''").selectExpr(
        "plain_name", f"{_MEMBER_KEY} AS a"
    )
    edges = with_group_totals(
        named_nodes, group="plain_name", member=["a"], b=("min", "a")
    )
    components = connected_components(edges)

    campaigns = (
        aggregate(names, CAMPAIGN_KEY, *sum_columns("spend_micros", "conversions"))
        .selectExpr("*", f"{_MEMBER_KEY} AS node")
        .join(components, "node", "left")
        .selectExpr("* EXCEPT (component)", "coalesce(component, node) AS component")
    )
    families = with_group_totals(
        materialize(campaigns),
        group="component",
        member=["node"],
        family_id=("min", "node"),
        family_size=("sum", "1"),
        platform_bits=("bit_or", f"map({_PLATFORM_BITS})[platform]"),
        family_micros=("sum", "spend_micros"),
        family_conversions=("sum", "conversions"),
    )
    return families.selectExpr(
        *(*CAMPAIGN_KEY, "family_id", "family_size"),
        "bigint(bit_count(platform_bits)) AS family_platforms",
        "family_micros / 1e6 AS family_spend",
        "family_conversions",
    )
