"""Skew-resistant group aggregates, joined back to every row in the group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adlens.functions.frames import aggregate

NUM_SALT_BUCKETS = 1024

# Aggregates whose partial results can be merged with the same function.
_ASSOCIATIVE_AGGREGATES = {"sum", "min", "max", "bit_or"}


def with_group_totals(
    df: DataFrame, group: str, member: Sequence[str], **aggregates: tuple[str, str]
) -> DataFrame:
    """Add the equivalent of ``function(value) OVER (PARTITION BY group)`` for each ``name=(function, value)``.

    A window would shuffle an entire group to one task. Instead, each group is split into up to ``NUM_SALT_BUCKETS``
    buckets by hashing the ``member`` columns. Partial aggregates are merged and joined back on group and salt.
    ``df`` is read twice, so it should be materialized. Rows with a null group key are dropped.
    """
    if (
        unsupported := {function for function, _ in aggregates.values()}
        - _ASSOCIATIVE_AGGREGATES
    ):
        raise ValueError(f"Subtotals of {sorted(unsupported)} cannot be merged.")
    salted_df = df.selectExpr(
        "*", f"pmod(xxhash64({', '.join(member)}), {NUM_SALT_BUCKETS}) AS _salt"
    )
    partial_exprs = (
        f"{function}({value}) AS {name}"
        for name, (function, value) in aggregates.items()
    )
    merge_exprs = (
        f"{function}({name}) OVER (PARTITION BY {group}) AS {name}"
        for name, (function, _) in aggregates.items()
    )
    totals_df = aggregate(salted_df, [group, "_salt"], *partial_exprs).selectExpr(
        group, "_salt", *merge_exprs
    )
    return salted_df.join(totals_df, [group, "_salt"]).drop("_salt")
