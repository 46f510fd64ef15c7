"""Global row numbers and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import materialize


def with_slice_id(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str = "_slice",
    slices: int | None = None,
) -> DataFrame:
    """Range-partition ``df`` into balanced slices and add the zero-based partition ID as ``output_column``.

    By default, AQE chooses the number of slices from the data size. Range boundaries are sampled, so the
    result is materialized to keep the IDs stable across reads and task retries.
    """
    partitioned_df = (
        df.repartitionByRange(slices, *order_by)
        if slices
        else df.repartitionByRange(*order_by)
    )
    return materialize(partitioned_df.withColumn(output_column, F.spark_partition_id()))


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    slices: int | None = None,
    **totals: str,
) -> DataFrame:
    """Add the equivalent of ``sum(value) OVER (ORDER BY order_by ROWS UNBOUNDED PRECEDING)`` per ``name=value``.

    Pass ``"1"`` as the value to get row numbers. Running totals are computed within each slice, then offset by the
    totals of the preceding slices. ``order_by`` must not have ties, and values must not be null.
    """
    return with_running_totals_from_slices(
        with_slice_id(df, order_by, slices=slices), order_by, **totals
    )


def with_running_totals_from_slices(
    sliced_df: DataFrame, order_by: Sequence[Column | str], **totals: str
) -> DataFrame:
    """Add running totals as in ``with_running_totals``, reusing an existing ``with_slice_id`` result."""
    sum_exprs = {name: F.sum(F.expr(value)) for name, value in totals.items()}

    offset_window = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offset_struct = F.struct(
        *(F.sum(name).over(offset_window).alias(name) for name in totals)
    )
    offsets_df = (
        sliced_df.groupBy("_slice")
        .agg(*(total.alias(name) for name, total in sum_exprs.items()))
        .select("_slice", offset_struct.alias("_carried"))
    )

    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: total.over(running_window) + F.zeroifnull(f"_carried.{name}")
        for name, total in sum_exprs.items()
    }
    # The offsets are small enough to broadcast: one row per shuffle partition.
    return (
        sliced_df.join(F.broadcast(offsets_df), "_slice")
        .withColumns(running_totals)
        .drop("_slice", "_carried")
    )
