"""Three-dimensional skyline (Pareto front) computation without an all-pairs comparison.

Points are range-partitioned into a grid, with rows by the first coordinate and columns by the second. A point can only
be dominated from the same row, the same column, or a cell that is better on both axes. The last case needs only each
cell's minimum third coordinate and prunes most points inside the JVM; the others take one sweep per row or column.
No task processes more than one grid row or column, even if every point is Pareto-optimal.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from adlens.distributed.ordering import with_slice_id
from adlens.functions.frames import aggregate
from adlens.session import materialize

POINTS_PER_TASK = 500_000
_MIN_SLICES = 8


def filter_pareto_optimal(
    df: DataFrame, costs: Sequence[str], points_per_task: int = POINTS_PER_TASK
) -> DataFrame:
    """Return the non-dominated rows for three ``costs``, given as non-null SQL expressions to minimize.

    A row dominates another if none of its costs is higher and at least one is lower, so tied rows are kept or
    dropped together. ``df`` is read twice, so it should be materialized.
    """
    axes = ["_x", "_y", "_z"]
    with_costs_df = df.selectExpr(
        "*", *(f"{cost} AS {axis}" for cost, axis in zip(costs, axes, strict=True))
    )
    points_df = materialize(with_costs_df.select(*axes).distinct())
    skyline_df = _drop_dominated_by_grid(
        points_df, slices=_MIN_SLICES + points_df.count() // points_per_task
    )
    return with_costs_df.join(materialize(skyline_df), axes, "left_semi").drop(*axes)


def _drop_dominated_by_grid(points_df: DataFrame, slices: int) -> DataFrame:
    # Break ties on the other axes so that, in both orderings, a point sorts before every point it dominates.
    grid_df = with_slice_id(points_df, ["_x", "_y", "_z"], "grid_row", slices)
    grid_df = with_slice_id(grid_df, ["_y", "_x", "_z"], "grid_column", slices)
    cell_keys = ["grid_row", "grid_column"]

    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    thresholds_df = (
        points_df.sparkSession.range(slices * slices)
        .selectExpr(
            f"int(id DIV {slices}) AS grid_row", f"int(id % {slices}) AS grid_column"
        )
        .join(aggregate(grid_df, cell_keys, "min(_z) AS best"), cell_keys, "left")
        .selectExpr(
            *cell_keys,
            f"min(best) OVER (PARTITION BY grid_row ORDER BY grid_column {preceding_frame}) AS best",
        )
        .selectExpr(
            *cell_keys,
            f"min(best) OVER (PARTITION BY grid_column ORDER BY grid_row {preceding_frame}) AS best",
        )
    )
    candidates_df = (
        grid_df.join(thresholds_df, cell_keys)
        .where("best IS NULL OR _z < best")
        .drop("best")
    )
    for partition_key in cell_keys:
        candidates_df = _drop_dominated_within_partitions(
            candidates_df.repartitionById(slices, partition_key)
        )
    return candidates_df.drop(*cell_keys)


def _drop_dominated_within_partitions(points_df: DataFrame) -> DataFrame:
    """Drop points dominated by another point in the same partition. Input points must be distinct."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Points are sorted by ascending x. Maintain the (y, z) Pareto front with y ascending and z descending.
        ys, negated_zs = [], []

        def try_add_to_front(y: float, z: float) -> bool:
            index = bisect_right(ys, y)
            if index and -negated_zs[index - 1] <= z:
                return False
            dominated = slice(bisect_left(ys, y), bisect_right(negated_zs, -z))
            ys[dominated], negated_zs[dominated] = [y], [-z]
            return True

        for batch in batches:
            yield batch.loc[
                list(map(try_add_to_front, batch["_y"].tolist(), batch["_z"].tolist()))
            ]

    return points_df.sortWithinPartitions("_x", "_y", "_z").mapInPandas(
        sweep, points_df.schema
    )
