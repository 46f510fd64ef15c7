"""Common DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def aggregate(df: DataFrame, group_by: Sequence[str], *aggregates: str) -> DataFrame:
    """Apply ``groupBy(...).agg(...)`` with keys and aggregates given as SQL expressions."""
    return df.groupBy(*map(F.expr, group_by)).agg(*map(F.expr, aggregates))


def explode_values(alias: str, values: Iterable[int]) -> str:
    """Build a select expression that explodes a short list of integers, deduplicated, into column ``alias``."""
    return f"explode(array({', '.join(f'{value:d}' for value in dict.fromkeys(values))})) AS {alias}"


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_scalar_columns(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row, using a scalar subquery instead of a join."""
    subquery = single_row_df.selectExpr("struct(*)").scalar()
    return (
        df.withColumn("_constants", subquery)
        .selectExpr("*", "_constants.*")
        .drop("_constants")
    )


def with_literals(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Collect a single-row DataFrame and add its values as literal columns.

    This eager alternative to ``with_scalar_columns`` avoids copying and re-optimizing a large subquery on every use.
    """
    (row,) = single_row_df.collect()
    return df.withColumns(
        {name: F.lit(row[name]).cast(dtype) for name, dtype in single_row_df.dtypes}
    )


def with_global_aggregates(df: DataFrame, *aggregates: str) -> DataFrame:
    """Add global aggregates to every row without using a single-partition window."""
    return with_scalar_columns(df, aggregate(df, [], *aggregates))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan and avoids starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
