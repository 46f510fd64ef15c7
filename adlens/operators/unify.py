"""Normalize platform-specific schemas into one fact table. All transformations are shuffle-free and support streaming."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from adlens.functions.frames import stack
from adlens.functions.metrics import ROW_RATIOS
from adlens.platforms import PLATFORMS, Platform
from adlens.schemas import CORE_SCHEMA, FACT_SCHEMA, PLATFORM_SPECIFIC_SCHEMA

Staging = Mapping[str, DataFrame]


def with_row_metrics(df: DataFrame) -> DataFrame:
    """Compute row-level ``ctr``, ``cpc``, ``cpa`` and ``cvr``, replacing any existing values.

    Platforms define and truncate these ratios differently, so they must be recomputed to be comparable.
    """
    ratio_exprs = (f"{formula} AS {name}" for name, formula in ROW_RATIOS.items())
    return df.drop(*ROW_RATIOS).selectExpr("*", *ratio_exprs)


def normalize(staging_df: DataFrame, platform: Platform) -> DataFrame:
    """Map a platform's columns to the fact table's column names, using null for columns it does not report.

    The ``platform`` column is a literal, so a downstream filter on it prunes the other platforms' scans from the plan.
    """
    optional_exprs = (
        (
            column
            if column in platform.optional
            else f"cast(NULL AS {sql_type}) AS {column}"
        )
        for column, sql_type in PLATFORM_SPECIFIC_SCHEMA.items()
    )
    return staging_df.selectExpr(*common_column_exprs(platform), *optional_exprs)


def common_column_exprs(platform: Platform) -> list[str]:
    """Build select expressions that add the platform name and alias required columns to their common names."""
    return [
        f"'{platform.name}' AS platform",
        *(f"{platform.own_name(column)} AS {column}" for column in CORE_SCHEMA),
    ]


def pair_with_platforms(staging: Staging) -> list[tuple[Platform, DataFrame]]:
    """Pair each staging table, keyed by platform name, with its ``Platform``."""
    platforms_by_name = {platform.name: platform for platform in PLATFORMS}
    if unknown_names := sorted(staging.keys() - platforms_by_name.keys()):
        raise ValueError(
            f"Unknown platforms {unknown_names}; expected some of {sorted(platforms_by_name)}."
        )
    return [
        (platforms_by_name[name], staging_df) for name, staging_df in staging.items()
    ]


def unify(staging: Staging) -> DataFrame:
    """Build the fact table with one row per staging row. Duplicates are kept so totals reconcile with the sources."""
    unioned_df = stack(
        normalize(staging_df, platform)
        for platform, staging_df in pair_with_platforms(staging)
    )
    return with_row_metrics(unioned_df).selectExpr(*FACT_SCHEMA)
