"""Data quality reports on raw export files, before ingestion."""

from pyspark.sql import DataFrame

from adlens.distributed.groups import with_group_totals
from adlens.functions.csv_fields import split_fields, cast_field
from adlens.functions.frames import aggregate
from adlens.platforms import PLATFORMS
from adlens.session import materialize
from adlens.sources import exports

# One null-count column per required field, in file order.
_NULL_COUNTS = (
    "null_dates",
    "null_campaign_ids",
    "null_campaign_names",
    "null_ad_group_ids",
    "null_ad_group_names",
    "null_impressions",
    "null_clicks",
    "null_spend",
    "null_conversions",
)


def export_load_audit(files: DataFrame) -> DataFrame:
    """Report each file's status, valid and invalid line counts, date range, and whether it is a duplicate.

    ``repeat_of`` is the earliest received file with the same content and platform. Content is compared by
    SHA-256 hash, so only the digests are shuffled.
    """
    hashed_df = files.selectExpr(
        "*", "sha2(coalesce(content, ''), 256) || platform AS digest"
    )
    is_valid = f"{exports.DATA_LINE_FILTER} AND {exports.line_error_expr()} IS NULL"
    line_date = cast_field(f"get({split_fields('line')}, 0)", "date")
    file_stats_df = aggregate(
        exports.explode_lines(hashed_df).selectExpr(
            "*", f"if({is_valid}, {line_date}, NULL) AS date"
        ),
        ["file_id", "platform", "status", "received_at", "digest"],
        "count_if(line_no > 1) AS data_lines",
        "count(date) AS good_lines",
        "min(date) AS first_date",
        "max(date) AS last_date",
    )
    audit_df = with_group_totals(
        materialize(file_stats_df),
        group="digest",
        member=["file_id"],
        original=("min", "struct(received_at, file_id)"),
    )
    return audit_df.selectExpr(
        *("file_id", "platform", "status", "data_lines", "good_lines"),
        "data_lines - good_lines AS bad_lines",
        *("first_date", "last_date"),
        "if(status = 'empty', NULL, nullif(original.file_id, file_id)) AS repeat_of",
    )


def check_export_nulls(files: DataFrame) -> DataFrame:
    """Count empty values in each required field per platform, among lines with the expected number of fields.

    Staging rejects lines with empty required fields, so they can only be counted in the raw exports.
    """
    field_count = exports.platform_case_expr(
        {platform.name: len(platform.layout) for platform in PLATFORMS}
    )
    lines_df = exports.get_accepted_lines(files).selectExpr(
        "platform",
        f"{split_fields('line')} AS fields",
        f"array_size(fields) = {field_count} AS complete",
    )
    null_count_exprs = (
        f"count_if(complete AND get(fields, {position}) = '') AS {name}"
        for position, name in enumerate(_NULL_COUNTS)
    )
    counts_df = aggregate(
        lines_df, ["platform"], "count_if(complete) AS checked_lines", *null_count_exprs
    )
    return counts_df.filter("checked_lines > 0")
