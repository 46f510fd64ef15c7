"""Parse export files into typed rows and rejected lines with error reasons.

``files`` has one row per file, with the full CSV text in ``content``. A file is accepted only if its first line
matches its platform's header. Lines end in LF or CRLF and no field spans lines, so each line is validated
independently and a malformed line never affects adjacent lines.

A file may also arrive as several chunks, one per row, that share a ``file_id``. Each chunk repeats the file's first
line, and ``skipped_lines`` holds the number of lines between that header and the chunk's own lines.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from adlens.functions.csv_fields import (
    first_invalid_field_position,
    passes_fast_validation,
    split_fields,
    cast_field,
)
from adlens.functions.metrics import ROW_RATIOS
from adlens.platforms import PLATFORMS, Platform
from adlens.schemas import CORE_SCHEMA, FACT_SCHEMA

LINES_PER_BLOCK = 5000

DATA_LINE_FILTER = "status = 'accepted' AND line_no > 1"

_SPLIT_LINES_EXPR = r"split(replace(coalesce(content, ''), '\r\n', '\n'), '\n')"


def platform_case_expr(exprs_by_platform: Mapping[str, object]) -> str:
    """Return a SQL CASE expression on the row's platform. Unlisted platforms evaluate to null."""
    return (
        "CASE platform "
        + " ".join(
            f"WHEN '{name}' THEN {sql}" for name, sql in exprs_by_platform.items()
        )
        + " END"
    )


def with_status(files: DataFrame) -> DataFrame:
    """Add ``status``: 'accepted', 'empty', or 'bad_header', which also covers unknown platforms."""
    header = platform_case_expr(
        {platform.name: f"'{platform.header}'" for platform in PLATFORMS}
    )
    return files.selectExpr(
        "*",
        rf"""CASE WHEN content IS NULL OR content = '' THEN 'empty'
                  WHEN startswith(content, {header} || '\n') OR startswith(content, {header} || '\r\n')
                       OR content = {header} THEN 'accepted'
                  ELSE 'bad_header' END AS status""",
    )


def explode_lines(files: DataFrame, lines_expr: str = _SPLIT_LINES_EXPR) -> DataFrame:
    """Explode each file into its first and later non-empty lines, with ``line``, 1-based ``line_no`` and ``status``.

    Splitting a file into lines is cheap but parsing them is expensive, so lines are repartitioned in blocks to keep
    one very large file from skewing the load.
    """
    if "skipped_lines" not in files.columns:
        files = files.selectExpr("*", "0L AS skipped_lines")
    return (
        with_status(files)
        .selectExpr("* EXCEPT (content)", f"{lines_expr} AS lines")
        .selectExpr(
            "*", f"explode(sequence(1, size(lines), {LINES_PER_BLOCK})) AS first_line"
        )
        .selectExpr(
            "* EXCEPT (lines)", f"slice(lines, first_line, {LINES_PER_BLOCK}) AS lines"
        )
        .repartition("file_id", "skipped_lines", "first_line")
        # With a non-outer explode, Spark would infer an array size filter and split every file again to evaluate it.
        .selectExpr("* EXCEPT (lines)", "posexplode_outer(lines) AS (position, line)")
        .filter(
            "if(first_line + position = 1, skipped_lines = 0, line != '' OR status = 'empty')"
        )
        .selectExpr("*", "skipped_lines + first_line + position AS line_no")
        .drop("skipped_lines", "first_line", "position")
    )


def get_accepted_lines(files: DataFrame) -> DataFrame:
    """Return the data lines of files with a valid header."""
    return explode_lines(files).filter(DATA_LINE_FILTER)


def line_error_expr() -> str:
    """Return SQL for the validation error of a ``line``: a struct of ``reason`` and ``column_name``, or null if valid.

    The reason is the first match among 'field_count', 'missing_required' and 'bad_value', and the column is the
    leftmost with that error. Only the few lines that fail fast-path validation are checked field by field.
    """
    fast_checks = {
        p.name: passes_fast_validation("line", p.required.values(), p.optional.values())
        for p in PLATFORMS
    }
    names = platform_case_expr({p.name: f"split('{p.header}', ',')" for p in PLATFORMS})
    types = platform_case_expr(
        {p.name: f"split('{','.join(p.layout.values())}', ',')" for p in PLATFORMS}
    )
    missing_position = f"int(array_position(slice(fields, 1, {len(CORE_SCHEMA)}), ''))"
    invalid_position = first_invalid_field_position("fields", types)

    def build_error_struct(reason: str, position: str) -> str:
        return f"struct('{reason}' AS reason, element_at({names}, {position}) AS column_name)"

    field_checks = f"""
        CASE WHEN array_size(fields) IS DISTINCT FROM array_size({names}) THEN {build_error_struct("field_count", "int(NULL)")}
             WHEN {missing_position} > 0 THEN {build_error_struct("missing_required", missing_position)}
             WHEN {invalid_position} > 0 THEN {build_error_struct("bad_value", invalid_position)} END"""
    # Transforming a one-element array binds the fields to a lambda variable, so the line is split only once.
    error_expr = (
        f"transform(array({split_fields('line')}), fields -> {field_checks})[0]"
    )
    return f"if({platform_case_expr(fast_checks)}, NULL, {error_expr})"


def parse_files(files: DataFrame) -> DataFrame:
    """Parse and validate the files in a single pass, returning all rows that a load stores.

    Every file has a row with ``line_no`` 1. A rejected file has a second row, with its full content in ``line``.
    An accepted file has a row per data line: typed values if valid, otherwise the raw ``line`` and its ``fault``.
    Values use the fact table's column names where they exist, and are null where the platform lacks the column.
    """
    schema = {
        **CORE_SCHEMA,
        **{
            name: sql_type
            for platform in PLATFORMS
            for name, sql_type in platform.optional.items()
        },
    }
    return (
        explode_lines(
            files, f"if(status = 'accepted', {_SPLIT_LINES_EXPR}, array('', content))"
        )
        .selectExpr("*", f"if({DATA_LINE_FILTER}, {line_error_expr()}, NULL) AS fault")
        .selectExpr(
            "*",
            f"if({DATA_LINE_FILTER} AND fault IS NULL, {split_fields('line')}, NULL) AS fields",
        )
        .selectExpr(
            "* EXCEPT (fields)",
            *(
                f"{cast_field(f'get(fields, {_column_index_expr(name)})', sql_type)} AS {name}"
                for name, sql_type in schema.items()
            ),
        )
    )


def parse_lines(files: DataFrame) -> DataFrame:
    """Return only the data lines from ``parse_files``."""
    return parse_files(files).filter(DATA_LINE_FILTER)


def staging_column_exprs(platform: Platform) -> dict[str, str]:
    """Map each column of a platform's staging table to the corresponding parsed column."""
    return {
        platform.own_name(column): column
        for column in (*CORE_SCHEMA, *platform.optional)
    }


def fact_column_exprs() -> dict[str, str]:
    """Map the lineage and fact table columns to their SQL expressions over a parsed line."""
    return {
        column: ROW_RATIOS.get(column, column)
        for column in ("file_id", "line_no", *FACT_SCHEMA)
    }


def to_staging_rows(parsed: DataFrame, platform: Platform) -> DataFrame:
    """Return one platform's valid lines, untransformed and with their source column names."""
    return _select_valid_lines(
        parsed.filter(f"platform = '{platform.name}'"), staging_column_exprs(platform)
    )


def fact_rows(parsed: DataFrame) -> DataFrame:
    """Return all platforms' valid lines as fact rows, with their source ``file_id`` and ``line_no``."""
    return _select_valid_lines(parsed, fact_column_exprs())


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their source location and error."""
    return parsed.filter("fault IS NOT NULL").selectExpr(
        "file_id", "line_no", "platform", "fault.*", "line"
    )


def _select_valid_lines(
    parsed: DataFrame, column_exprs: Mapping[str, str]
) -> DataFrame:
    return parsed.filter("fault IS NULL").selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )


def _column_index_expr(column: str) -> str:
    """Return SQL for a column's 0-based field index, which is null for platforms that lack the column."""
    if column in CORE_SCHEMA:
        return str(list(CORE_SCHEMA).index(column))
    return platform_case_expr(
        {
            p.name: list(p.layout).index(column)
            for p in PLATFORMS
            if column in p.optional
        }
    )
