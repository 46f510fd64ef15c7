"""SQL expressions for strict parsing, validation and casting of CSV lines.

Spark's CSV reader is permissive: it accepts stray quotes, ``1e3``, ``NaN`` or ``2025-2-1``, and does not
report which field is malformed. An audited load must reject such lines and identify the invalid field.
"""

from collections.abc import Iterable

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_FIELD_PATTERN = r'[^",]*+'

# The only accepted format for each type. A cast is still needed to reject invalid dates and 64-bit overflow.
_TYPE_PATTERNS = {
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "bigint": r"-?[0-9]++",
    "double": r"-?[0-9]++(?:\.[0-9]++)?+",
}

# The fast path accepts only unquoted values, and limits integer length to rule out overflow.
_FAST_PATH_TYPE_PATTERNS = {
    **_TYPE_PATTERNS,
    "bigint": r"-?[0-9]{1,18}+",
    "string": r'[^",]++',
}


def split_fields(line: str) -> str:
    """Split a line into fields and strip their enclosing quotes. Evaluates to null if the quoting is malformed."""
    line_pattern = (
        rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|{_UNQUOTED_FIELD_PATTERN}),)++\z'
    )
    field_pattern = (
        rf'"?+((?<="){_QUOTED_CONTENT_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"?+,'
    )
    return f"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN {line} || ',' RLIKE r'{line_pattern}' THEN regexp_extract_all({line} || ',', r'{field_pattern}') END"""


def passes_fast_validation(
    line: str, required_types: Iterable[str], optional_types: Iterable[str]
) -> str:
    """Build a fast check that accepts most valid lines and no invalid ones. Only the first field may be a date."""
    patterns = [_FAST_PATH_TYPE_PATTERNS[sql_type] for sql_type in required_types]
    patterns += [
        f"(?:{_FAST_PATH_TYPE_PATTERNS[sql_type]})?+" for sql_type in optional_types
    ]
    return rf"({line} RLIKE r'\A{','.join(patterns)}\z' AND try_cast(left({line}, 10) AS date) IS NOT NULL)"


def first_invalid_field_position(fields: str, sql_types: str) -> str:
    """Find the 1-based position of the first non-empty field that is invalid for its type, or 0 if all are valid."""
    when_clauses = " ".join(
        rf"WHEN '{sql_type}' THEN field RLIKE r'\A{pattern}\z' AND try_cast(field AS {sql_type}) IS NOT NULL"
        for sql_type, pattern in _TYPE_PATTERNS.items()
    )
    is_valid = (
        f"(field, sql_type) -> field = '' OR CASE sql_type {when_clauses} ELSE true END"
    )
    return f"int(array_position(zip_with({fields}, {sql_types}, {is_valid}), false))"


def cast_field(field: str, sql_type: str) -> str:
    """Cast a validated field to ``sql_type``, treating empty fields as null."""
    if sql_type == "string":
        return f"""replace(nullif({field}, ''), '""', '"')"""
    return f"cast(nullif({field}, '') AS {sql_type})"
