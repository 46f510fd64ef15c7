"""Calendar expressions based on the reporting ``date`` column."""

from pyspark.sql import DataFrame

WEEK_START = "trunc(date, 'week') AS week_start"
MONTH_START = "trunc(date, 'month') AS month_start"

# Encode a set of dates as one bitmask per 64-day block. Grouping by block and OR-ing the masks pre-aggregates
# two months of an entity's rows into one, whereas count(DISTINCT date) would shuffle one row per day.
DAY_BLOCK = "shiftright(unix_date(date), 6) AS day_block"
DAY_MASK = "bit_or(shiftleft(1L, unix_date(date) & 63)) AS day_mask"
ACTIVE_DAYS = "sum(bit_count(day_mask)) AS active_days"


def explode_day_masks(masks_df: DataFrame) -> DataFrame:
    """Explode each ``day_mask`` into one row per ``date``."""
    days_df = masks_df.selectExpr("*", "explode(sequence(0, 63)) AS day").filter(
        "getbit(day_mask, day) = 1"
    )
    return days_df.selectExpr(
        "* EXCEPT (day_block, day_mask, day)",
        "date_from_unix_date(day_block * 64 + day) AS date",
    )


def explode_streak_boundaries(masks_df: DataFrame) -> DataFrame:
    """Return one row per ``date`` that starts or ends a streak of consecutive days in a ``day_mask``.

    ``closes`` is true when the next day is not present in the same block.
    """
    return (
        masks_df.selectExpr(
            "*",
            "day_mask & ~shiftleft(day_mask, 1) AS opening",
            "day_mask & ~shiftrightunsigned(day_mask, 1) AS closing",
        )
        .selectExpr("*", "explode(sequence(0, 63)) AS day")
        .filter("getbit(opening | closing, day) = 1")
        .selectExpr(
            "* EXCEPT (day_block, day_mask, opening, closing, day)",
            "date_from_unix_date(day_block * 64 + day) AS date",
            "getbit(closing, day) = 1 AS closes",
        )
    )


def previous_period_value(
    value: str, entity_keys: tuple[str, ...], period_start: str, interval: str
) -> str:
    """Look up the entity's ``value`` in the previous calendar period, or null if it has no row for that period.

    ``interval`` is the period length as a SQL interval, such as ``"1 WEEK"``.
    """
    window = f"(PARTITION BY {', '.join(entity_keys)} ORDER BY {period_start})"
    is_consecutive = (
        f"lag({period_start}) OVER {window} + INTERVAL {interval} = {period_start}"
    )
    return f"if({is_consecutive}, lag({value}) OVER {window}, NULL)"
