"""Parse and format registry dates, which are strings and often have only month or year precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialyard.functions.text import as_column, field_at, field_count, split_literal

# English month names in calendar order. Abbreviations use the first three letters.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
UNKNOWN_MONTH = "Unknown"

# Stricter than Spark's cast, which also accepts signs, longer years and a trailing time component.
_DATE_PATTERN = r"^ *(?!0000)[0-9]{4}(?:-[0-9]{1,2}){0,2} *\z"

_MONTH_NAME_MAP_SQL = ", ".join(
    f"{number}, '{name}'" for number, name in enumerate(MONTH_NAMES, 1)
)
_MONTH_ABBREVIATION_MAP_SQL = ", ".join(
    f"'{number:02}', '{name[:3]}'" for number, name in enumerate(MONTH_NAMES, 1)
)


def parse_date(column: Column | str) -> Column:
    """Parse ``yyyy[-m[-d]]`` as a date, defaulting a missing month or day to 1. Return null for any other input.

    Leading and trailing spaces are ignored. The result is independent of ANSI mode and the time zone.
    """
    column = as_column(column)
    return F.when(F.rlike(column, F.lit(_DATE_PATTERN)), column.try_cast("date"))


def date_precision(column: Column | str) -> Column:
    """Return the precision of a date string (``year``, ``month`` or ``day``), or null if it is invalid."""
    num_parts = F.when(
        F.isnotnull(parse_date(column)), field_count(split_literal(column, "-"))
    )
    return F.try_element_at(F.expr("array('year', 'month', 'day')"), num_parts)


def year_token(column: Column | str) -> Column:
    """Extract the text before the first hyphen, without validation."""
    return F.substring_index(column, "-", 1)


def month_token(column: Column | str) -> Column:
    """Extract the second hyphen-delimited token, without validation. Return null if there is no hyphen."""
    return field_at(split_literal(column, "-"), 1)


def month_index(date: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date)


def month_full_name(month: Column | str) -> Column:
    """Map 1-12 to ``January``-``December``, and anything else to ``Unknown``."""
    return F.coalesce(
        F.try_element_at(F.expr(f"map({_MONTH_NAME_MAP_SQL})"), month),
        F.lit(UNKNOWN_MONTH),
    )


def month_short_name(token: Column | str) -> Column:
    """Map the strings ``01``-``12`` to ``Jan``-``Dec``, and anything else to null."""
    return F.try_element_at(F.expr(f"map({_MONTH_ABBREVIATION_MAP_SQL})"), token)


def format_month_number(month: Column | str) -> Column:
    """Zero-pad a month number to two digits."""
    return F.format_string("%02d", month)
