"""Numeric parsing and missing-value detection for columns loaded as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialyard.functions.text import as_column

_NAN_PATTERN = r"^\s*[Nn][Aa][Nn]\s*\z"
_ENROLLMENT_PATTERN = r"^[0-9]{1,9}\z"
# A failed cast throws and catches an exception internally, which is far more expensive than this regex check.
_INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"
# Stricter than Spark's cast, which also accepts NaN, Infinity and Java literals such as 12d.
_DECIMAL_PATTERN = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"


def is_missing(column: Column | str, dtype: str = "string") -> Column:
    """Check for null, numeric NaN or the string ``NaN`` (case-insensitive). ``''`` does not count as missing."""
    column = as_column(column)
    if dtype == "string":
        # Checking the first byte skips the regex for most values; the regex would cost more than the scan itself.
        may_be_nan = (
            (column < "!")
            | F.startswith(column, F.lit("N"))
            | F.startswith(column, F.lit("n"))
        )
        return F.coalesce(
            may_be_nan & F.rlike(column, F.lit(_NAN_PATTERN)), F.lit(True)
        )
    if dtype in ("float", "double"):
        return F.isnull(column) | F.isnan(column)
    return F.isnull(column)


def parse_enrollment(column: Column | str) -> Column:
    """Parse a participant count of one to nine digits. Return null for any other input."""
    return _cast_if_matches(column, _ENROLLMENT_PATTERN, "int")


def parse_as(column: Column | str, dtype: str) -> Column:
    """Cast a string column to ``dtype``. Invalid values become null."""
    if dtype == "double":
        return _cast_if_matches(column, _DECIMAL_PATTERN, dtype)
    if dtype in ("int", "bigint"):
        return _cast_if_matches(column, _INTEGER_PATTERN, dtype)
    return as_column(column).try_cast(dtype)


def _cast_if_matches(column: Column | str, pattern: str, dtype: str) -> Column:
    column = as_column(column)
    return F.when(F.rlike(column, F.lit(pattern)), column.try_cast(dtype))
