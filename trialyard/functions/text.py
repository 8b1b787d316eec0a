"""String cleaning and splitting helpers. A string passed as ``column`` is treated as a column name."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialyard.schema import LIST_SEPARATOR


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, quoting it so that dots, spaces and backticks are taken literally."""
    return (
        F.col("`" + column.replace("`", "``") + "`")
        if isinstance(column, str)
        else column
    )


def remove_pattern(column: Column | str, regex: str) -> Column:
    """Remove all matches of a regular expression."""
    return F.regexp_replace(column, regex, "")


def remove_literal(column: Column | str, text: str) -> Column:
    """Remove all non-overlapping occurrences of ``text``, scanning left to right."""
    return F.replace(column, F.lit(text))


def trim_chars(column: Column | str, chars: str) -> Column:
    """Strip any of the characters in ``chars`` from both ends."""
    return F.btrim(column, F.lit(chars))


def split_literal(column: Column | str, sep: str) -> Column:
    """Split on the literal ``sep``, keeping empty tokens; ``''`` yields one empty token."""
    return F.split(column, re.escape(sep), -1)


def field_count(fields: Column | str) -> Column:
    """Return the length of an array, or null for a null array."""
    return F.array_size(fields)


def field_at(fields: Column | str, index: int) -> Column:
    """Return the field at a zero-based ``index`` (negative counts from the end), or null if out of bounds."""
    return (
        F.get(fields, index) if index >= 0 else F.try_element_at(fields, F.lit(index))
    )


def distinct_items(column: Column | str, sep: str = LIST_SEPARATOR) -> Column:
    """Split a delimited string into distinct non-empty tokens, without trimming. Return null for null input."""
    return F.array_distinct(F.array_remove(split_literal(column, sep), ""))


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap ``column`` in a generator to block predicate pushdown.

    Spark inlines a column's expression into each filter that references it, so an expensive parse runs once per
    reference. Generator output is not inlined. Use this only as a top-level expression in a ``select``.
    """
    return F.explode(F.array(column))
