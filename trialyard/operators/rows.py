"""Filters and projections that do not require a shuffle."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialyard.functions.dates import month_token, parse_date, year_token
from trialyard.functions.text import as_column, with_pushdown_barrier, split_literal


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is null. Empty strings are kept."""
    return df.filter(F.isnotnull(as_column(column)))


def filter_non_empty(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is null or ``''``. Whitespace-only values are kept."""
    return df.filter(as_column(column) != "")


def filter_equals(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Keep rows where every column in ``values`` equals its given value."""
    for column, value in values.items():
        df = df.filter(as_column(column) == value)
    return df


def drop_columns_containing(df: DataFrame, substring: str = '"') -> DataFrame:
    """Drop columns whose name contains ``substring``, such as those produced by a malformed header."""
    return df.drop(*(name for name in df.columns if substring in name))


def explode_values(df: DataFrame, column: str, sep: str, output_col: str) -> DataFrame:
    """Explode a delimited column into ``output_col``. Tokens are not trimmed, and empty or duplicate ones are kept."""
    return df.withColumn(output_col, F.explode(split_literal(column, sep)))


def date_parts(df: DataFrame, column: str) -> DataFrame:
    """Add integer ``year`` and ``month`` columns from a full or partial date, or nulls if it cannot be parsed."""
    parsed = df.withColumn("_date", with_pushdown_barrier(parse_date(column)))
    return parsed.withColumns(
        {"year": F.year("_date"), "month": F.month("_date")}
    ).drop("_date")


def date_tokens(df: DataFrame, column: str) -> DataFrame:
    """Add ``year_token`` and ``month_token`` string columns without validating the date."""
    return df.withColumns(
        {"year_token": year_token(column), "month_token": month_token(column)}
    )
