"""Parse delimited text (column ``line``) into records (array column ``fields``) and named columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialyard.functions.text import (
    with_pushdown_barrier,
    field_at,
    field_count,
    split_literal,
)


def first_line(lines: DataFrame, containing: str = "") -> str | None:
    """Return the first line by ``line_id`` that contains the given substring, or None if there is no match.

    The very first line almost always matches, so it is checked without reading the text of the other lines.
    """
    first_row = lines.select("line_id").orderBy("line_id").first()
    if first_row is None:
        return None
    line = lines.filter(f"line_id = {first_row.line_id}").first().line
    if containing in line:
        return line
    return (
        lines.filter(F.col("line").contains(containing))
        .agg(F.min_by("line", "line_id"))
        .first()[0]
    )


def drop_header_rows(
    df: DataFrame, header: Column | str | None, column: str = "line"
) -> DataFrame:
    """Drop every row whose ``column`` equals the header, since concatenated files repeat it."""
    return df.filter(~F.equal_null(column, F.lit(header)))


def split_records(lines: DataFrame, sep: str) -> DataFrame:
    """Add a ``fields`` array by splitting each line on every separator, even inside quotes."""
    return lines.withColumn("fields", with_pushdown_barrier(split_literal("line", sep)))


def filter_min_fields(records: DataFrame, min_fields: int = 2) -> DataFrame:
    """Drop records with fewer than ``min_fields`` fields, such as blank lines."""
    return records.filter(field_count("fields") >= min_fields)


def project_positions(records: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Add a named column for each field position, or null if the record is too short. -1 selects the last field."""
    return records.withColumns(
        {name: field_at("fields", position) for name, position in positions.items()}
    )


def split_onto_columns(
    lines: DataFrame, columns: Sequence[str], sep: str = "\t", on_long: str = "error"
) -> DataFrame:
    """Replace ``line`` with its field count, ``n_fields``, and one string column per field.

    Missing fields are null and empty fields are ``''``. Quotes are treated as ordinary characters. Extra
    fields fail the job if ``on_long`` is ``error``, and are dropped if it is ``truncate``.
    """
    if on_long not in ("error", "truncate"):
        raise ValueError(f"on_long must be 'error' or 'truncate', not {on_long!r}")
    records = split_records(lines, sep).withColumn("n_fields", field_count("fields"))
    if on_long == "error":
        # Put the assertion in a filter so that column pruning cannot remove it.
        message = F.concat(F.lit(f"Line has more than {len(columns)} fields: "), "line")
        records = records.filter(
            F.isnull(F.assert_true(F.col("n_fields") <= len(columns), message))
        )
    positions = {name: position for position, name in enumerate(columns)}
    return project_positions(records.drop("line"), positions).drop("fields")
