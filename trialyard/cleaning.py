"""Clean raw registry export lines and parse the company list by field position.

An export line contains tab-separated fields, is wrapped in one pair of double quotes and has trailing
commas. Table-style cleaning maps it to the study columns. Record-style cleaning needs no schema and
produces an array of fields. ``header`` is the raw header line, or a column containing each line's header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialyard.functions.text import remove_literal, remove_pattern, trim_chars
from trialyard.operators.records import (
    drop_header_rows,
    filter_min_fields,
    project_positions,
    split_onto_columns,
    split_records,
)
from trialyard.schema import FIELD_SEPARATOR, TRIAL_COLUMNS

# Characters that wrap each export line.
WRAPPER_CHARS = ',"'

HAS_EXTRA_FIELDS = f"n_fields > {len(TRIAL_COLUMNS)}"


def parse_export(
    lines: DataFrame, header: Column | str | None, strict: bool = False
) -> DataFrame:
    """Apply table-style cleaning to all non-header lines, adding ``n_fields`` and ``raw_line``."""
    unwrapped = drop_header_rows(lines, header).withColumns(
        {"raw_line": F.col("line"), "line": trim_chars("line", WRAPPER_CHARS)}
    )
    rows = split_onto_columns(
        unwrapped, TRIAL_COLUMNS, FIELD_SEPARATOR, "error" if strict else "truncate"
    )
    return rows.withColumns(
        {
            "id": remove_literal("id", '"'),
            "completion_date": remove_pattern("completion_date", f"[{WRAPPER_CHARS}]"),
        }
    )


def clean_trials(
    lines: DataFrame,
    header: Column | str | None,
    min_fields: int = 1,
    on_long: str = "drop",
) -> DataFrame:
    """Replace ``line`` with the study columns. Short lines are padded with nulls; empty fields stay ``''``.

    A blank line yields an id of ``''`` unless ``min_fields`` is at least 2. ``on_long`` controls how lines
    with too many fields are handled: ``drop``, ``truncate`` or ``error``.
    """
    if on_long not in ("drop", "truncate", "error"):
        raise ValueError(
            f"on_long must be 'drop', 'truncate' or 'error', not {on_long!r}"
        )
    rows = parse_export(lines, header, strict=on_long == "error").filter(
        f"n_fields >= {min_fields}"
    )
    return (rows.filter(f"NOT {HAS_EXTRA_FIELDS}") if on_long == "drop" else rows).drop(
        "raw_line", "n_fields"
    )


def clean_records(
    lines: DataFrame, header: Column | str | None, min_fields: int = 2
) -> DataFrame:
    """Apply record-style cleaning: replace ``line`` with the cleaned text and split it into ``fields``.

    Every ``,,`` is removed, even inside values. Lines that match ``header`` once both are cleaned are dropped.
    If ``header`` is None, header lines are kept.
    """
    cleaned = lines.withColumn("line", _clean_record_text("line"))
    records = filter_min_fields(split_records(cleaned, FIELD_SEPARATOR), min_fields)
    return drop_header_rows(records, _clean_record_text(F.lit(header)))


def parse_company_records(lines: DataFrame, header: str | None) -> DataFrame:
    """Remove quotes from company lines, split on every comma and select fields by position.

    The split is not quote-aware, so a comma in a name truncates or shifts ``parent_field``. For proper CSV
    parsing, use ``jobs.loading.load_companies``.
    """
    positions = {"company_field": 0, "parent_field": 1, "last_field": -1}
    unquoted = drop_header_rows(lines, header).withColumn(
        "line", remove_literal("line", '"')
    )
    return project_positions(filter_min_fields(split_records(unquoted, ",")), positions)


def _clean_record_text(line: Column | str) -> Column:
    return trim_chars(remove_literal(line, ",,"), WRAPPER_CHARS)
