"""Load the raw registry export and company list."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialyard.cleaning import HAS_EXTRA_FIELDS, parse_company_records, parse_export
from trialyard.functions.text import as_column
from trialyard.jobs.quarantine import (
    OUTCOME,
    QuarantineSplit,
    split_by_outcome,
    with_outcome,
)
from trialyard.operators.records import drop_header_rows
from trialyard.operators.rows import drop_columns_containing
from trialyard.schema import COMPANY_TYPES, TRIAL_COLUMNS
from trialyard.sources.csv import apply_types, parse_column_names, parse_csv
from trialyard.sources.text import dataset_path, read_header, scan_text
from trialyard.storage.table import Table

PARENT_COLUMN = "Parent_Company"


def load_export(
    spark: SparkSession,
    folder: str,
    dataset: str,
    target: str,
    header: str | None = None,
) -> QuarantineSplit:
    """Clean a dataset's text files and overwrite the study table at ``target``.

    Lines with too many fields are quarantined unchanged, because the extra tab delimiter cannot be
    identified. ``header`` defaults to the first line of the first file.
    """
    path = dataset_path(spark, folder, dataset)
    header = read_header(spark, path) if header is None else header
    table = Table(spark, target)
    table.replace(
        validate_export(scan_text(spark, path), header), partition_by=[OUTCOME]
    )
    return split_export(table.read())


def validate_export(lines: DataFrame, header: str | None) -> DataFrame:
    """Clean export lines and add their validation outcome. Only quarantined rows keep their ``raw_line``."""
    rows = with_outcome(parse_export(lines, header), HAS_EXTRA_FIELDS)
    return rows.withColumn(
        "raw_line", F.expr(f"if({HAS_EXTRA_FIELDS}, raw_line, NULL)")
    )


def split_export(validated: DataFrame) -> QuarantineSplit:
    """Split the stored output of ``validate_export`` into accepted study rows and quarantined lines."""
    accepted, quarantined = split_by_outcome(validated)
    return QuarantineSplit(
        accepted.drop("raw_line", "n_fields"), quarantined.drop(*TRIAL_COLUMNS)
    )


def load_companies(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str] | None = None,
    header: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Load the company list from CSV, naming columns from the lowercased header or by position from ``columns``.

    Columns whose name contains a double quote are dropped. Types come from ``schema``, or are inferred without it.
    ``header`` defaults to the first line of the first file. If there is no header, the default columns are used.
    """
    header = read_header(spark, path) if header is None else header
    column_names = (
        columns
        or [name.lower() for name in parse_column_names(header or "")]
        or list(COMPANY_TYPES)
    )
    untyped = parse_csv(drop_header_rows(scan_text(spark, path), header), column_names)
    return apply_types(drop_columns_containing(untyped, '"'), schema)


def pharma_parents(
    spark: SparkSession,
    path: str,
    column: str | int = PARENT_COLUMN,
    quote_aware: bool = True,
    header: str | None = None,
) -> DataFrame:
    """Load a single ``column`` of the company list as ``parent_company``.

    ``column`` is a zero-based index or a case-insensitive name; a name missing from the header raises ``ValueError``.
    If ``quote_aware`` is False, ``column`` is ignored and field 1 of a plain comma split is used.
    """
    header = read_header(spark, path) if header is None else header
    if not quote_aware:
        return parse_company_records(scan_text(spark, path), header).selectExpr(
            "parent_field AS parent_company"
        )
    positional_names = (
        [str(index) for index in range(column + 1)] if isinstance(column, int) else None
    )
    companies = load_companies(spark, path, {}, header, positional_names)
    column_name = str(column).lower()
    if column_name not in companies.columns:
        raise ValueError(
            f"The company list at {path} has no column {column!r}, only {companies.columns}"
        )
    return companies.select(as_column(column_name).alias("parent_company"))
