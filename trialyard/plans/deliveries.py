"""Plans for loading, cleaning and auditing raw deliveries. File-based jobs read files restored from the tables."""

from pyspark.sql import DataFrame, SparkSession

from trialyard import cleaning
from trialyard.analyses import deliveries
from trialyard.functions.text import field_count
from trialyard.jobs import loading, reports, staging
from trialyard.jobs.quarantine import QuarantineSplit
from trialyard.operators.records import (
    first_line,
    project_positions,
    split_onto_columns,
)
from trialyard.plans import overview
from trialyard.plans.sql_parts import (
    ALL_COLUMNS,
    CLEAN_RECORDS,
    CLEAN_ROWS,
    COMPANY_ROWS,
    FIELDS_AS_COLUMNS,
)
from trialyard.schema import COMPANY_TYPES, FIELD_SEPARATOR, TRIAL_COLUMNS
from trialyard.sources import archives, csv, text
from trialyard.sources.restore import restore_archives, restore_lines
from trialyard.sources.tables import read_table
from trialyard.storage.scratch import scratch_folder

_EXPORT = "trial_lines"
_COMPANIES = "pharma_lines"
# Stored company lines always use the standard field order, regardless of their header.
_PARENT_POSITION = list(COMPANY_TYPES).index("parent_company")

SCAN_TEXT_SQL = "SELECT line FROM trial_lines"


def scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export lines from text files."""
    delivery_dir = scratch_folder(spark, "delivery")
    restore_lines(read_table(spark, data_dir, _EXPORT), f"{delivery_dir}/{_EXPORT}")
    return text.scan_text(spark, text.dataset_path(spark, delivery_dir, _EXPORT))


SCAN_RAGGED_DELIMITED_SQL = f"""
SELECT line_id, len(fields)::INTEGER AS n_fields, {FIELDS_AS_COLUMNS}
FROM (SELECT line_id, string_split(line, chr(9)) AS fields FROM trial_lines)
"""


def scan_ragged_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw export lines into the study columns, padding or truncating to fit the schema."""
    lines = read_table(spark, data_dir, _EXPORT).drop("file_name")
    return split_onto_columns(lines, TRIAL_COLUMNS, FIELD_SEPARATOR, on_long="truncate")


SCAN_POSITIONAL_SQL = """
SELECT line_id, len(fields)::INTEGER AS n_fields, replace(fields[1], '"', '') AS company_field,
       replace(fields[2], '"', '') AS parent_field, replace(fields[-1], '"', '') AS last_field
FROM (SELECT line_id, string_split(line, ',') AS fields FROM pharma_lines)
WHERE len(fields) >= 2
QUALIFY fields <> first_value(fields) OVER (ORDER BY line_id)
"""


def scan_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split company lines on every comma and extract fields by position."""
    lines = read_table(spark, data_dir, _COMPANIES)
    records = cleaning.parse_company_records(lines, first_line(lines, containing=","))
    return records.select(
        "line_id",
        field_count("fields").alias("n_fields"),
        "company_field",
        "parent_field",
        "last_field",
    )


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the company CSV files, using the original header names and inferred types."""
    delivery_dir = scratch_folder(spark, "delivery")
    header = _restore_dataset(spark, data_dir, _COMPANIES, delivery_dir)
    return csv.scan_csv(spark, f"{delivery_dir}/{_COMPANIES}", header=header)


def scan_zipped_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV lines directly from the zip archives."""
    return archives.get_valid_lines(
        archives.scan_zipped_text(spark, _prepare_landing_dir(spark, data_dir))
    ).drop("header")


CLEAN_TRIALS_SQL = f"SELECT {ALL_COLUMNS} FROM {CLEAN_ROWS}"


def clean_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned study table from the export text files."""
    return _load_export(spark, data_dir).accepted


QUARANTINED_LINES_SQL = """
SELECT line AS raw_line, len(string_split(line, chr(9)))::INTEGER AS n_fields FROM trial_lines
WHERE n_fields > 14 AND line <> (SELECT arg_min(line, line_id) FROM trial_lines)
"""


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export lines quarantined for having too many fields, so they can be sent back to the supplier."""
    return _load_export(spark, data_dir).quarantined


CLEAN_RECORDS_SQL = f"""
SELECT line_id, len(fields)::INTEGER AS n_fields, array_to_string(fields, chr(9)) AS record,
       fields[1] AS first_field, fields[11] AS type_field, fields[-1] AS last_field
FROM {CLEAN_RECORDS}
"""


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean export records without applying a schema, and extract the first, study type and last fields."""
    lines = read_table(spark, data_dir, _EXPORT)
    records = cleaning.clean_records(
        lines, first_line(lines, containing=FIELD_SEPARATOR)
    )
    positions = {
        "first_field": 0,
        "type_field": TRIAL_COLUMNS.index("study_type"),
        "last_field": -1,
    }
    projected = project_positions(records, positions).withColumnRenamed(
        "line", "record"
    )
    return projected.select(
        "line_id", field_count("fields").alias("n_fields"), "record", *positions
    )


LOAD_PHARMA_SQL = f"SELECT * FROM {COMPANY_ROWS}"


def load_pharma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the company table from its CSV files."""
    delivery_dir = scratch_folder(spark, "delivery")
    header = _restore_dataset(spark, data_dir, _COMPANIES, delivery_dir)
    return loading.load_companies(
        spark,
        f"{delivery_dir}/{_COMPANIES}",
        COMPANY_TYPES,
        header,
        _fallback_columns(header),
    )


PHARMA_PARENTS_SQL = f"SELECT parent_company FROM {COMPANY_ROWS}"


def pharma_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parent company of each record in the company files."""
    delivery_dir = scratch_folder(spark, "delivery")
    header = _restore_dataset(spark, data_dir, _COMPANIES, delivery_dir)
    return loading.pharma_parents(
        spark, f"{delivery_dir}/{_COMPANIES}", _PARENT_POSITION, header=header
    )


def stage_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the archives into staging directories and return the staged lines."""
    return staging.stage_archives(
        spark, _prepare_landing_dir(spark, data_dir), scratch_folder(spark, "staging")
    ).accepted


def damaged_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the corrupt archives that need redelivery and their errors, without extracting any lines."""
    return archives.get_corrupt_archives(
        archives.unpack_archives(read_table(spark, data_dir, "trial_archives"), None)
    )


def _ranked_section_sql(section: str, key: str, counts_sql: str) -> str:
    return f"SELECT '{section}', row_number() OVER (ORDER BY n DESC, {key} NULLS LAST)::INTEGER, {key}, n FROM ({counts_sql})"


REGISTRY_REPORT_SQL = f"""
WITH trials AS {CLEAN_ROWS}, pharma AS {COMPANY_ROWS}
SELECT 'missing_value_profile' AS section, unnest(range(1, 15))::INTEGER AS place,
       unnest({list(TRIAL_COLUMNS)}) AS item, unnest([{ALL_COLUMNS}]) AS n
FROM ({overview.MISSING_VALUE_PROFILE_SQL})
UNION ALL SELECT 'study_count', 1, NULL, n FROM ({overview.STUDY_COUNT_SQL})
UNION ALL {_ranked_section_sql("study_type_counts", "study_type", overview.STUDY_TYPE_COUNTS_SQL)}
UNION ALL {_ranked_section_sql("top_conditions", "condition", overview.TOP_CONDITIONS_SQL)}
UNION ALL {_ranked_section_sql("top_non_pharma_sponsors", "sponsor", overview.TOP_NON_PHARMA_SPONSORS_SQL)}
UNION ALL {_ranked_section_sql("top_sponsors", "sponsor", overview.TOP_SPONSORS_SQL)}
UNION ALL SELECT 'completed_by_month', month, month_name, n FROM ({overview.COMPLETED_BY_MONTH_SQL}) WHERE n > 0
"""


def registry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values and all summary metrics from the raw export and company files."""
    delivery_dir = scratch_folder(spark, "delivery")
    header = _restore_dataset(spark, data_dir, _EXPORT, delivery_dir)
    companies_header = _restore_dataset(spark, data_dir, _COMPANIES, delivery_dir)
    return reports.registry_report(
        spark,
        delivery_dir,
        _EXPORT,
        companies=_COMPANIES,
        header=header,
        companies_header=companies_header,
        parent_column=_PARENT_POSITION,
    ).rows


def staged_registry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each zipped dataset as plain export files, then report its missing values and all summary metrics."""
    delivery_dir = scratch_folder(spark, "delivery")
    header = _restore_dataset(spark, data_dir, _COMPANIES, delivery_dir)
    landing_dir = _prepare_landing_dir(spark, data_dir)
    return reports.staged_registry_report(
        spark, landing_dir, f"{delivery_dir}/{_COMPANIES}", companies_header=header
    ).rows


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary metrics for each zipped dataset."""
    lines = read_table(spark, data_dir, _COMPANIES)
    companies_dir = scratch_folder(spark, "companies")
    restore_lines(lines, companies_dir)
    header = first_line(lines, containing=",")
    return reports.archive_report(
        spark,
        _prepare_landing_dir(spark, data_dir),
        companies_dir,
        companies_header=header,
    ).rows


PREVIEW_FILES_SQL = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id)::INTEGER AS line_no, line
FROM trial_lines QUALIFY line_no <= 5
"""


def preview_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five lines of each export file."""
    return deliveries.preview_files(read_table(spark, data_dir, _EXPORT))


EXPORT_LINE_AUDIT_SQL = """
SELECT file_name, count(*) AS n_lines, count(*) FILTER (header) AS n_header,
       count(*) FILTER (NOT header AND blank) AS n_blank,
       count(*) FILTER (NOT header AND NOT blank AND width < 14) AS n_short,
       count(*) FILTER (NOT header AND width = 14) AS n_whole,
       count(*) FILTER (NOT header AND width > 14) AS n_long,
       arg_min(header, line_id) AS starts_with_header
FROM (
    SELECT *, line = (SELECT arg_min(line, line_id) FROM trial_lines) AS header, trim(line, ',"') = '' AS blank,
           len(string_split(line, chr(9))) AS width
    FROM trial_lines
)
GROUP BY file_name
"""


def export_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export file's headers, blank lines, and lines with too few, the expected or too many fields."""
    lines = read_table(spark, data_dir, _EXPORT)
    return deliveries.audit_export_lines(lines, first_line(lines))


CLEANING_DIFFERENCES_SQL = f"""
SELECT * FROM (
    SELECT line_id, unnest({list(TRIAL_COLUMNS)}) AS column_name, unnest([{ALL_COLUMNS}]) AS table_value,
           unnest(fields) AS record_value
    FROM {CLEAN_ROWS} JOIN {CLEAN_RECORDS} USING (line_id)
)
WHERE table_value IS DISTINCT FROM record_value
"""


def cleaning_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that differ between the two export cleaning methods."""
    lines = read_table(spark, data_dir, _EXPORT)
    return deliveries.compare_cleaning_methods(
        lines, first_line(lines), first_line(lines, containing=FIELD_SEPARATOR)
    )


PARENT_READING_DIFFERENCES_SQL = f"""
SELECT sponsor, count(*) AS n,
       sponsor IN (SELECT parent_company FROM {COMPANY_ROWS} WHERE parent_company IS NOT NULL) AS is_parsed_parent,
       sponsor IN (SELECT parent_field FROM ({SCAN_POSITIONAL_SQL})) AS is_positional_parent
FROM trials WHERE sponsor IS NOT NULL GROUP BY sponsor HAVING is_parsed_parent <> is_positional_parent
"""


def parent_parsing_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sponsors the two reports classify differently due to CSV versus positional parsing of the company list."""
    lines = read_table(spark, data_dir, _COMPANIES)
    records = cleaning.parse_company_records(lines, first_line(lines, containing=","))
    positional_parents = records.withColumnRenamed("parent_field", "parent_company")
    trials = read_table(spark, data_dir, "trials")
    return deliveries.compare_parent_parsing(
        trials, pharma_parents(spark, data_dir), positional_parents
    )


def dataset_status_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return study status transitions between consecutive zipped datasets."""
    unpacked = archives.unpack_archives(read_table(spark, data_dir, "trial_archives"))
    return deliveries.dataset_status_transitions(archives.get_valid_lines(unpacked))


def _restore_dataset(
    spark: SparkSession, data_dir: str, table_name: str, output_dir: str
) -> str | None:
    """Restore a table of lines as a dataset of the same name in ``output_dir``, and return its header."""
    lines = read_table(spark, data_dir, table_name)
    restore_lines(lines, f"{output_dir}/{table_name}")
    return first_line(lines)


def _fallback_columns(header: str | None) -> list[str] | None:
    """Return the standard company column names if ``header`` does not match them, otherwise None."""
    header_columns = [
        name.lower() for name in csv.parse_column_names(header or "") if '"' not in name
    ]
    return None if header_columns == list(COMPANY_TYPES) else list(COMPANY_TYPES)


def _load_export(spark: SparkSession, data_dir: str) -> QuarantineSplit:
    delivery_dir = scratch_folder(spark, "delivery")
    header = _restore_dataset(spark, data_dir, _EXPORT, delivery_dir)
    return loading.load_export(
        spark, delivery_dir, _EXPORT, scratch_folder(spark, "studies"), header
    )


def _prepare_landing_dir(spark: SparkSession, data_dir: str) -> str:
    landing_dir = scratch_folder(spark, "landing")
    restore_archives(read_table(spark, data_dir, "trial_archives"), landing_dir)
    return landing_dir
