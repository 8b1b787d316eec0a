"""Exploratory queries on raw deliveries and the study table, each using one of the library's operators or functions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialyard.cleaning import WRAPPER_CHARS
from trialyard.functions.dates import (
    month_full_name,
    month_short_name,
    month_token,
    parse_date,
)
from trialyard.functions.text import (
    field_at,
    field_count,
    remove_literal,
    remove_pattern,
    split_literal,
    trim_chars,
)
from trialyard.functions.values import is_missing, parse_enrollment
from trialyard.operators import counts, records, rows
from trialyard.plans.sql_parts import (
    COMPANY_ROWS,
    MONTHS,
    parse_date_sql,
    is_missing_sql,
    parse_int_sql,
)
from trialyard.schema import (
    COMPANY_TYPES,
    COMPLETED,
    FIELD_SEPARATOR,
    LIST_SEPARATOR,
    REPORT_YEAR,
    TRIAL_COLUMNS,
)
from trialyard.sources.csv import apply_types, parse_column_names, parse_csv
from trialyard.sources.tables import read_table

DATA_LINES_SQL = "SELECT * FROM trial_lines WHERE line <> (SELECT arg_min(line, line_id) FROM trial_lines)"


def data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines with header rows removed."""
    lines = read_table(spark, data_dir, "trial_lines")
    return records.drop_header_rows(lines, records.first_line(lines))


DELIMITED_LINES_SQL = "SELECT * FROM trial_lines WHERE contains(line, chr(9))"


def delimited_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines with more than one field."""
    return records.filter_min_fields(_raw_records(spark, data_dir), 2).drop("fields")


LINE_WIDTHS_SQL = """
SELECT len(string_split(line, chr(9)))::INTEGER AS n_fields, count(*) AS n FROM trial_lines GROUP BY 1
"""


def line_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export lines by number of fields."""
    return counts.group_count(
        _raw_records(spark, data_dir), field_count("fields").alias("n_fields")
    )


RAW_KEY_FIELDS_SQL = """
SELECT line_id, fields[1] AS id, fields[4] AS status, fields[7] AS sponsor, fields[11] AS study_type,
       fields[-1] AS last_field
FROM (SELECT line_id, string_split(line, chr(9)) AS fields FROM trial_lines)
"""


def raw_key_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main fields from each raw export line, before any cleaning."""
    positions = {
        name: TRIAL_COLUMNS.index(name)
        for name in ("id", "status", "sponsor", "study_type")
    }
    projected = records.project_positions(
        _raw_records(spark, data_dir), {**positions, "last_field": -1}
    )
    return projected.select("line_id", *positions, "last_field")


UNWRAPPED_LINES_SQL = (
    """SELECT line_id, file_name, trim(line, ',"') AS line FROM trial_lines"""
)


def unwrapped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing quotes and commas from each export line."""
    return read_table(spark, data_dir, "trial_lines").withColumn(
        "line", trim_chars("line", WRAPPER_CHARS)
    )


UNPADDED_LINES_SQL = (
    "SELECT line_id, file_name, replace(line, ',,', '') AS line FROM trial_lines"
)


def unpadded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every pair of consecutive commas from the export lines."""
    return read_table(spark, data_dir, "trial_lines").withColumn(
        "line", remove_literal("line", ",,")
    )


LINE_ENDINGS_SQL = """
SELECT line_id, regexp_replace(string_split(line, chr(9))[-1], '[,"]', '', 'g') AS last_field FROM trial_lines
"""


def line_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each export line's last field without quotes or commas. It is a date unless the line was truncated."""
    last_field = remove_pattern(field_at("fields", -1), f"[{WRAPPER_CHARS}]")
    return _raw_records(spark, data_dir).select(
        "line_id", last_field.alias("last_field")
    )


COMPANY_LIST_PREVIEW_SQL = "SELECT * FROM pharma_lines ORDER BY line_id LIMIT 10"


def company_list_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten lines of the company list."""
    return counts.limit_rows(
        read_table(spark, data_dir, "pharma_lines"), 10, order_by=["line_id"]
    )


WELL_NAMED_COMPANY_COLUMNS_SQL = f"SELECT * FROM {COMPANY_ROWS}"


def well_named_company_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored company lines and drop columns whose names contain a quote."""
    lines = read_table(spark, data_dir, "pharma_lines")
    header = records.first_line(lines)
    column_names = parse_column_names(header.lower()) if header else list(COMPANY_TYPES)
    companies = parse_csv(records.drop_header_rows(lines, header), column_names)
    return apply_types(rows.drop_columns_containing(companies, '"'), COMPANY_TYPES)


STUDY_OUTCOMES_SQL = "SELECT id, status, completion_date FROM trials"


def study_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ID, status and completion date, the only columns the monthly reports need."""
    return read_table(spark, data_dir, "trials").select(
        "id", "status", "completion_date"
    )


STUDY_SIZES_SQL = f"""
SELECT id, {parse_int_sql("enrollment")} AS enrollment,
       ({parse_date_sql("completion_date")} - {parse_date_sql("start_date")})::INTEGER AS days
FROM trials
"""


def study_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's numeric enrollment and duration in days from start to completion."""
    derived_columns = {
        "enrollment": parse_enrollment("enrollment"),
        "days": F.datediff(parse_date("completion_date"), parse_date("start_date")),
    }
    return (
        read_table(spark, data_dir, "trials")
        .withColumns(derived_columns)
        .select("id", *derived_columns)
    )


STUDIES_WITH_A_TYPE_SQL = (
    "SELECT id, study_type FROM trials WHERE study_type IS NOT NULL"
)


def studies_with_a_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a non-null study type, i.e. those not truncated before that field."""
    return rows.filter_not_null(
        read_table(spark, data_dir, "trials"), "study_type"
    ).select("id", "study_type")


STUDIES_WITH_CONDITIONS_SQL = "SELECT id, conditions FROM trials WHERE conditions <> ''"


def studies_with_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a non-empty conditions list."""
    return rows.filter_non_empty(
        read_table(spark, data_dir, "trials"), "conditions"
    ).select("id", "conditions")


COMPLETED_IN_REPORT_YEAR_SQL = f"""
SELECT id, sponsor, completion_date FROM trials WHERE status = 'COMPLETED' AND year({parse_date_sql("completion_date")}) = 2023
"""


def completed_in_report_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the studies completed in the report year, which feed the monthly completions report."""
    return _studies_in_report_year(spark, data_dir, COMPLETED).select(
        "id", "sponsor", "completion_date"
    )


STATUSES_IN_USE_SQL = "SELECT DISTINCT status FROM trials"


def statuses_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct status values, including spelling variants."""
    return counts.distinct_values(read_table(spark, data_dir, "trials"), "status")


ROW_COUNT_SQL = "SELECT count(*) AS n FROM trials"


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the study table, including duplicates."""
    return counts.count_rows(read_table(spark, data_dir, "trials"))


FUNDER_TYPE_COUNTS_SQL = "SELECT funder_type, count(*) AS n FROM trials GROUP BY 1"


def funder_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by funder type."""
    return counts.group_count(read_table(spark, data_dir, "trials"), "funder_type")


STATUS_RANKING_SQL = "SELECT status, count(*) AS n FROM trials GROUP BY 1 ORDER BY n DESC, status NULLS LAST"


def status_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by status, most frequent first."""
    return counts.sort_by_count(
        counts.group_count(read_table(spark, data_dir, "trials"), "status"), "status"
    )


INTERVENTION_MENTIONS_SQL = (
    "SELECT id, unnest(string_split(interventions, '|')) AS intervention FROM trials"
)


def intervention_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the interventions list into one row per item."""
    trials = read_table(spark, data_dir, "trials")
    return rows.explode_values(
        trials, "interventions", LIST_SEPARATOR, "intervention"
    ).select("id", "intervention")


TOP_INTERVENTIONS_SQL = f"""
SELECT intervention, count(*) AS n FROM ({INTERVENTION_MENTIONS_SQL}) WHERE intervention <> ''
GROUP BY 1 ORDER BY n DESC, intervention LIMIT 10
"""


def top_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent interventions."""
    mentions = rows.filter_non_empty(
        intervention_mentions(spark, data_dir), "intervention"
    )
    return counts.top_k(
        counts.group_count(mentions, "intervention"), "intervention", 10
    )


PRIMARY_CONDITIONS_SQL = """
SELECT id, string_split(conditions, '|')[1] AS condition, len(string_split(conditions, '|'))::INTEGER AS n_listed
FROM trials
"""


def primary_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's first condition and the length of its conditions list."""
    conditions_array = split_literal("conditions", LIST_SEPARATOR)
    trials = read_table(spark, data_dir, "trials")
    return trials.select(
        "id",
        field_at(conditions_array, 0).alias("condition"),
        field_count(conditions_array).alias("n_listed"),
    )


MISSING_ENROLLMENTS_SQL = (
    f"SELECT id, enrollment, {is_missing_sql('enrollment')} AS is_missing FROM trials"
)


def missing_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows whose enrollment is null or NaN."""
    trials = read_table(spark, data_dir, "trials")
    return trials.select(
        "id", "enrollment", is_missing("enrollment").alias("is_missing")
    )


WITHDRAWN_BY_MONTH_SQL = f"""
SELECT month, count(day) AS n
FROM {MONTHS}
LEFT JOIN (SELECT {parse_date_sql("completion_date")} AS day FROM trials WHERE status = 'WITHDRAWN')
    ON year(day) = 2023 AND month(day) = month
GROUP BY month ORDER BY month
"""


def withdrawn_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count withdrawn studies by completion month in 2023, filling missing months with zero."""
    return counts.fill_missing_months(
        counts.group_count(
            _studies_in_report_year(spark, data_dir, "WITHDRAWN"), "month"
        )
    )


STARTS_BY_YEAR_SQL = f"""
SELECT year({parse_date_sql("start_date")})::INTEGER AS year, count(*) AS n FROM trials GROUP BY 1 ORDER BY year NULLS FIRST
"""


def starts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by start year, earliest first."""
    with_date_parts = rows.date_parts(
        read_table(spark, data_dir, "trials"), "start_date"
    )
    return counts.group_count(with_date_parts, "year").orderBy("year")


START_TOKENS_SQL = """
SELECT id, start_date, string_split(start_date, '-')[1] AS year_token, string_split(start_date, '-')[2] AS month_token
FROM trials
"""


def start_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw year and month tokens from each start date, without validation."""
    return rows.date_tokens(
        read_table(spark, data_dir, "trials").select("id", "start_date"), "start_date"
    )


START_MONTH_NAMES_SQL = f"SELECT id, coalesce(monthname({parse_date_sql('start_date')}), 'Unknown') AS month_name FROM trials"


def start_month_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full name of each row's start month."""
    with_date_parts = rows.date_parts(
        read_table(spark, data_dir, "trials"), "start_date"
    )
    return with_date_parts.select("id", month_full_name("month").alias("month_name"))


START_MONTH_LABELS_SQL = f"""
SELECT id, month_name[:3] AS month_abbr
FROM trials LEFT JOIN {MONTHS} ON split_part(start_date, '-', 2) = printf('%02d', month)
"""


def start_month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's abbreviated start month, or null if the token is not a valid two-digit month."""
    month_abbr = month_short_name(month_token("start_date"))
    return read_table(spark, data_dir, "trials").select(
        "id", month_abbr.alias("month_abbr")
    )


STARTS_BY_MONTH_LABEL_SQL = f"""
SELECT month_abbr, count(*) AS n FROM ({START_MONTH_LABELS_SQL}) GROUP BY 1 ORDER BY month_abbr NULLS FIRST
"""


def starts_by_month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by start month abbreviation, sorted alphabetically."""
    return counts.group_count(
        start_month_labels(spark, data_dir), "month_abbr"
    ).orderBy("month_abbr")


def _raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.split_records(
        read_table(spark, data_dir, "trial_lines"), FIELD_SEPARATOR
    )


def _studies_in_report_year(
    spark: SparkSession, data_dir: str, status: str
) -> DataFrame:
    with_date_parts = rows.date_parts(
        read_table(spark, data_dir, "trials"), "completion_date"
    )
    return rows.filter_equals(with_date_parts, {"status": status, "year": REPORT_YEAR})
