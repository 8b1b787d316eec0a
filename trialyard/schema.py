"""Schemas and categorical values for the registry tables."""

from datetime import date

# Study columns, in the order they appear in an export line.
TRIAL_COLUMNS = (
    "id",
    "study_title",
    "acronym",
    "status",
    "conditions",
    "interventions",
    "sponsor",
    "collaborators",
    "enrollment",
    "funder_type",
    "study_type",
    "study_design",
    "start_date",
    "completion_date",
)
DETAIL_COLUMNS = TRIAL_COLUMNS[1:]
LIST_COLUMNS = ("conditions", "interventions", "collaborators")

COMPANY_TYPES = {
    "company": "string",
    "parent_company": "string",
    "listed_year": "int",
    "stake": "double",
}

FIELD_SEPARATOR = "\t"
LIST_SEPARATOR = "|"

COMPLETED = "COMPLETED"
TERMINATED = "TERMINATED"
CLOSED_STATUSES = (COMPLETED, TERMINATED)
OPEN_STATUSES = ("RECRUITING", "NOT_YET_RECRUITING", "ACTIVE_NOT_RECRUITING")
STUDY_TYPES = ("INTERVENTIONAL", "OBSERVATIONAL", "EXPANDED_ACCESS")

# Default year for the monthly reports.
REPORT_YEAR = 2023
# Date of the study table's initial load.
INITIAL_LOAD_DATE = date(2023, 10, 31)

_TRIAL_FIELDS = ", ".join(f"{name} string" for name in TRIAL_COLUMNS)
_LINE_FIELDS = "line_id bigint, file_name string, line string"

TABLE_SCHEMAS = {
    "trials": _TRIAL_FIELDS,
    "trial_lines": _LINE_FIELDS,
    "trial_archives": "archive_name string, dataset string, zip_bytes binary",
    "trial_updates": (
        f"update_id bigint, revised_at timestamp_ntz, released_at timestamp_ntz, removed boolean, {_TRIAL_FIELDS}"
    ),
    "pharma": ", ".join(
        f"{name} {data_type}" for name, data_type in COMPANY_TYPES.items()
    ),
    "pharma_lines": _LINE_FIELDS,
}
