"""DuckDB SQL fragments shared by the query plans."""

from trialyard.schema import TRIAL_COLUMNS

ALL_COLUMNS = ", ".join(TRIAL_COLUMNS)

PARENTS = "(SELECT parent_company FROM pharma WHERE parent_company IS NOT NULL)"

MONTHS = """(
    SELECT range::INTEGER AS month, monthname(make_date(2000, range, 1)) AS month_name FROM range(1, 13)
)"""

LATEST_REVISIONS = """(
    SELECT * FROM trial_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY revised_at DESC, update_id DESC) = 1
)"""


def parse_date_sql(column: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({column}, ' *[0-9]{{4}}(-[0-9]{{1,2}}){{0,2}} *') AND trim({column}) NOT LIKE '0000%'
        THEN try_cast(trim({column}) || repeat('-1', 3 - len(string_split({column}, '-'))) AS DATE) END"""


def parse_int_sql(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '[0-9]{{1,9}}') THEN try_cast({column} AS INTEGER) END"


def explode_items_sql(column: str) -> str:
    """Build SQL that explodes a pipe-delimited column into one row per distinct non-empty item."""
    return f"unnest(list_distinct(regexp_extract_all({column}, '[^|]+')))"


def is_missing_sql(column: str) -> str:
    return f"({column} IS NULL OR regexp_full_match({column}, '[[:space:]]*[Nn][Aa][Nn][[:space:]]*'))"


FIELDS_AS_COLUMNS = ", ".join(
    f"fields[{position}] AS {name}" for position, name in enumerate(TRIAL_COLUMNS, 1)
)

CLEAN_ROWS = f"""(
    SELECT * REPLACE (replace(id, '"', '') AS id, translate(completion_date, '",', '') AS completion_date)
    FROM (
        SELECT line_id, file_name, {FIELDS_AS_COLUMNS}
        FROM (SELECT *, string_split(trim(line, ',"'), chr(9)) AS fields FROM trial_lines)
        WHERE line <> (SELECT arg_min(line, line_id) FROM trial_lines) AND len(fields) <= 14
    )
)"""

CLEAN_RECORDS = """(
    SELECT line_id, fields
    FROM (SELECT line_id, string_split(trim(replace(line, ',,', ''), ',"'), chr(9)) AS fields FROM trial_lines)
    WHERE len(fields) >= 2
    QUALIFY fields <> first_value(fields) OVER (ORDER BY line_id)
)"""

COMPANY_ROWS = """(
    SELECT fields[1] AS company, fields[2] AS parent_company,
           CASE WHEN regexp_full_match(fields[3], ' *[+-]?[0-9]+ *') THEN try_cast(fields[3] AS INTEGER) END
               AS listed_year,
           CASE WHEN regexp_full_match(fields[4], '[ 0-9.eE+-]+') THEN try_cast(fields[4] AS DOUBLE) END AS stake
    FROM (
        SELECT [
            nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
        FROM pharma_lines
        WHERE line <> (SELECT arg_min(line, line_id) FROM pharma_lines) AND trim(line, ' ') <> ''
    )
)"""
