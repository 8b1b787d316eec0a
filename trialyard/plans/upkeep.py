"""Query plans for validating, publishing and updating the stored study table."""

from pyspark.sql import DataFrame, SparkSession

from trialyard.analyses import deliveries, revisions
from trialyard.cleaning import clean_trials
from trialyard.jobs import publishing, validation
from trialyard.jobs.merging import StudyStore
from trialyard.operators.records import first_line
from trialyard.plans.sql_parts import (
    ALL_COLUMNS,
    CLEAN_ROWS,
    LATEST_REVISIONS,
    MONTHS,
    parse_date_sql,
    parse_int_sql,
)
from trialyard.schema import DETAIL_COLUMNS, TRIAL_COLUMNS
from trialyard.sources.tables import read_table
from trialyard.storage.scratch import scratch_folder

VALIDATE_TRIALS_SQL = f"""
WITH t AS (SELECT *, {parse_date_sql("start_date")} AS started, {parse_date_sql("completion_date")} AS ended FROM trials)
SELECT id, 'blank_id' AS rule, id AS bad_value FROM t WHERE id = ''
UNION ALL SELECT id, 'repeated_id', id FROM t WHERE id <> '' QUALIFY count(*) OVER (PARTITION BY id) > 1
UNION ALL SELECT id, 'no_sponsor', sponsor FROM t WHERE sponsor IS NULL OR sponsor = ''
UNION ALL SELECT id, 'bad_enrollment', enrollment FROM t WHERE enrollment <> '' AND {parse_int_sql("enrollment")} IS NULL
UNION ALL SELECT id, 'bad_start', start_date FROM t WHERE start_date <> '' AND started IS NULL
UNION ALL SELECT id, 'bad_completion', completion_date FROM t WHERE completion_date <> '' AND ended IS NULL
UNION ALL SELECT id, 'ends_before_start', completion_date FROM t WHERE datediff('month', started, ended) < 0
"""


def validate_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined study rows separately, then return one row per rule violation."""
    result = validation.validate_trials(
        read_table(spark, data_dir, "trials"), scratch_folder(spark, "validated")
    )
    return validation.explode_violations(result.quarantined)


PUBLISH_TYPED_TRIALS_SQL = f"""
SELECT id, nullif(status, '') AS status, nullif(sponsor, '') AS sponsor, nullif(study_type, '') AS study_type,
       {parse_int_sql("enrollment")} AS enrollment, {parse_date_sql("start_date")} AS start_date, ended AS completion_date,
       year(ended)::INTEGER AS completion_year,
       CASE WHEN ended IS NOT NULL THEN ['year', 'month', 'day'][parts] END AS completion_precision
FROM (SELECT *, {parse_date_sql("completion_date")} AS ended, len(string_split(completion_date, '-')) AS parts FROM trials)
"""


def publish_typed_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed study table partitioned by completion year and read it back."""
    return publishing.publish_typed_trials(
        read_table(spark, data_dir, "trials"), scratch_folder(spark, "typed")
    )


ONE_ROW_PER_STUDY_SQL = f"""
SELECT {ALL_COLUMNS}, sum(copies) OVER (PARTITION BY id)::BIGINT AS n_rows,
       count(*) OVER (PARTITION BY id) AS n_versions,
       len([value FOR value IN [{ALL_COLUMNS}] IF value <> ''])::INTEGER AS n_filled
FROM (SELECT *, count(*) AS copies FROM trials WHERE id <> '' GROUP BY ALL)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY n_filled DESC, {", ".join(f"{name} DESC NULLS LAST" for name in DETAIL_COLUMNS)}
) = 1
"""


def one_row_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate studies by ID, keeping the most complete row."""
    return deliveries.one_row_per_study(read_table(spark, data_dir, "trials"))


def _values_sql(expr: str, side: str) -> str:
    return f"list_sort(list(DISTINCT [{expr}]) FILTER (side = '{side}'))"


def _differs_sql(expr: str) -> str:
    return f"{_values_sql(expr, 'old')} IS DISTINCT FROM {_values_sql(expr, 'new')}"


EXPORT_DIFF_SQL = f"""
SELECT id, change_kind, n_old, n_new, CASE WHEN change_kind = 'changed' THEN names END AS changed_columns
FROM (
    SELECT id, count(*) FILTER (side = 'old') AS n_old, count(*) FILTER (side = 'new') AS n_new,
           CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'absent'
                WHEN {_differs_sql(ALL_COLUMNS)} THEN 'changed' ELSE 'unchanged' END AS change_kind,
           concat_ws(',', {", ".join(f"if({_differs_sql(name)}, '{name}', NULL)" for name in DETAIL_COLUMNS)}) AS names
    FROM (SELECT *, 'old' AS side FROM trials UNION ALL SELECT {ALL_COLUMNS}, 'new' FROM {CLEAN_ROWS})
    WHERE id <> ''
    GROUP BY id
)
"""


def export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the new export against the stored table, marking each study as added, absent, changed or unchanged."""
    lines = read_table(spark, data_dir, "trial_lines")
    return deliveries.export_diff(
        read_table(spark, data_dir, "trials"), clean_trials(lines, first_line(lines))
    )


UPSERT_EXPORT_SQL = f"""
WITH winners AS (
    SELECT {ALL_COLUMNS} FROM {CLEAN_ROWS} WHERE id <> '' QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
)
SELECT *, true AS from_export FROM winners
UNION ALL SELECT *, false FROM trials WHERE id NOT IN (SELECT id FROM winners)
"""


def upsert_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new export into the stored study table and return the result."""
    lines = read_table(spark, data_dir, "trial_lines")
    store = _load_study_store(spark, data_dir)
    store.merge_export(lines, first_line(lines))
    return store.studies().select(*TRIAL_COLUMNS, "from_export")


APPLY_UPDATES_SQL = f"""
SELECT {ALL_COLUMNS}, update_id FROM {LATEST_REVISIONS} WHERE NOT removed
UNION ALL SELECT *, NULL FROM trials WHERE id NOT IN (SELECT id FROM trial_updates)
"""


def apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the revision feed to the stored study table and return the result."""
    store = _load_study_store(spark, data_dir)
    store.apply_revisions(read_table(spark, data_dir, "trial_updates"))
    return store.studies().select(*TRIAL_COLUMNS, "update_id")


STATUS_HISTORY_SQL = """
WITH revisions AS (
    SELECT DISTINCT update_id, id, revised_at, removed, CASE WHEN NOT removed THEN status END AS status
    FROM trial_updates
), marked AS (
    SELECT *, removed IS DISTINCT FROM lag(removed) OVER study
              OR status IS DISTINCT FROM lag(status) OVER study AS starts
    FROM revisions WINDOW study AS (PARTITION BY id ORDER BY revised_at, update_id)
), numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY id ORDER BY revised_at, update_id)::INTEGER AS run_no FROM marked
)
SELECT id, run_no, status, removed, min(revised_at) AS valid_from,
       lead(min(revised_at)) OVER (PARTITION BY id ORDER BY run_no) AS valid_to, count(*) AS n_revisions
FROM numbered GROUP BY id, run_no, status, removed
"""


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 status history for each revised study."""
    return revisions.build_status_history(read_table(spark, data_dir, "trial_updates"))


def _build_reverted_edits_sql(column: str) -> str:
    return f"""
    SELECT update_id, id, revised_at, lead(revised_at) OVER study AS reverted_at, '{column}' AS column_name,
           {column} AS entered_value, lag({column}) OVER study AS kept_value
    FROM (SELECT DISTINCT * FROM trial_updates WHERE NOT removed)
    WINDOW study AS (PARTITION BY id ORDER BY revised_at, update_id)
    QUALIFY row_number() OVER study > 1 AND reverted_at IS NOT NULL
        AND kept_value IS DISTINCT FROM entered_value AND kept_value IS NOT DISTINCT FROM lead({column}) OVER study
    """


REVERTED_EDITS_SQL = "UNION ALL".join(
    f"({_build_reverted_edits_sql(column)})" for column in revisions.WATCHED_COLUMNS
)


def reverted_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find status, sponsor and date edits that were reverted by the next revision."""
    return revisions.find_reverted_edits(read_table(spark, data_dir, "trial_updates"))


COMPLETION_SLIPPAGE_SQL = f"""
SELECT sponsor, count(*) AS n_studies, count(*) FILTER (months > 0) AS n_delayed,
       count(*) FILTER (months < 0) AS n_advanced, avg(months) FILTER (months > 0) AS mean_delay_months
FROM (
    SELECT last(sponsor ORDER BY revised_at, update_id) AS sponsor,
           datediff('month', first(due ORDER BY revised_at, update_id), last(due ORDER BY revised_at, update_id))
               AS months
    FROM (SELECT *, {parse_date_sql("completion_date")} AS due FROM trial_updates)
    WHERE NOT removed AND id <> '' AND due IS NOT NULL GROUP BY id
)
GROUP BY sponsor
"""


def completion_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sponsor's delayed and advanced completion dates and compute the mean delay in months."""
    return revisions.completion_slippage(read_table(spark, data_dir, "trial_updates"))


def _load_study_store(spark: SparkSession, data_dir: str) -> StudyStore:
    store = StudyStore(spark, scratch_folder(spark, "store"))
    store.load(read_table(spark, data_dir, "trials"))
    return store


CLOSURES_AS_REPORTED_SQL = f"""
WITH days AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(released_at)) - INTERVAL 1 MONTH, max(released_at), INTERVAL 1 MONTH
    ))) AS as_of FROM trial_updates
), latest AS (
    SELECT as_of, id, removed, status, completion_date FROM days JOIN trial_updates ON released_at::DATE <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY revised_at DESC, update_id DESC) = 1
), registry AS (
    SELECT as_of AS known_at, status, {parse_date_sql("completion_date")} AS day FROM latest WHERE NOT removed
    UNION ALL
    SELECT as_of, status, {parse_date_sql("completion_date")} FROM (FROM days, trials) ANTI JOIN latest USING (as_of, id)
), counts AS (
    SELECT as_of, month, count(*) FILTER (status = 'COMPLETED') AS n_completed,
           count(*) FILTER (status = 'TERMINATED') AS n_terminated
    FROM (FROM days, {MONTHS}) LEFT JOIN registry ON known_at = as_of AND year(day) = 2023 AND month(day) = month
    GROUP BY as_of, month
)
SELECT *, n_completed - lag(n_completed) OVER earlier AS completed_change,
       n_terminated - lag(n_terminated) OVER earlier AS terminated_change
FROM counts WINDOW earlier AS (PARTITION BY month ORDER BY as_of) QUALIFY completed_change IS NOT NULL
"""


def closures_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly closure counts for 2023 as of each month end, with restatements from late-arriving revisions."""
    trials, updates = (
        read_table(spark, data_dir, name) for name in ("trials", "trial_updates")
    )
    return revisions.closures_as_reported(trials, updates)
