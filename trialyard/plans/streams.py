"""Query plans that run each streaming job to completion by replaying a stored feed in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from trialyard.operators.records import first_line
from trialyard.plans.sql_parts import (
    ALL_COLUMNS,
    CLEAN_ROWS,
    LATEST_REVISIONS,
    MONTHS,
    PARENTS,
    parse_date_sql,
    explode_items_sql,
)
from trialyard.sources.restore import restore_feed
from trialyard.sources.tables import read_table
from trialyard.storage.scratch import scratch_folder
from trialyard.streaming.ingest import ExportIngestJob
from trialyard.streaming.job import StreamJob
from trialyard.streaming.monitors import (
    DailyActivity,
    NonPharmaSponsors,
    WeeklyConditions,
)
from trialyard.streaming.studies import ClosedByMonth, CurrentStudies, StatusChanges

REPLAY_BATCHES = 3

STREAM_INGEST_EXPORT_SQL = f"SELECT * FROM {CLEAN_ROWS}"


def stream_ingest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of export lines and return the appended study rows."""
    header = first_line(read_table(spark, data_dir, "trial_lines"))
    return _replay(
        ExportIngestJob(spark, scratch_folder(spark, "ingest"), header), data_dir
    )


STREAM_CURRENT_STUDIES_SQL = f"SELECT {ALL_COLUMNS}, update_id, revised_at FROM {LATEST_REVISIONS} WHERE NOT removed"


def stream_current_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each revised study, excluding deleted studies."""
    return _replay(CurrentStudies(spark, scratch_folder(spark, "current")), data_dir)


STREAM_CLOSED_BY_MONTH_SQL = f"""
SELECT month, count(*) FILTER (status = 'COMPLETED') AS n_completed,
       count(*) FILTER (status = 'TERMINATED') AS n_terminated
FROM {MONTHS}
LEFT JOIN (SELECT status, {parse_date_sql("completion_date")} AS day FROM {LATEST_REVISIONS} WHERE NOT removed)
    ON year(day) = 2023 AND month(day) = month
GROUP BY month
"""


def stream_closed_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed and terminated studies for each month of 2023, using each study's latest revision."""
    return _replay(ClosedByMonth(spark, scratch_folder(spark, "closed")), data_dir)


STREAM_STATUS_CHANGES_SQL = """
SELECT update_id, id, revised_at, lag(status) OVER (PARTITION BY id ORDER BY revised_at, update_id) AS from_status,
       status AS to_status
FROM (SELECT DISTINCT * FROM trial_updates WHERE NOT removed AND status <> '')
QUALIFY from_status <> to_status
"""


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions that changed a study's status."""
    return _replay(StatusChanges(spark, scratch_folder(spark, "changes")), data_dir)


STREAM_NON_PHARMA_SPONSORS_SQL = f"""
SELECT sponsor, count(DISTINCT id) AS n FROM trial_updates
WHERE NOT removed AND sponsor IS NOT NULL AND sponsor NOT IN {PARENTS}
GROUP BY sponsor ORDER BY n DESC, sponsor LIMIT 10
"""


def stream_non_pharma_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten non-pharmaceutical sponsors by number of revised studies."""
    pharma = read_table(spark, data_dir, "pharma")
    return _replay(
        NonPharmaSponsors(spark, scratch_folder(spark, "sponsors"), pharma), data_dir
    )


STREAM_WEEKLY_CONDITIONS_SQL = f"""
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, condition)::INTEGER AS place,
       condition, count(*) AS n
FROM (
    SELECT date_trunc('week', revised_at)::DATE AS week_start, {explode_items_sql("conditions")} AS condition
    FROM (SELECT DISTINCT * FROM trial_updates WHERE NOT removed)
)
GROUP BY week_start, condition QUALIFY place <= 5
"""


def stream_weekly_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five conditions by revision count for each week."""
    return _replay(WeeklyConditions(spark, scratch_folder(spark, "weeks")), data_dir)


STREAM_DAILY_ACTIVITY_SQL = """
SELECT revised_at::DATE AS revised_day, count(DISTINCT update_id) AS n_revisions, count(*) - n_revisions AS n_repeats,
       count(DISTINCT update_id) FILTER (removed) AS n_removed,
       count(DISTINCT update_id) FILTER (released_at > revised_at + INTERVAL 168 HOURS) AS n_late,
       count(DISTINCT id) AS n_studies
FROM trial_updates GROUP BY 1
"""


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revisions, duplicate deliveries, deletes and late arrivals per day."""
    return _replay(DailyActivity(spark, scratch_folder(spark, "days")), data_dir)


def _replay(job: StreamJob, data_dir: str) -> DataFrame:
    input_dir = scratch_folder(job.spark, "inbox")
    files_per_batch = restore_feed(
        read_table(job.spark, data_dir, job.source), input_dir, REPLAY_BATCHES
    )
    return job.catch_up(input_dir, files_per_batch)
