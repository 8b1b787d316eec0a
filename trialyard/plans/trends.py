"""Query plans for study outcomes, durations and activity over time."""

from pyspark.sql import DataFrame, SparkSession

from trialyard.analyses import outcomes, timelines
from trialyard.plans.sql_parts import PARENTS, parse_date_sql, explode_items_sql
from trialyard.schema import INITIAL_LOAD_DATE
from trialyard.sources.tables import read_table, read_trials_and_pharma

_TRIALS_WITH_DATES = f"""(
    SELECT * REPLACE ({parse_date_sql("start_date")} AS start_date, {parse_date_sql("completion_date")} AS completion_date)
    FROM trials
)"""

DESIGN_OUTCOMES_SQL = """
WITH choices AS (
    SELECT status, unnest(list_distinct([
        [trim(token[:strpos(token, ':') - 1], ' '), trim(token[strpos(token, ':') + 1:], ' ')]
        FOR token IN string_split(study_design, '|') IF contains(token, ':')
    ])) AS pair
    FROM trials
)
SELECT pair[1] AS attribute, pair[2] AS choice, count(*) AS n, count(*) FILTER (status = 'COMPLETED') AS n_completed,
       count(*) FILTER (status = 'TERMINATED') AS n_terminated,
       n_terminated / nullif(n_completed + n_terminated, 0) AS termination_rate
FROM choices GROUP BY 1, 2
"""


def design_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the termination rate for each study design attribute and value."""
    return outcomes.design_outcomes(read_table(spark, data_dir, "trials"))


REGISTRY_CUBE_SQL = """
SELECT grouping(status, study_type, funder_type)::INTEGER AS rolled_up, status, study_type, funder_type,
       count(*) AS n_rows, count(DISTINCT id) AS n_studies, count(DISTINCT sponsor) AS n_sponsors
FROM trials GROUP BY CUBE (status, study_type, funder_type) HAVING n_rows > 0
"""


def registry_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of counts by status, study type and funder type, including all subtotals."""
    return outcomes.registry_cube(read_table(spark, data_dir, "trials"))


DURATION_STATS_SQL = f"""
SELECT study_type, is_pharma, count(*) AS n, avg(days) AS mean_days,
       list(days ORDER BY days)[(n + 1) // 2] AS median_days, list(days ORDER BY days)[(9 * n + 9) // 10] AS p90_days
FROM (
    SELECT study_type, coalesce(sponsor IN {PARENTS}, false) AS is_pharma,
           (completion_date - start_date)::INTEGER AS days
    FROM {_TRIALS_WITH_DATES} WHERE status = 'COMPLETED' AND completion_date >= start_date
)
GROUP BY study_type, is_pharma
"""


def duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration statistics for completed studies by study type and pharmaceutical sponsorship."""
    return outcomes.duration_stats(*read_trials_and_pharma(spark, data_dir))


CLOSURE_CURVES_SQL = f"""
WITH followed AS (
    SELECT study_type, status, datediff('month', start_date, last_seen)::INTEGER AS months
    FROM (
        SELECT *, completion_date AS last_seen FROM {_TRIALS_WITH_DATES} WHERE status IN ('COMPLETED', 'TERMINATED')
        UNION ALL
        SELECT *, DATE '2023-10-31' FROM {_TRIALS_WITH_DATES}
        WHERE status IN ('RECRUITING', 'NOT_YET_RECRUITING', 'ACTIVE_NOT_RECRUITING')
    )
    WHERE study_type IS NOT NULL AND start_date <= last_seen AND last_seen <= DATE '2023-10-31'
), exits AS (
    SELECT study_type, months,
           (SELECT count(*) FROM followed b WHERE b.study_type = a.study_type AND b.months >= a.months) AS n_at_risk,
           count(*) FILTER (status = 'COMPLETED') AS n_completed,
           count(*) FILTER (status = 'TERMINATED') AS n_terminated
    FROM followed a GROUP BY study_type, months
), curves AS (
    SELECT *, product(1 - (n_completed + n_terminated) / n_at_risk) OVER (PARTITION BY study_type ORDER BY months)
              AS running_share
    FROM exits
)
SELECT * EXCLUDE (weight), sum(weight * n_completed) OVER so_far AS completed_share,
       sum(weight * n_terminated) OVER so_far AS terminated_share
FROM (SELECT *, lag(running_share, 1, 1) OVER (PARTITION BY study_type ORDER BY months) / n_at_risk AS weight
      FROM curves)
WINDOW so_far AS (PARTITION BY study_type ORDER BY months)
"""


def closure_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a study is running, completed or terminated, by type and months since start."""
    return outcomes.closure_curves(
        read_table(spark, data_dir, "trials"), INITIAL_LOAD_DATE
    )


STATUS_CALENDAR_SQL = f"""
WITH t AS MATERIALIZED (
    SELECT status, year(completion_date)::INTEGER AS year, month(completion_date) AS month
    FROM {_TRIALS_WITH_DATES} WHERE status IS NOT NULL AND completion_date IS NOT NULL
)
SELECT *,
       (SELECT count(*) FROM t WHERE t.status = c.status AND t.year = c.year AND t.month = c.month) AS n,
       (SELECT count(*) FROM t WHERE t.status = c.status AND t.year = c.year AND t.month <= c.month) AS n_to_date,
       (SELECT count(*) FROM t WHERE t.status = c.status AND t.year = c.year - 1 AND t.month = c.month) AS n_year_before
FROM (SELECT DISTINCT status, year, unnest(range(1, 13))::INTEGER AS month FROM t) c
"""


def status_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts for each status and completion year."""
    return timelines.status_calendar(read_table(spark, data_dir, "trials"))


RUNNING_STUDIES_BY_MONTH_SQL = f"""
SELECT study_type, (date_trunc('month', start_date) + to_months(later::INTEGER))::DATE AS month_start,
       count(*) AS n_running, count(*) FILTER (later = 0) AS n_started, count(*) FILTER (later = span) AS n_ended
FROM (
    SELECT study_type, start_date, datediff('month', start_date, completion_date) AS span,
           unnest(range(span + 1)) AS later
    FROM {_TRIALS_WITH_DATES} WHERE study_type IS NOT NULL
)
GROUP BY 1, 2
"""


def running_studies_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count running, started and ended studies by study type and month."""
    return timelines.running_studies_by_month(read_table(spark, data_dir, "trials"))


COMPETING_STUDIES_SQL = f"""
WITH entries AS MATERIALIZED (
    SELECT DISTINCT id, sponsor, {explode_items_sql("conditions")} AS condition, start_date, completion_date
    FROM {_TRIALS_WITH_DATES} WHERE id <> '' AND sponsor <> '' AND start_date <= completion_date
)
SELECT a.*, count(b.id) AS n_competing
FROM entries a LEFT JOIN entries b
    ON a.condition = b.condition AND a.sponsor <> b.sponsor AND a.start_date BETWEEN b.start_date AND b.completion_date
GROUP BY ALL
"""


def competing_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each study and condition, count other sponsors' studies of that condition running on its start date."""
    return timelines.competing_studies(read_table(spark, data_dir, "trials"))
