"""Query plans for the overview reports and the underlying joins between sponsors and parent companies."""

from pyspark.sql import DataFrame, SparkSession

from trialyard.analyses import overview, sponsors
from trialyard.functions.dates import month_full_name
from trialyard.operators import counts, joins, rows
from trialyard.plans.sql_parts import MONTHS, PARENTS, parse_date_sql, is_missing_sql
from trialyard.schema import TRIAL_COLUMNS
from trialyard.sources.tables import read_table, read_trials_and_pharma

MISSING_VALUE_PROFILE_SQL = f"""
SELECT {", ".join(f"count(*) FILTER ({is_missing_sql(name)}) AS {name}" for name in TRIAL_COLUMNS)} FROM trials
"""


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null or NaN values in each study column."""
    return counts.missing_value_profile(read_table(spark, data_dir, "trials"))


STUDY_COUNT_SQL = "SELECT count(DISTINCT id) AS n FROM trials"


def study_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct studies."""
    return overview.study_count(read_table(spark, data_dir, "trials"))


STUDY_TYPE_COUNTS_SQL = """
SELECT study_type, count(*) AS n FROM trials WHERE study_type IS NOT NULL GROUP BY 1 ORDER BY n DESC, study_type
"""


def study_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count studies by type, most frequent first."""
    return overview.study_type_counts(read_table(spark, data_dir, "trials"))


TOP_CONDITIONS_SQL = """
SELECT condition, count(*) AS n
FROM (SELECT unnest(string_split(conditions, '|')) AS condition FROM trials WHERE conditions <> '')
GROUP BY 1 ORDER BY n DESC, condition LIMIT 5
"""


def top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent conditions."""
    return overview.top_conditions(read_table(spark, data_dir, "trials"))


TOP_NON_PHARMA_SPONSORS_SQL = f"""
SELECT sponsor, count(*) AS n FROM trials WHERE sponsor IS NOT NULL AND sponsor NOT IN {PARENTS}
GROUP BY 1 ORDER BY n DESC, sponsor LIMIT 10
"""


def top_non_pharma_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sponsors by study count, excluding pharmaceutical parent companies."""
    return overview.top_non_pharma_sponsors(*read_trials_and_pharma(spark, data_dir))


TOP_SPONSORS_SQL = "SELECT sponsor, count(*) AS n FROM trials GROUP BY 1 ORDER BY n DESC, sponsor NULLS LAST LIMIT 5"


def top_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest sponsors."""
    return overview.top_sponsors(read_table(spark, data_dir, "trials"))


def _by_month_sql(status: str) -> str:
    return f"""
    SELECT month, month_name, month_name[:3] AS month_abbr, count(day) AS n
    FROM {MONTHS}
    LEFT JOIN (SELECT {parse_date_sql("completion_date")} AS day FROM trials WHERE status = '{status}')
        ON year(day) = 2023 AND month(day) = month
    GROUP BY ALL ORDER BY month
    """


COMPLETED_BY_MONTH_SQL = _by_month_sql("COMPLETED")


def completed_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed studies for each month of 2023."""
    return overview.completed_by_month(read_table(spark, data_dir, "trials"))


TERMINATED_BY_MONTH_SQL = _by_month_sql("TERMINATED")


def terminated_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count terminated studies for each month of 2023."""
    return overview.terminated_by_month(read_table(spark, data_dir, "trials"))


MONTH_LABEL_COUNTS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY status ORDER BY month_abbr)::INTEGER AS place
FROM (
    SELECT status, month_name[:3] AS month_abbr, count(*) AS n
    FROM trials JOIN {MONTHS} ON split_part(completion_date, '-', 2) = printf('%02d', month)
    WHERE status IN ('COMPLETED', 'TERMINATED') AND split_part(completion_date, '-', 1) = '2023'
    GROUP BY ALL
)
"""


def month_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count studies closed in 2023 by the month in the raw completion date, ranking month labels alphabetically."""
    return overview.month_label_counts(read_table(spark, data_dir, "trials"))


COMPLETION_DATE_PARTS_SQL = f"""
SELECT id, completion_date, year(day)::INTEGER AS year, month(day)::INTEGER AS month,
       coalesce(monthname(day), 'Unknown') AS month_name
FROM (SELECT *, {parse_date_sql("completion_date")} AS day FROM trials)
"""


def completion_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month and month name from each row's completion date."""
    parts_df = rows.date_parts(
        read_table(spark, data_dir, "trials").select("id", "completion_date"),
        "completion_date",
    )
    return parts_df.withColumn("month_name", month_full_name("month"))


STUDIES_WITH_COMPANIES_SQL = """
SELECT id, sponsor, company, parent_company, listed_year FROM trials LEFT JOIN pharma ON sponsor = parent_company
"""


def studies_with_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join studies to the company table, matching sponsor to parent company."""
    trials, pharma = read_trials_and_pharma(spark, data_dir)
    return joins.left_outer_join(
        trials.select("id", "sponsor"),
        pharma.drop("stake"),
        "sponsor",
        "parent_company",
    )


NON_PHARMA_STUDIES_SQL = """
SELECT id, study_title, status, sponsor FROM trials ANTI JOIN pharma ON sponsor = parent_company
"""


def non_pharma_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return studies whose sponsor is not a pharmaceutical parent company."""
    trials, pharma = read_trials_and_pharma(spark, data_dir)
    return joins.anti_join(
        trials.select("id", "study_title", "status", "sponsor"),
        pharma,
        "sponsor",
        "parent_company",
    )


STRICT_EXCLUSIONS_SQL = f"""
SELECT 'as_is' AS parent_list, sponsor, count(*) AS n
FROM trials WHERE sponsor NOT IN (SELECT parent_company FROM pharma) GROUP BY sponsor
UNION ALL
SELECT 'non_null', sponsor, count(*) FROM trials WHERE sponsor NOT IN {PARENTS} GROUP BY sponsor
"""


def strict_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sponsors returned by SQL NOT IN with and without nulls in the parent company list."""
    return sponsors.compare_not_in_exclusions(*read_trials_and_pharma(spark, data_dir))
