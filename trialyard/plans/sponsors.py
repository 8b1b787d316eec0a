"""Query plans for sponsors, collaborators and company ownership."""

from pyspark.sql import DataFrame, SparkSession

from trialyard.analyses import companies, sponsors
from trialyard.plans.sql_parts import (
    PARENTS,
    parse_date_sql,
    explode_items_sql,
    parse_int_sql,
)
from trialyard.schema import INITIAL_LOAD_DATE
from trialyard.sources.tables import read_table, read_trials_and_pharma

SPONSOR_RANKING_SQL = f"""
SELECT sponsor, n, row_number() OVER ranking AS place, sum(n) OVER ranking / sum(n) OVER () AS cumulative_share,
       sponsor IN {PARENTS} AS is_pharma
FROM (SELECT sponsor, count(*) AS n FROM trials WHERE sponsor IS NOT NULL GROUP BY 1)
WINDOW ranking AS (ORDER BY n DESC, sponsor)
"""


def sponsor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sponsors by study count, with their cumulative share of the registry."""
    return sponsors.sponsor_ranking(*read_trials_and_pharma(spark, data_dir))


SPONSOR_SCORECARD_SQL = f"""
WITH variety AS (
    SELECT sponsor, count(DISTINCT condition) AS n
    FROM (SELECT sponsor, {explode_items_sql("conditions")} AS condition FROM trials)
    GROUP BY 1
)
SELECT sponsor, count(*) AS n_rows, count(DISTINCT id) AS n_studies, coalesce(max(variety.n), 0) AS n_conditions,
       count(*) FILTER (status = 'COMPLETED') AS n_completed, count(*) FILTER (status = 'TERMINATED') AS n_terminated,
       n_terminated / nullif(n_completed + n_terminated, 0) AS termination_rate,
       sum({parse_int_sql("enrollment")})::BIGINT AS total_enrollment,
       min({parse_date_sql("start_date")}) AS first_start, max({parse_date_sql("start_date")}) AS last_start
FROM trials LEFT JOIN variety USING (sponsor) WHERE sponsor <> '' GROUP BY sponsor
"""


def sponsor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate portfolio metrics for each sponsor."""
    return sponsors.sponsor_scorecard(read_table(spark, data_dir, "trials"))


OVERDUE_BY_SPONSOR_SQL = f"""
SELECT sponsor, count(*) AS n_open, count(*) FILTER (due < DATE '2023-10-01') AS n_overdue,
       datediff('month', min(due), DATE '2023-10-01')::INTEGER AS max_months
FROM (SELECT *, {parse_date_sql("completion_date")} AS due FROM trials)
WHERE status IN ('RECRUITING', 'NOT_YET_RECRUITING', 'ACTIVE_NOT_RECRUITING')
GROUP BY sponsor HAVING n_overdue > 0
"""


def overdue_by_sponsor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sponsors with open studies that were due to complete before October 2023."""
    return sponsors.overdue_by_sponsor(
        read_table(spark, data_dir, "trials"), INITIAL_LOAD_DATE
    )


PHARMA_BACKED_SPONSORS_SQL = f"""
WITH t AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM trials WHERE sponsor <> '' AND sponsor NOT IN {PARENTS}
), backing AS (
    SELECT *, count(*) OVER (PARTITION BY sponsor, backer) AS n
    FROM (SELECT sponsor, row_no, {explode_items_sql("collaborators")} AS backer FROM t) WHERE backer IN {PARENTS}
)
SELECT sponsor, n_rows, count(DISTINCT row_no) AS n_backed, count(DISTINCT backer) AS n_backers,
       first(backer ORDER BY n DESC, backer) AS main_backer
FROM backing JOIN (SELECT sponsor, count(*) AS n_rows FROM t GROUP BY 1) USING (sponsor)
GROUP BY sponsor, n_rows
"""


def pharma_backed_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-pharmaceutical sponsors that have pharmaceutical collaborators."""
    return sponsors.pharma_backed_sponsors(*read_trials_and_pharma(spark, data_dir))


COLLABORATION_PAIRS_SQL = f"""
WITH pairs AS (
    SELECT sponsor, collaborator, count(DISTINCT id) AS n_studies
    FROM (SELECT id, sponsor, {explode_items_sql("collaborators")} AS collaborator FROM trials WHERE sponsor <> '')
    WHERE collaborator <> sponsor GROUP BY ALL
)
SELECT a.*, coalesce(b.n_studies, 0) AS n_reverse
FROM pairs a LEFT JOIN pairs b ON a.sponsor = b.collaborator AND a.collaborator = b.sponsor
"""


def collaboration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct studies for each sponsor-collaborator pair and for the reversed pair."""
    return sponsors.collaboration_pairs(read_table(spark, data_dir, "trials"))


PHARMA_SHARE_BY_YEAR_SQL = f"""
SELECT start_year, count(*) AS n, count(*) FILTER (is_parent) AS n_parent,
       count(*) FILTER (NOT is_parent AND is_company) AS n_company,
       count(*) FILTER (NOT is_parent AND NOT is_company) AS n_other, n_parent / n AS parent_share
FROM (
    SELECT year({parse_date_sql("start_date")})::INTEGER AS start_year, sponsor IN {PARENTS} AS is_parent,
           sponsor IN (SELECT company FROM pharma WHERE company IS NOT NULL) AS is_company
    FROM trials WHERE sponsor IS NOT NULL
)
GROUP BY start_year
"""


def pharma_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of studies sponsored by pharmaceutical companies for each start year."""
    return companies.pharma_share_by_year(*read_trials_and_pharma(spark, data_dir))


PARENT_PORTFOLIOS_SQL = """
WITH members AS (
    SELECT parent_company, company AS member FROM pharma UNION SELECT parent_company, parent_company FROM pharma
)
SELECT parent_company, count(DISTINCT member) - 1 AS n_units, count(id) FILTER (member = parent_company) AS own_rows,
       count(id) FILTER (member <> parent_company) AS unit_rows, count(DISTINCT id) AS n_studies
FROM members LEFT JOIN trials ON sponsor = member
WHERE parent_company IS NOT NULL GROUP BY parent_company
"""


def parent_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the studies sponsored by each parent company and by its direct subsidiaries."""
    return companies.parent_portfolios(*read_trials_and_pharma(spark, data_dir))


ULTIMATE_PARENTS_SQL = """
WITH RECURSIVE names AS (
    SELECT DISTINCT company FROM (SELECT unnest([company, parent_company]) AS company FROM pharma)
    WHERE company IS NOT NULL
), owners AS (
    SELECT company, first(parent_company ORDER BY listed_year DESC NULLS LAST, parent_company) AS owner
    FROM pharma WHERE parent_company <> company GROUP BY company
), descent AS (
    SELECT company, company AS ultimate_parent, 0 AS depth FROM names ANTI JOIN owners USING (company)
    UNION ALL
    SELECT owners.company, ultimate_parent, depth + 1 FROM descent JOIN owners ON owner = descent.company
)
SELECT company, ultimate_parent, depth, (SELECT count(*) FROM trials WHERE sponsor = company) AS n_trials
FROM names LEFT JOIN descent USING (company)
"""


def ultimate_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each company to the root of its ownership hierarchy."""
    return companies.ultimate_parents(*read_trials_and_pharma(spark, data_dir))


ULTIMATE_PARENT_TOTALS_SQL = f"""
SELECT ultimate_parent, count(*) - 1 AS n_units, max(depth) AS max_depth, arg_min(n_trials, depth) AS own_rows,
       sum(n_trials)::BIGINT - own_rows AS unit_rows
FROM ({ULTIMATE_PARENTS_SQL}) WHERE depth IS NOT NULL GROUP BY ultimate_parent
"""


def ultimate_parent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up study counts to the ultimate parent of each corporate group."""
    return companies.ultimate_parent_totals(*read_trials_and_pharma(spark, data_dir))


OWNER_AT_START_SQL = f"""
WITH studies AS (SELECT id, sponsor, year({parse_date_sql("start_date")})::INTEGER AS start_year FROM trials),
owners AS (
    SELECT sponsor, start_year AS year,
           first(parent_company ORDER BY listed_year DESC, parent_company) FILTER (listed_year <= start_year)
               AS owner_then,
           first(parent_company ORDER BY listed_year DESC NULLS LAST, parent_company) AS owner_now
    FROM (SELECT DISTINCT sponsor, start_year FROM studies) JOIN pharma ON company = sponsor
    WHERE parent_company <> company GROUP BY sponsor, start_year
)
SELECT studies.*, owner_then, owner_now, owner_then <> owner_now AS changed_hands
FROM studies LEFT JOIN owners ON studies.sponsor = owners.sponsor AND start_year IS NOT DISTINCT FROM year
"""


def owner_at_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the sponsor's owner as of each study's start year and flag whether the current owner differs."""
    return companies.owner_at_start(*read_trials_and_pharma(spark, data_dir))
