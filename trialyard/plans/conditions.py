"""Plans for analysing conditions and their associated interventions and sponsors."""

from pyspark.sql import DataFrame, SparkSession

from trialyard.analyses import conditions
from trialyard.plans.sql_parts import PARENTS, parse_date_sql, explode_items_sql
from trialyard.sources.tables import read_table, read_trials_and_pharma

STUDY_LIST_ITEMS_SQL = """
SELECT id, list_name, unnest(range(len(tokens)))::INTEGER AS pos, unnest(tokens) AS item
FROM (
    SELECT id, list_name, string_split(cell, '|') AS tokens
    FROM (UNPIVOT trials ON conditions, interventions, collaborators INTO NAME list_name VALUE cell) WHERE cell <> ''
)
"""


def study_list_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each study's conditions, interventions and collaborators into one row per item."""
    return conditions.explode_list_columns(read_table(spark, data_dir, "trials"))


LEADING_SPONSORS_BY_CONDITION_SQL = f"""
SELECT condition, row_number() OVER (PARTITION BY condition ORDER BY count(*) DESC, sponsor)::INTEGER AS place,
       sponsor, count(*) AS n
FROM (SELECT sponsor, {explode_items_sql("conditions")} AS condition FROM trials)
WHERE sponsor <> '' AND sponsor NOT IN {PARENTS}
GROUP BY condition, sponsor QUALIFY place <= 3
"""


def leading_sponsors_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent non-pharmaceutical sponsors per condition."""
    return conditions.top_sponsors_by_condition(
        *read_trials_and_pharma(spark, data_dir)
    )


TOP_CONDITIONS_BY_YEAR_SQL = f"""
WITH counts AS (
    SELECT *, count(*) AS n
    FROM (
        SELECT year({parse_date_sql("start_date")})::INTEGER AS start_year, {explode_items_sql("conditions")} AS condition FROM trials
    )
    WHERE start_year IS NOT NULL GROUP BY ALL
)
SELECT a.start_year, row_number() OVER (PARTITION BY a.start_year ORDER BY a.n DESC, a.condition)::INTEGER AS place,
       a.condition, a.n, coalesce(b.n, 0) AS n_year_before
FROM counts a LEFT JOIN counts b ON b.condition = a.condition AND b.start_year = a.start_year - 1
QUALIFY place <= 5
"""


def top_conditions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent conditions per start year."""
    return conditions.top_conditions_by_year(read_table(spark, data_dir, "trials"))


CONDITION_INTERVENTIONS_SQL = f"""
WITH uses AS (
    SELECT DISTINCT id, condition, {explode_items_sql("interventions")} AS intervention
    FROM (SELECT *, {explode_items_sql("conditions")} AS condition FROM trials)
)
SELECT condition, CASE WHEN contains(intervention, ': ') THEN split_part(intervention, ': ', 1) END AS kind,
       count(DISTINCT id) AS n_studies, count(DISTINCT intervention) AS n_interventions,
       first(intervention ORDER BY n DESC, intervention) AS top_intervention
FROM (SELECT *, count(*) OVER (PARTITION BY condition, intervention) AS n FROM uses)
GROUP BY ALL
"""


def condition_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the intervention types studied for each condition."""
    return conditions.condition_interventions(read_table(spark, data_dir, "trials"))


_STUDY_CONDITIONS = f"""
items AS MATERIALIZED (SELECT DISTINCT id, {explode_items_sql("conditions")} AS condition FROM trials WHERE id <> ''),
studies AS MATERIALIZED (SELECT count(DISTINCT id) AS total FROM items)"""

CONDITION_PAIRS_SQL = f"""
WITH {_STUDY_CONDITIONS}, counted AS (SELECT *, count(*) OVER (PARTITION BY condition) AS alone FROM items)
SELECT a.condition AS condition_a, b.condition AS condition_b, count(*) AS n,
       count(*) * (SELECT total FROM studies) / (a.alone * b.alone) AS lift
FROM counted a JOIN counted b ON a.id = b.id AND a.condition < b.condition
GROUP BY a.condition, b.condition, a.alone, b.alone
"""


def condition_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of conditions."""
    return conditions.condition_pairs(read_table(spark, data_dir, "trials"))


FREQUENT_CONDITION_SETS_SQL = f"""
WITH RECURSIVE {_STUDY_CONDITIONS}, held AS (
    SELECT id, condition AS condition_set, condition AS last_member, 1 AS set_size FROM items
    UNION ALL
    SELECT id, condition_set || '|' || condition, condition, set_size + 1
    FROM held JOIN items USING (id) WHERE condition > last_member AND set_size < 4
    QUALIFY count(*) OVER (PARTITION BY condition_set, condition) >= greatest(5, (SELECT total / 2000 FROM studies))
)
SELECT condition_set, set_size, count(*) AS n, count(*) / (SELECT total FROM studies) AS support
FROM held WHERE set_size > 1 GROUP BY condition_set, set_size
"""


def frequent_condition_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four conditions."""
    return conditions.frequent_condition_sets(read_table(spark, data_dir, "trials"))
