"""Plans for graph analysis of the sponsor and collaborator network."""

from pyspark.sql import DataFrame, SparkSession

from trialyard.analyses import network
from trialyard.plans.sql_parts import PARENTS, explode_items_sql
from trialyard.sources.tables import read_table, read_trials_and_pharma

_NETWORK = f"""
teams AS (SELECT sponsor, {explode_items_sql("collaborators")} AS collaborator FROM trials),
organisations AS (SELECT sponsor AS organisation FROM trials WHERE sponsor <> '' UNION SELECT collaborator FROM teams),
links AS MATERIALIZED (
    SELECT DISTINCT unnest([sponsor, collaborator]) AS organisation, unnest([collaborator, sponsor]) AS partner
    FROM teams WHERE sponsor NOT IN ('', collaborator)
)"""

COLLABORATION_GROUPS_SQL = f"""
WITH RECURSIVE {_NETWORK}, reach AS (
    SELECT organisation, organisation AS origin FROM organisations
    UNION
    SELECT partner, origin FROM reach JOIN links USING (organisation) WHERE origin < partner
)
SELECT *, count(*) OVER (PARTITION BY group_name) AS group_size
FROM (SELECT organisation, min(origin) AS group_name FROM reach GROUP BY 1)
"""


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the collaboration graph."""
    return network.collaboration_components(read_table(spark, data_dir, "trials"))


COLLABORATION_INFLUENCE_SQL = f"""
WITH RECURSIVE {_NETWORK}, degrees AS MATERIALIZED (
    SELECT organisation, count(*) AS n_links, count(*) OVER () AS total FROM links GROUP BY 1
), scores AS (
    SELECT organisation, 1 / total AS score, 0 AS iteration FROM degrees
    UNION ALL
    SELECT partner, 0.15 / total + 0.85 * sum(score / n_links), iteration + 1
    FROM scores JOIN degrees USING (organisation) JOIN links USING (organisation)
    WHERE iteration < 20 GROUP BY partner, total, iteration
)
SELECT organisation, n_links, score FROM scores JOIN degrees USING (organisation) WHERE iteration = 20
"""


def collaboration_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for each organisation with at least one edge."""
    return network.collaboration_pagerank(read_table(spark, data_dir, "trials"))


DISTANCE_TO_PHARMA_SQL = f"""
WITH RECURSIVE {_NETWORK}, reached(organisation, hops, nearest_pharma) USING KEY (organisation) AS (
    SELECT organisation, 0, organisation FROM organisations WHERE organisation IN {PARENTS}
    UNION ALL
    SELECT partner, min(hops) + 1, min(nearest_pharma) FROM reached JOIN links USING (organisation)
    WHERE partner NOT IN (SELECT organisation FROM recurring.reached) GROUP BY partner
)
SELECT * FROM organisations LEFT JOIN reached USING (organisation)
"""


def distance_to_pharma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance in hops from each organisation to the nearest parent company."""
    return network.distance_to_pharma(*read_trials_and_pharma(spark, data_dir))
