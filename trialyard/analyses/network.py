"""Collaboration graph analyses. Two organisations share an edge if one collaborated on a study the other sponsored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialyard.functions.text import distinct_items
from trialyard.operators.graph import (
    connected_components,
    nearest_sources,
    page_rank,
    to_undirected,
)
from trialyard.operators.joins import semi_join
from trialyard.operators.skew import skew_join
from trialyard.storage.scratch import materialize


def organisations(trials: DataFrame) -> DataFrame:
    """Return the distinct sponsor and collaborator names as ``vertex``."""
    collaborator_col = F.explode(distinct_items("collaborators"))
    collaborators = trials.filter("collaborators != ''").select(collaborator_col)
    return (
        trials.filter("sponsor != ''")
        .selectExpr("sponsor AS vertex")
        .union(collaborators)
        .distinct()
    )


def collaboration_edges(trials: DataFrame) -> DataFrame:
    """Build the undirected sponsor-collaborator edges, materialized for reuse by iterative algorithms."""
    collaborations = trials.filter("sponsor != '' AND collaborators != ''")
    edges = collaborations.select(
        "sponsor", F.explode(distinct_items("collaborators"))
    ).toDF("src", "dst")
    return materialize(to_undirected(edges), "edges")


def collaboration_components(trials: DataFrame) -> DataFrame:
    """Return each organisation's connected component, named after the member that sorts first."""
    labelled = organisations(trials).join(
        connected_components(collaboration_edges(trials)), "vertex", "left"
    )
    members = materialize(
        labelled.selectExpr("vertex", "coalesce(component, vertex) AS component"),
        "members",
    )
    components = members.groupBy("component").agg(
        F.expr("min(vertex) AS group_name"), F.expr("count(*) AS group_size")
    )
    return skew_join(members, components, "component").selectExpr(
        "vertex AS organisation", "group_name", "group_size"
    )


def collaboration_pagerank(trials: DataFrame, iterations: int = 20) -> DataFrame:
    """Return the degree and PageRank of each organisation with at least one edge."""
    return page_rank(collaboration_edges(trials), iterations).toDF(
        "organisation", "n_links", "score"
    )


def distance_to_pharma(trials: DataFrame, pharma: DataFrame) -> DataFrame:
    """Return each organisation's nearest parent company and shortest-path distance, or nulls if none is reachable."""
    vertices = materialize(organisations(trials), "organisations")
    parents = semi_join(vertices, pharma, "vertex", "parent_company", hot=())
    distances = nearest_sources(collaboration_edges(trials), parents)
    return vertices.join(distances, "vertex", "left").toDF(
        "organisation", "hops", "nearest_pharma"
    )
