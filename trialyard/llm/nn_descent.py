"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li, 2011).

Identical vectors are deduplicated into one point. Each point keeps a short list of its nearest known neighbours,
seeded from the leaves of random projection trees. Each iteration then compares a point's neighbours and reverse
neighbours pairwise. A link is a pair whose cosine similarity is at or above the threshold. A neighbour list that
contains only links doubles in capacity.

Once the iterations converge, recall is estimated by comparing a sample of points with all others by brute force. If
it is too low, either inside or outside dense components, more trees are built and the descent continues.

Neighbour lists are capped because a large cluster of near duplicates has too many pairs to enumerate. A component in
which a point's link count reaches the cap is considered dense and is resolved exactly instead. It is compared with
every external point that is close enough to link, and merged with the components it links to. Its links are then
counted using the triangle inequality for points near its centre, and tiled comparisons for the rest.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from trialyard.llm import vector_blocks
from trialyard.llm.tasks import map_batches
from trialyard.operators.graph import connected_components, to_undirected
from trialyard.operators.skew import (
    num_salt_buckets,
    find_hot_keys_if_large,
    is_hot,
    skew_join,
)
from trialyard.storage.scratch import IterationCheckpointer, materialize
from trialyard.storage.table import create_empty_df

_log = logging.getLogger(__name__)

_CANDIDATE_EDGE_SCHEMA = "src long, dst long, cosine double, spanning boolean"
_IS_VALID_VECTOR = """coalesce(
    label IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0), false
)"""


@dataclass(frozen=True)
class NNDescentConfig:
    """Search parameters that trade compute cost against recall."""

    # Initial and maximum capacity of a neighbour list.
    neighbours: int = 6
    max_neighbours: int = 48
    # Number of trees per seeding round, and the maximum number of points compared pairwise in one block.
    trees: int = 8
    block_size: int = 512
    # The descent has converged when at most this fraction of the links is new after an iteration.
    settled_share: float = 0.001
    # Recall is estimated on about audit_points points in dense components and as many outside them. Seeding repeats
    # until both samples reach target_recall, for at most max_plantings rounds.
    audit_points: int = 2000
    target_recall: float = 0.98
    max_plantings: int = 6
    # Side length of a comparison tile in a dense component.
    tile_size: int = 2048


class NearDuplicates(NamedTuple):
    """Per-row results and the estimated recall, i.e. the mean fraction of a point's links that were found.

    Points inside and outside dense components are sampled separately, and ``recall`` is the lower of the two means.
    """

    rows: DataFrame
    recall: float


def embedding_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    search: NNDescentConfig = NNDescentConfig(),
) -> NearDuplicates:
    """Link rows (``vec_id``, ``embedding``, ``label``) with the same label and cosine similarity >= ``threshold``.

    Each row gets ``n_links``, the number of other rows it links to, and ``component_id``, the smallest id in its
    connected component. There are no false positives. A row has no links if its label is null or its vector is null,
    empty, zero, or contains a null or non-finite element. Vectors of different lengths never link. Duplicate rows
    link to each other. Rows with a null id link normally but are ignored when choosing the component id. Other
    columns are ignored, and empty input returns no rows.
    """
    space_expr = "concat(size(embedding), ':', string(label)) AS space"
    valid_rows = vectors.filter(_IS_VALID_VECTOR).selectExpr(
        "vec_id", space_expr, "embedding AS vector"
    )
    distinct = valid_rows.groupBy("space", "vector").agg(
        F.expr("count(*) AS copies"), F.expr("min(vec_id) AS first_id")
    )
    points = materialize(
        distinct.withColumn("point", F.monotonically_increasing_id()), "points"
    )

    graph = _NeighbourGraph(
        points.select("point", "space", "vector"), threshold, search
    )
    for attempt in range(search.max_plantings):
        graph.plant(range(attempt * search.trees, (attempt + 1) * search.trees))
        while graph.descend() > search.settled_share:
            pass
        clusters = _classes(points, graph)
        if (
            recall := _estimate_recall(
                clusters, threshold, search.audit_points, attempt
            )
        ) >= search.target_recall:
            break
    else:
        _log.warning(
            "The audited recall is %.3f, short of %.3f", recall, search.target_recall
        )

    results = clusters.selectExpr(
        "space", "vector", "copies - 1 + partners AS n_links", "component_id"
    )
    valid_results = skew_join(valid_rows, results, ["space", "vector"]).select(
        "vec_id", "n_links", "component_id"
    )
    invalid_results = vectors.filter(f"NOT {_IS_VALID_VECTOR}").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return NearDuplicates(valid_results.union(invalid_results), recall)


class _NeighbourGraph:
    """Nearest-neighbour graph whose checkpointed ``edges`` hold each ``src``'s neighbours plus the ``spanning`` edges.

    An edge is ``fresh`` in the iteration that found it. Each edge also carries its source point's link count
    (``links``) and the cosine similarity that a candidate must exceed to enter that point's neighbour list (``bar``).
    """

    def __init__(self, points: DataFrame, threshold: float, search: NNDescentConfig):
        self.points = points
        self.threshold = threshold
        self.search = search
        self.edges = create_empty_df(points.sparkSession, _CANDIDATE_EDGE_SCHEMA)
        self._graphs = IterationCheckpointer(points.sparkSession, "neighbours")
        self.is_link = F.col("cosine") >= threshold
        self.is_crowded = F.col("links") >= search.max_neighbours

    def plant(self, trees: range) -> None:
        """Seed the graph by comparing points that are close in each random projection tree's leaf order."""
        schema = f"{self.points.schema.toNullable().toDDL()}, codes array<long>"
        with_codes = map_batches(
            self.points, partial(vector_blocks.add_codes, trees=trees), schema
        )
        leaves = with_codes.selectExpr(
            *self.points.columns,
            "posexplode(codes) AS (group, code)",
            "true AS fresh",
            "double('-inf') AS bar",
        )
        sort_keys = ["space", "group", "code", F.xxhash64("point", "group")]
        self._merge(
            leaves.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        )

    def descend(self) -> float:
        """Run one NN-descent iteration and return the fraction of links that are new, ignoring points at the cap."""
        knn_edges = self.edges.filter("listed")
        hot_keys = find_hot_keys_if_large(knn_edges, ["dst"])
        # Salt hot keys to split their many reverse neighbours into smaller groups.
        salt = F.when(
            is_hot(["dst"], hot_keys),
            F.pmod(F.xxhash64("src"), F.lit(num_salt_buckets(knn_edges.sparkSession))),
        )
        neighbours = knn_edges.selectExpr(
            "xxhash64(src) AS group", "explode(array(src, dst)) AS point", "fresh"
        )
        reverse_neighbours = knn_edges.select(F.xxhash64("dst", salt), "src", "fresh")
        members = (
            neighbours.union(reverse_neighbours)
            .groupBy("group", "point")
            .agg(F.expr("max(fresh) AS fresh"))
        )
        cutoffs = knn_edges.filter("place = 1").selectExpr("src AS point", "bar")
        with_cutoffs = self.points.join(cutoffs, "point", "left").fillna(
            float("-inf"), "bar"
        )
        groups = skew_join(members, with_cutoffs, "point", hot=hot_keys)
        self._merge(groups.repartition("group").sortWithinPartitions("space", "group"))
        links = self.edges.filter(self.is_link & ~self.is_crowded)
        return links.agg(F.expr("coalesce(avg(int(fresh)), 0)")).first()[0]

    def _merge(self, groups: DataFrame) -> None:
        """Compare points within each group and keep each point's best edges among the existing and candidate ones."""
        min_k = self.search.neighbours
        max_k = self.search.max_neighbours
        compare = partial(
            vector_blocks.compare_within_groups,
            threshold=self.threshold,
            fewest=min_k,
            most=max_k,
            block_size=self.search.block_size,
        )
        candidates = map_batches(groups, compare, _CANDIDATE_EDGE_SCHEMA)
        all_edges = candidates.withColumn("fresh", F.lit(True)).union(
            self.edges.select(*candidates.columns, F.lit(False))
        )
        unique_edges = all_edges.groupBy("src", "dst").agg(
            F.expr("max(cosine) AS cosine"),
            F.expr("max(spanning) AS spanning"),
            F.expr("min(fresh) AS fresh"),
        )
        rank_window = Window.partitionBy("src").orderBy(F.desc("cosine"), "dst")
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = unique_edges.withColumns(
            {
                "place": F.row_number().over(rank_window),
                "links": F.count_if(self.is_link).over(full_window),
            }
        )
        # Double the list capacity, up to the cap, until it has room for at least one non-link.
        capacity = F.expr(
            f"least({min_k} * pow(2, greatest(ceil(log2((links + 1) / {min_k})), 0)), {max_k})"
        )
        cutoff = F.max(F.when(F.col("place") == capacity, F.col("cosine"))).over(
            full_window
        )
        flagged = ranked.withColumns(
            {
                "listed": (F.col("place") <= capacity)
                & (F.col("cosine") > float("-inf")),
                "bar": F.when(self.is_crowded, float("inf")).otherwise(cutoff),
            }
        )
        self.edges = self._graphs.store(flagged.filter("listed OR spanning"))


def _classes(points: DataFrame, graph: _NeighbourGraph) -> DataFrame:
    """Add each point's ``component_id``, dense-component flag (``in_crowd``) and linked row count (``partners``)."""
    components = connected_components(
        materialize(to_undirected(graph.edges.filter("spanning")), "spanning")
    )
    saturated = graph.edges.filter(graph.is_crowded & (F.col("place") == 1)).selectExpr(
        "src AS point", "true AS crowded"
    )
    assignments = points.join(
        components.toDF("point", "component"), "point", "left"
    ).join(saturated, "point", "left")
    assignments = assignments.withColumn("component", F.coalesce("component", "point"))
    members, dense_points = _merge_dense_components(
        assignments, graph.threshold, graph.search.tile_size
    )

    sparse_points = members.filter("strips IS NULL").selectExpr(
        "point AS dst", "copies AS partners"
    )
    sparse_links = to_undirected(
        graph.edges.filter(graph.is_link & ~graph.is_crowded)
    ).join(sparse_points, "dst")
    dense_counts = _count_dense_component_links(
        dense_points, graph.threshold, graph.search.tile_size
    )
    totals = (
        dense_counts.union(sparse_links.select("src", "partners"))
        .groupBy("point")
        .agg(F.expr("sum(partners) AS partners"))
    )
    clusters = (
        members.join(totals, "point", "left")
        .fillna(0, "partners")
        .withColumn("in_crowd", F.isnotnull("strips"))
    )
    return materialize(
        clusters.drop("component", "first_id", "crowded", "strips"), "classes"
    )


def _estimate_recall(
    clusters: DataFrame, threshold: float, n_probes: int, seed: int
) -> float:
    """Estimate mean recall on points sampled inside and outside dense components, and return the lower value."""
    n_dense, n_sparse = clusters.agg(
        F.count_if("in_crowd"), F.expr("count_if(NOT in_crowd)")
    ).first()
    modulus = F.when(F.col("in_crowd"), n_dense // n_probes + 1).otherwise(
        n_sparse // n_probes + 1
    )
    probes = clusters.filter(
        F.xxhash64(F.lit(seed), "space", "vector") % modulus == 0
    ).select("point", "space", "vector")
    probes_bc = clusters.sparkSession.sparkContext.broadcast(
        probes.limit(4 * n_probes).toArrow()
    )
    count_links = partial(
        vector_blocks.count_probe_links, shared=probes_bc, threshold=threshold
    )
    points = clusters.select("point", "space", "vector", "copies").sortWithinPartitions(
        "space"
    )
    partial_counts = map_batches(points, count_links, "point long, expected long")
    expected = (
        partial_counts.filter("expected > 0")
        .groupBy("point")
        .agg(F.expr("sum(expected) AS expected"))
    )
    strata = clusters.join(F.broadcast(expected), "point").groupBy("in_crowd")
    min_recall = min(
        (
            recall
            for _, recall in strata.agg(F.expr("avg(partners / expected)")).collect()
        ),
        default=1.0,
    )
    # Round down to hide floating-point differences caused by summation order.
    return math.floor(min_recall * 1e9) / 1e9


def _merge_dense_components(
    assignments: DataFrame, threshold: float, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Merge components until no dense one has an external link. Return all points and the annotated dense points."""
    while True:
        assignments = materialize(assignments, "placed")
        summaries = assignments.groupBy("component").agg(
            F.expr("min(first_id) AS component_id"),
            F.expr(f"if(any(crowded), ceil(count(*) / {tile_size}), NULL) AS strips"),
        )
        members = materialize(skew_join(assignments, summaries, "component"), "members")
        dense_points, bounds = _compute_component_bounds(
            members.filter("strips IS NOT NULL"), threshold
        )
        candidates = materialize(
            _find_external_candidates(members, bounds, threshold, tile_size), "near"
        )
        if candidates.isEmpty():
            return members, dense_points
        cross_edges = materialize(
            to_undirected(
                _find_cross_component_edges(
                    members, dense_points, candidates, threshold, tile_size
                )
            ),
            "bridges",
        )
        if cross_edges.isEmpty():
            return members, dense_points
        merged = skew_join(
            assignments,
            connected_components(cross_edges).toDF("component", "merged"),
            "component",
            "left",
        )
        assignments = merged.withColumn(
            "component", F.coalesce("merged", "component")
        ).drop("merged")


def _compute_component_bounds(
    members: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return points with ``core`` and ``angle`` to the centre, and each component's ``centre`` and ``radius``."""
    # Results are exact for any centre, so one hash bucket is enough to estimate it.
    first_bucket = members.filter(
        "pmod(xxhash64(point), strips) = 0 OR point = component"
    ).groupBy("component")
    centres = first_bucket.applyInArrow(
        lambda rows: vector_blocks.centre(rows), "component long, centre array<double>"
    )
    centres = materialize(centres, "centres")
    points = members.select("component", "space", "strips", "point", "vector", "copies")
    schema = f"{points.schema.toNullable().toDDL()}, core boolean, angle double"
    with_centres = skew_join(points, centres, "component")
    dense_points = materialize(
        map_batches(
            with_centres, partial(vector_blocks.mark_core, threshold=threshold), schema
        ),
        "crowds",
    )
    radii = dense_points.groupBy("component", "space", "strips").agg(
        F.expr("max(angle) AS radius")
    )
    return dense_points, radii.join(centres, "component")


def _find_external_candidates(
    members: DataFrame, bounds: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Find each external ``point`` that may link to a dense ``component`` by comparing points with centres in tiles."""
    heights = members.groupBy("space").agg(
        F.expr(f"ceil(count(*) / {tile_size}) AS height")
    )
    widths = bounds.groupBy("space").agg(
        F.expr(f"ceil(count(*) / {tile_size}) AS width")
    )
    points = members.select("space", "component", "strips", "point", "vector")
    tiles = _group_into_tiles(
        points,
        bounds.withColumn("point", F.col("component")),
        heights.join(widths, "space"),
        "space",
    )
    return tiles.applyInArrow(
        lambda tile: vector_blocks.find_candidate_components(tile, threshold),
        "component long, strips long, point long, angle double",
    )


def _find_cross_component_edges(
    members: DataFrame,
    dense_points: DataFrame,
    candidates: DataFrame,
    threshold: float,
    tile_size: int,
) -> DataFrame:
    """Return the component pairs (``src``, ``dst``) where a dense component links to one of its ``candidates``."""
    grids = candidates.groupBy("component").agg(
        F.expr(f"ceil(count(*) / {tile_size}) AS height"),
        F.expr("max(strips) AS width"),
        F.expr("min(angle) AS nearest"),
    )
    point_components = members.selectExpr("point", "vector", "component AS home")
    external = skew_join(
        candidates.select("component", "point"), point_components, "point"
    )
    internal = skew_join(
        dense_points, grids.select("component", "nearest"), "component"
    )
    boundary = internal.filter(
        F.col("angle") + vector_blocks.max_link_angle(threshold) >= F.col("nearest")
    )
    tiles = _group_into_tiles(
        external,
        boundary.select("component", "point", "vector"),
        grids.drop("nearest"),
        "component",
    )
    return tiles.applyInArrow(
        lambda tile: vector_blocks.find_linked_components(tile, threshold),
        "src long, dst long",
    )


def _group_into_tiles(
    rows: DataFrame, columns: DataFrame, grids: DataFrame, key: str
) -> GroupedData:
    """Split each ``key``'s cross product of rows and columns into ``height`` by ``width`` tiles, given by ``grids``."""
    grids = materialize(grids, "grids")
    bucket_expr = "pmod(xxhash64(point), {}) AS {}_strip"
    replicate_expr = "explode(sequence(0, {} - 1)) AS {}_strip"
    row_side = skew_join(rows, grids, key).selectExpr(
        *rows.columns,
        bucket_expr.format("height", "row"),
        replicate_expr.format("width", "column"),
        "true AS is_row",
    )
    column_side = skew_join(columns, grids, key).selectExpr(
        *columns.columns,
        replicate_expr.format("height", "row"),
        bucket_expr.format("width", "column"),
        "false AS is_row",
    )
    return row_side.unionByName(column_side, allowMissingColumns=True).groupBy(
        key, "row_strip", "column_strip"
    )


def _count_dense_component_links(
    dense_points: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Count links without enumerating them, returning partial ``partners`` counts for each ``point``.

    A component's ``core`` consists of the points within half the threshold angle of its centre. All core points link
    to one another, so a tight cluster of any size can be counted without pairwise comparisons.
    """
    hot_keys = find_hot_keys_if_large(dense_points, ["component"])
    sizes = dense_points.groupBy("component").agg(
        F.expr("sum(if(core, copies, 0)) AS core_copies"),
        F.expr(f"ceil(count_if(core) / {tile_size}) AS core_strips"),
        F.expr(f"ceil(count_if(NOT core) / {tile_size}) AS rim_strips"),
    )
    with_sizes = skew_join(dense_points, sizes, "component", hot=hot_keys)
    core_counts = with_sizes.filter("core").selectExpr(
        "point", "core_copies - copies AS partners"
    )
    return core_counts.union(
        _count_links_by_tile(with_sizes.filter("rim_strips > 0"), threshold)
    )


def _count_links_by_tile(members: DataFrame, threshold: float) -> DataFrame:
    """Compare each non-core bucket (numbered first) with every bucket in its component, one tile per bucket pair."""
    own_bucket = "if(core, rim_strips, 0) + pmod(xxhash64(point), if(core, core_strips, rim_strips)) AS own"
    other_bucket = (
        "explode(sequence(0, rim_strips + if(core, 0, core_strips) - 1)) AS other"
    )
    paired = members.selectExpr("*", own_bucket, other_bucket)
    sides_expr = "stack(2, own, other, true, other, own, false) AS (row_strip, column_strip, is_row)"
    tiles = paired.selectExpr("component", "point", "vector", "copies", sides_expr)
    return tiles.groupBy("component", "row_strip", "column_strip").applyInArrow(
        lambda tile: vector_blocks.count_tile_links(tile, threshold),
        "point long, partners long",
    )
