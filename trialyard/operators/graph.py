"""Graph algorithms implemented as iterative joins.

``edges`` has columns ``src`` and ``dst`` and contains each edge once per direction, with no self-loops.
Adjacency lists are never collected and joins salt high-degree vertices, so vertex degree is unbounded.
Iterations are checkpointed to shared scratch storage, so losing an executor recomputes at most part of one.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialyard.operators import graph_tasks
from trialyard.operators.counts import group_count
from trialyard.operators.sizing import (
    estimated_bytes,
    fits_broadcast,
    shuffle_partitions,
)
from trialyard.operators.skew import (
    find_hot_keys,
    find_hot_keys_if_large,
    is_hot,
    skew_join,
)
from trialyard.storage.scratch import IterationCheckpointer, materialize

# Number of PageRank iterations per query. Iterations in the same query reuse one shuffle of the edges.
ITERATIONS_PER_QUERY = 5

# Minimum bytes of stored edges per task. Larger partitions allow more progress without a shuffle.
MIN_TASK_BYTES = 1 << 20

# Factor by which the pointer-jumping distance grows in each iteration.
LOOKAHEAD_FACTOR = 4

# Most breadth-first searches finish within this many steps and need no shortcut edges.
STEPS_BEFORE_SHORTCUTS = 6


def to_undirected(links: DataFrame) -> DataFrame:
    """Deduplicate (``src``, ``dst``) pairs, drop self-loops and emit each edge in both directions."""
    unique_edges = (
        links.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )
    return unique_edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` in ``edges`` with its ``component``, identified by a representative vertex.

    Each iteration rehashes the vertices and merges each into the minimum-hash vertex that any task finds it
    connected to. Merging direct neighbours alone shrinks any graph by a constant factor, so even a long chain
    takes O(log n) iterations (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    label_maps = []
    vertex_type = dict(edges.dtypes)["src"]
    for step in count():
        hashed = _coalesce_edges(edges).selectExpr(
            "*",
            *(
                f"xxhash64({step}, {column}) AS {column}_hash"
                for column in edges.columns
            ),
        )
        local_labels = hashed.mapInArrow(
            graph_tasks.label_components,
            f"vertex {vertex_type}, label_hash bigint, label {vertex_type}",
        )
        min_labels = local_labels.groupBy("vertex").agg(
            F.expr("min(struct(label_hash, label)).label AS label")
        )
        label_maps.append(materialize(min_labels, "merges"))
        edges = materialize(
            to_undirected(_relabel_edges(edges, label_maps[-1], only="src < dst")),
            "edges",
        )
        if edges.isEmpty():
            break
    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        joined = skew_join(
            label_map,
            labels.toDF("label", "final"),
            "label",
            "left",
            find_hot_keys_if_large(label_map, ["label"]),
        )
        labels = joined.selectExpr("vertex", "coalesce(final, label) AS label")
    return labels.toDF("vertex", "component")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``vertex`` in ``edges`` with its ``degree`` and PageRank ``score`` after ``iterations`` rounds."""
    indexed = group_count(edges, "src").selectExpr(
        "src", "monotonically_increasing_id() AS label", "n AS degree"
    )
    vertices = materialize(indexed, "vertices")
    initial_score = 1 / max(vertices.count(), 1)
    # Shuffle numeric IDs instead of names, and store the target's degree on each edge to avoid a lookup.
    labeled_edges = _relabel_edges(
        edges, vertices.selectExpr("src", "struct(label, degree)")
    )
    links = materialize(
        labeled_edges.selectExpr(
            "src.label AS label", "dst.label AS target", "dst.degree"
        ),
        "links",
    )
    hot_keys = find_hot_keys(links, ["label"])
    new_score = F.expr(
        f"{(1 - damping) * initial_score!r}d + {damping!r}d * sum(share) AS score"
    )
    scores = vertices.withColumn("score", F.lit(initial_score))
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_QUERY == 0:
            scores = materialize(scores, "scores")
        contributions = scores.selectExpr("label", "score / degree AS share")
        incoming = skew_join(links, contributions, "label", hot=hot_keys)
        scores = (
            incoming.groupBy("target", "degree")
            .agg(new_score)
            .toDF("label", "degree", "score")
        )
    return vertices.join(scores.select("label", "score"), "label").selectExpr(
        "src AS vertex", "degree", "score"
    )


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``vertex`` with its nearest ``source`` and ``hops``, breaking ties by the smallest source.

    Runs a multi-source breadth-first search that shuffles the edges once and materializes only newly visited
    vertices at each step. Long searches continue on the remaining subgraph with shortcut edges, traversing a
    chain of length n in O(log n) steps. There is no hop limit.
    """
    levels = [
        materialize(
            sources.selectExpr("vertex", "0 AS hops", "vertex AS source").distinct(),
            "level",
        )
    ]
    with _cached_edge_joiner(edges) as join_edges:
        for hops in range(1, STEPS_BEFORE_SHORTCUTS + 1):
            candidates = join_edges(levels[-1], "inner").selectExpr(
                "dst AS vertex", "hops + 1 AS hops", "source"
            )
            # The graph is undirected, so any visited neighbour is in one of the last two levels.
            paths = _best_paths(reduce(DataFrame.union, levels[-2:], candidates))
            frontier = materialize(paths.filter(f"hops = {hops}"), "level")
            visited = reduce(DataFrame.union, levels)
            if frontier.isEmpty():
                return visited
            levels.append(frontier)
        unexplored_edges = materialize(join_edges(visited, "left_anti"), "edges")
    remaining_edges = materialize(
        skew_join(
            unexplored_edges, levels[-2].selectExpr("vertex AS dst"), "dst", "left_anti"
        ),
        "edges",
    )
    return visited.union(
        _search_with_shortcuts(remaining_edges.select("src", "dst"), levels[-1])
    )


def find_roots(parent_pointers: DataFrame) -> DataFrame:
    """Find each node's ``root`` and ``depth``, given one row per ``node`` with a nullable ``parent``.

    Both are null if the parent chain leads to a cycle. Uses pointer jumping: each node tracks its furthest known
    ancestor and advances to that ancestor's furthest known ancestor, taking O(log depth) iterations.
    """
    initial_state = parent_pointers.selectExpr(
        "node",
        "coalesce(parent, node) AS top",
        "bigint(parent IS NOT NULL) AS depth",
        "parent IS NULL AS done",
    )
    state = materialize(initial_state, "chains")
    for step in count(1):
        ancestors = state.toDF("top", "its_top", "its_depth", "its_done")
        unresolved = state.filter("NOT done")
        for _ in range(LOOKAHEAD_FACTOR - 1):
            unresolved = skew_join(unresolved, ancestors, "top").selectExpr(
                "node",
                "its_top AS top",
                "depth + its_depth AS depth",
                "its_done AS done",
            )
        state = materialize(state.filter("done").union(unresolved), "chains")
        # All nodes up to this depth are resolved. If none is this deep, any unresolved nodes lead to cycles.
        if state.filter(f"done AND depth = {LOOKAHEAD_FACTOR**step - 1}").isEmpty():
            return state.selectExpr(
                "node",
                "if(done, top, NULL) AS root",
                "if(done, int(depth), NULL) AS depth",
            )


@contextmanager
def _cached_edge_joiner(
    edges: DataFrame,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield a function that joins ``edges`` on ``src`` to a DataFrame with one row per ``vertex``.

    Edges too large to broadcast are partitioned by ``src`` and cached, so joins do not reshuffle them. Edges of
    the few hot vertices keep their original partitioning and use a broadcast join instead.
    """
    if fits_broadcast(edges):
        yield lambda vertices, how: edges.join(
            vertices.withColumnRenamed("vertex", "src"), "src", how
        )
        return
    hot_keys = find_hot_keys(edges, ["src"])
    is_hot_key = is_hot(["src"], hot_keys)
    partitioned_edges = (
        edges.filter(~is_hot_key)
        .repartition(shuffle_partitions(edges.sparkSession), "src")
        .sortWithinPartitions("src")
    )

    def join_edges(vertices: DataFrame, how: str) -> DataFrame:
        src_vertices = vertices.withColumnRenamed("vertex", "src")
        joined = partitioned_edges.join(src_vertices.hint("merge"), "src", how)
        if not hot_keys:
            return joined
        return joined.union(
            edges.filter(is_hot_key).join(
                F.broadcast(src_vertices.filter(is_hot_key)), "src", how
            )
        )

    try:
        # Spark only uses a cached DataFrame's partitioning once the cache is populated.
        partitioned_edges.persist().count()
        yield join_edges
    finally:
        partitioned_edges.unpersist()


def _search_with_shortcuts(edges: DataFrame, initial_paths: DataFrame) -> DataFrame:
    """Extend ``initial_paths`` until no path improves, doubling the shortcut length in each iteration."""
    checkpointer = IterationCheckpointer(edges.sparkSession, "ways")
    paths = initial_paths.withColumn("fresh", F.lit(True))
    weighted_edges = edges.withColumn("length", F.lit(1))
    shortcuts = _chain_shortcuts(edges)
    hot_keys = find_hot_keys_if_large(edges, ["src"])
    while not (
        frontier := paths.filter("fresh").selectExpr("vertex AS src", "hops", "source")
    ).isEmpty():
        if (new_shortcuts := next(shortcuts, None)) is not None:
            weighted_edges = weighted_edges.union(new_shortcuts)
        candidates = skew_join(
            weighted_edges, frontier, "src", hot=hot_keys
        ).selectExpr("dst", "hops + length", "source", "true")
        paths = checkpointer.store(
            _best_paths(paths.withColumn("fresh", F.lit(False)).union(candidates))
        )
    return paths.drop("fresh")


def _best_paths(paths: DataFrame) -> DataFrame:
    """Return the minimum row per ``vertex``, comparing the remaining columns in order."""
    best_path = F.min(F.struct(*paths.drop("vertex").columns))
    return paths.groupBy("vertex").agg(best_path.alias("way")).select("vertex", "way.*")


def _chain_shortcuts(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcuts for paths of length 2, 4, 8... through degree-2 vertices, using pointer doubling.

    Each path tracks the vertices adjacent to its endpoints to prevent backtracking.
    """
    chain_vertices = group_count(edges, "src").filter("n = 2").select("src")
    paths = edges.selectExpr("src", "dst", "dst AS after_src", "src AS before_dst")
    shortcuts = materialize(
        skew_join(paths, chain_vertices, "src", "left_semi"), "shortcuts"
    )
    # Paths on a cycle could double indefinitely, but every shortest path length fits in an int.
    for doublings in range(1, 30):
        joined = shortcuts.join(
            shortcuts.toDF("dst", "far", "after_dst", "before_far"), "dst"
        ).filter("after_dst != before_dst")
        shortcuts = materialize(
            joined.selectExpr(
                "src", "far AS dst", "after_src", "before_far AS before_dst"
            ),
            "shortcuts",
        )
        if shortcuts.isEmpty():
            return
        yield shortcuts.selectExpr("src", "dst", f"{1 << doublings} AS length")


def _coalesce_edges(edges: DataFrame) -> DataFrame:
    """Coalesce the edges so that partitions hold roughly ``MIN_TASK_BYTES`` or more."""
    return edges.coalesce(min(1 + estimated_bytes(edges) // MIN_TASK_BYTES, 1 << 30))


def _relabel_edges(
    edges: DataFrame, labels: DataFrame, only: str = "true"
) -> DataFrame:
    """Relabel both endpoints using a (vertex, label) mapping. ``src`` and ``dst`` have the same hot keys."""
    hot_keys = [] if fits_broadcast(labels) else find_hot_keys(edges, ["src"])
    src_labeled = skew_join(
        edges.filter(only), labels.toDF("src", "src_label"), "src", hot=hot_keys
    )
    labeled_edges = skew_join(
        src_labeled, labels.toDF("dst", "dst_label"), "dst", hot=hot_keys
    )
    return labeled_edges.selectExpr("src_label AS src", "dst_label AS dst")
