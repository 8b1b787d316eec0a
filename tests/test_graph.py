"""Test graph algorithms against Python references on a graph with a hub, a long chain and disconnected components."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from tests.support import arrow_table, row_multiset, create_df, listed, stages_run
from trialyard.operators import graph, graph_tasks
from trialyard.storage.scratch import materialize

rng = random.Random(5)
LINKS = [
    *(("hub", f"spoke{i}") for i in range(60)),
    *pairwise(["spoke0", *(f"chain{i:02}" for i in range(9))]),
    *((f"v{rng.randrange(50)}", f"v{rng.randrange(50)}") for _ in range(35)),
    ("spoke1", "hub"),
    ("loop", "loop"),
]


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return dict(adjacency)


def hop_distances(source, adjacency):
    hops, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbour in adjacency.get(vertex, ()):
            if neighbour not in hops:
                hops[neighbour] = hops[vertex] + 1
                queue.append(neighbour)
    return hops


def create_edges_df(spark, edges):
    return materialize(
        graph.to_undirected(create_df(spark, "src string, dst string", edges)), "edges"
    )


@pytest.fixture(params=["one task", "many tasks"])
def links(request, monkeypatch):
    """Return the edges of a graph with a very long chain, processed in one task or split across many small tasks."""
    if request.param == "many tasks":
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(graph, "MIN_TASK_BYTES", 1)
    return LINKS + list(pairwise(["chain08", *(f"far{i}" for i in range(500))]))


def test_connected_components(spark, links):
    members = defaultdict(set)
    for vertex, component in listed(
        graph.connected_components(create_edges_df(spark, links))
    ):
        members[component].add(vertex)
    adjacency = build_adjacency(links)
    assert all(
        vertices == set(hop_distances(component, adjacency))
        for component, vertices in members.items()
    )
    assert sum(map(len, members.values())) == len(adjacency)


def test_nearest_sources(spark, links, monkeypatch):
    sources = ["spoke7", "spoke3", "v1", "v2", "alone", "ring0", "ring40"]
    links += pairwise(f"ring{i % 100}" for i in range(101))
    checkpoints = []
    original_store = graph.IterationCheckpointer.store
    monkeypatch.setattr(
        graph.IterationCheckpointer,
        "store",
        lambda self, df: checkpoints.append(df) or original_store(self, df),
    )
    candidates_by_vertex = defaultdict(list)
    for source in sources:
        for vertex, hops in hop_distances(source, build_adjacency(links)).items():
            candidates_by_vertex[vertex].append((hops, source))
    result_df = graph.nearest_sources(
        create_edges_df(spark, links),
        create_df(spark, "vertex string", [(name,) for name in sources]),
    )
    assert row_multiset(result_df) == row_multiset(
        (vertex, *min(candidates))
        for vertex, candidates in candidates_by_vertex.items()
    )
    assert len(checkpoints) < 25


def test_nearest_sources_does_not_shuffle_edges_every_iteration(spark, as_if_large):
    layers = [[f"{depth}-{n:02}" for n in range(40)] for depth in range(6)]
    edges_df = create_edges_df(
        spark,
        [
            (src, dst)
            for upper, lower in pairwise(layers)
            for src in upper
            for dst in lower
        ],
    )
    with stages_run(spark) as stages:
        actual = row_multiset(
            graph.nearest_sources(
                edges_df,
                create_df(spark, "vertex string", [(name,) for name in layers[0]]),
            )
        )
    assert actual == row_multiset(
        (name, hops, "0-00" if hops else name)
        for hops, layer in enumerate(layers)
        for name in layer
    )
    assert (
        0 < sum(stage.shuffleWriteRecords() for stage in stages) < 2 * edges_df.count()
    )


def test_page_rank(spark, as_if_large):
    adjacency = build_adjacency(LINKS)
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(7):
        scores = {
            vertex: 0.15 / len(scores)
            + 0.85
            * sum(
                scores[neighbour] / len(adjacency[neighbour])
                for neighbour in neighbours
            )
            for vertex, neighbours in adjacency.items()
        }
    actual = {
        row.vertex: row.score
        for row in graph.page_rank(
            create_edges_df(spark, LINKS), iterations=7
        ).collect()
    }
    assert actual == pytest.approx(scores, rel=1e-12)
    assert sum(actual.values()) == pytest.approx(1)


@pytest.mark.parametrize("depth", [3, 4, 70])
def test_find_roots_handles_cycles(spark, as_if_large, depth):
    chain = [
        (f"c{level}", f"c{level - 1}" if level else None) for level in range(depth + 1)
    ]
    leaves = [(f"unit{i}", "c1") for i in range(60)]
    cycle_edges = [
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("into the loop", "x"),
        ("p", "q"),
        ("q", "p"),
    ]
    expected = [
        *((node, "c0", level) for level, (node, _) in enumerate(chain)),
        *((node, "c0", 2) for node, _ in leaves),
        *((node, None, None) for node, _ in cycle_edges),
    ]
    parents_df = create_df(
        spark, "node string, parent string", chain + leaves + cycle_edges
    )
    assert row_multiset(graph.find_roots(parents_df)) == row_multiset(expected)


def test_label_components_processes_edges_in_bounded_chunks(monkeypatch):
    monkeypatch.setattr(graph_tasks, "CHUNK_EDGES", 2)
    chain = [("a", "b", 1, 2), ("b", "c", 2, 3), ("c", "d", 3, 4)]
    edges = arrow_table(
        "src string, dst string, src_hash bigint, dst_hash bigint", chain
    )
    chunks = [
        batch.to_pydict()
        for batch in graph_tasks.label_components(edges.to_batches(max_chunksize=1))
    ]
    labels = [dict(zip(chunk["vertex"], chunk["label"])) for chunk in chunks]
    assert labels == [dict.fromkeys("abc", "a"), dict.fromkeys("cd", "c")]
