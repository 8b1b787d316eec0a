"""Partition-local graph computations that reduce the number of shuffles."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of edges a task holds in memory at a time.
CHUNK_EDGES = 1_000_000


def min_connected_vertex(n: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """For each vertex from 0 to ``n`` - 1, return the smallest vertex in its connected component."""
    root = np.arange(n)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return root


def label_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each vertex with the minimum-hash vertex of its connected component within each edge chunk."""
    for edges, vertices, src, dst in _iter_edge_chunks(batches):
        hashes = np.empty(len(vertices), np.int64)
        hashes[src], hashes[dst] = (
            edges["src_hash"].to_numpy(),
            edges["dst_hash"].to_numpy(),
        )
        hash_order = np.argsort(hashes)
        rank = np.argsort(hash_order)
        label = hash_order[min_connected_vertex(len(vertices), rank[src], rank[dst])]
        yield pa.record_batch(
            {
                "vertex": vertices.take(hash_order),
                "label_hash": hashes[label],
                "label": vertices.take(label),
            }
        )


def _iter_edge_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, pa.Array, np.ndarray, np.ndarray]]:
    """Yield edge chunks, each with its distinct vertices and dictionary-encoded ``src`` and ``dst`` indices."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= CHUNK_EDGES:
            yield _encode_vertices(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _encode_vertices(pa.Table.from_batches(buffer))


def _encode_vertices(
    edges: pa.Table,
) -> tuple[pa.Table, pa.Array, np.ndarray, np.ndarray]:
    endpoints = pa.concat_arrays(
        [*edges["src"].chunks, *edges["dst"].chunks]
    ).dictionary_encode()
    return edges, endpoints.dictionary, *np.split(endpoints.indices.to_numpy(), 2)
