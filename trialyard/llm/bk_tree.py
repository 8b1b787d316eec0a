"""BK-trees over 64-bit fingerprints, with construction and search vectorized over each level."""

from typing import NamedTuple

import numpy as np

from trialyard.llm.arrays import concat_ranges

# Hamming distances range from 0 to 64.
_NUM_DISTANCES = 65


class BKTree(NamedTuple):
    """A BK-tree with ``nodes`` in breadth-first order. ``edges[i]``, the edge to node i + 1, is parent * 65 + distance.

    Every node in the subtree under an edge is at that distance from the parent. The edges are sorted, so binary
    search finds a node's children within a range of distances.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> "BKTree":
        """Build a tree from one or more distinct unsigned fingerprints."""
        nodes = [fingerprints[:1]]
        edges = [np.zeros(0, np.int64)]
        num_nodes = 1
        pending = fingerprints[1:]
        parent_idx = np.zeros(len(fingerprints) - 1, np.int64)
        parent_values = nodes[0]
        while len(pending):
            edge_keys = parent_idx * _NUM_DISTANCES + np.bitwise_count(
                pending ^ parent_values
            )
            unique_keys, first_idx, edge_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            nodes.append(pending[first_idx])
            edges.append(unique_keys)
            edge_idx = np.delete(edge_idx, first_idx)
            pending = np.delete(pending, first_idx)
            parent_idx = num_nodes + edge_idx
            parent_values = nodes[-1][edge_idx]
            num_nodes += len(unique_keys)
        return cls(np.concatenate(nodes), np.concatenate(edges))

    def search(self, probes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and node indices of all pairs with a Hamming distance of at most ``radius``."""
        probe_idx = np.arange(len(probes))
        node_idx = np.zeros(len(probes), np.int64)
        matched_probes = [probe_idx[:0]]
        matched_nodes = [node_idx[:0]]
        while len(probe_idx):
            distance = np.bitwise_count(
                probes[probe_idx] ^ self.nodes[node_idx]
            ).astype(np.int64)
            matched_probes.append(probe_idx[distance <= radius])
            matched_nodes.append(node_idx[distance <= radius])
            # By the triangle inequality, only edges within the radius of this distance can lead to matches.
            low = np.searchsorted(
                self.edges, node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            )
            high = np.searchsorted(
                self.edges,
                node_idx * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES),
            )
            probe_idx = np.repeat(probe_idx, high - low)
            node_idx = concat_ranges(low + 1, high - low)
        return np.concatenate(matched_probes), np.concatenate(matched_nodes)
