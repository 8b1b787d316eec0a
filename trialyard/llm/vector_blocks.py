"""Numerical kernels for ``nn_descent``: exact cosine similarity within size-limited blocks of vectors.

Each row has a ``point`` ID, a ``vector`` and a ``space`` key. Only vectors in the same space are comparable.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from trialyard.llm.tasks import Batches, iter_key_groups
from trialyard.operators.graph_tasks import min_connected_vertex

CODE_BITS = 62

_BLOCK_ROWS = 4096

# Tolerances well above the floating-point error of a cosine and of an angle derived from it.
_MARGIN, _ANGLE_MARGIN = 1e-9, 1e-5


def unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise vectors in double precision. They must be finite, non-zero and of equal dimension."""
    matrix = (
        np.asarray(pc.list_flatten(vectors))
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    # Rescale first so that squaring very large or very small components does not overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def add_codes(batches: Batches, trees: range) -> Batches:
    """Add ``codes``: one random-hyperplane hash per tree, with the first plane as the most significant bit."""
    bit_values = 1 << np.arange(CODE_BITS)[::-1]
    for batch in _split_by_vector_length(batches):
        vectors = unit_vectors(batch["vector"])
        planes = (
            np.random.default_rng(tree).normal(size=(vectors.shape[1], CODE_BITS))
            for tree in trees
        )
        codes = np.stack(
            [(vectors @ normals > 0) @ bit_values for normals in planes], axis=1
        )
        offsets = np.arange(len(batch) + 1) * len(trees)
        yield batch.append_column(
            "codes", pa.ListArray.from_arrays(offsets, codes.ravel())
        )


def compare_within_groups(
    batches: Batches, threshold: float, fewest: int, most: int, block_size: int
) -> Batches:
    """Yield candidate edges (``src``, ``dst``, ``cosine``) from each point to its nearest neighbours in its block.

    Input must be sorted by ``space`` and ``group``. A block is up to ``block_size`` consecutive rows of one group. A
    point's candidate count is its number of links in the block, clamped between ``fewest`` and ``most``. A candidate's
    cosine must exceed the point's ``bar``, and at least one endpoint must be ``fresh``. Additional edges, flagged
    ``spanning``, preserve the block's connected components using at most one row per point.
    """
    buffer, buffered_points = [], 0
    for block in iter_key_groups(batches, ["space", "group"], block_size):
        if len(block) > 1 and block["fresh"].true_count:
            buffer.append(_candidate_edges(block, threshold, fewest, most))
            buffered_points += len(block)
        if buffered_points >= _BLOCK_ROWS:
            yield _edges_to_batch(buffer)
            buffer, buffered_points = [], 0
    if buffer:
        yield _edges_to_batch(buffer)


def centre(rows: pa.Table) -> pa.Table:
    """Return the rows' ``component`` and their mean direction as ``centre``, whose norm is at most 1."""
    total = unit_vectors(rows["vector"]).sum(axis=0)
    return pa.table(
        {
            "component": rows["component"][:1],
            "centre": [total / max(np.linalg.norm(total), _MARGIN)],
        }
    )


def mark_core(batches: Batches, threshold: float) -> Batches:
    """Replace ``centre`` with the ``angle`` to it and a ``core`` flag for vectors so close that any two must link."""
    half_angle_cosine = np.sqrt((1 + threshold) / 2)
    for batch in _split_by_vector_length(batches):
        centres = np.asarray(pc.list_flatten(batch["centre"])).reshape(len(batch), -1)
        cosines = (unit_vectors(batch["vector"]) * centres).sum(axis=1)
        flagged = batch.drop_columns("centre").append_column(
            "core", pa.array(cosines >= half_angle_cosine + _MARGIN)
        )
        yield flagged.append_column("angle", pa.array(_angles(cosines)))


def max_link_angle(threshold: float) -> float:
    """Return an upper bound on the angle between linked vectors, allowing for rounding error."""
    return float(_angles(threshold)) + _ANGLE_MARGIN


def find_candidate_components(tile: pa.Table, threshold: float) -> pa.Table:
    """Pair each ``is_row`` point with other components centred within their ``radius`` plus the maximum link angle.

    Two dense components only need comparing once, so a point in one is paired only with components with a lower ID.
    """
    points, components = _split_tile(tile)
    row_idx = np.zeros(0, np.int64)
    col_idx = np.zeros(0, np.int64)
    angles = np.zeros(0)
    if len(points) and len(components):
        centres = np.asarray(pc.list_flatten(components["centre"])).reshape(
            len(components), -1
        )
        cosines = unit_vectors(points["vector"]) @ centres.T
        max_angles = np.minimum(
            components["radius"].to_numpy() + max_link_angle(threshold), np.pi
        )
        is_sparse = np.asarray(pc.is_null(points["strips"]))
        eligible = is_sparse[:, None] | (
            points["component"].to_numpy()[:, None] > components["component"].to_numpy()
        )
        row_idx, col_idx = np.nonzero(
            eligible & (cosines >= np.cos(max_angles) - _MARGIN)
        )
        angles = _angles(cosines[row_idx, col_idx])
    pairs = components.select(["component", "strips"]).take(col_idx)
    return pairs.append_column("point", points["point"].take(row_idx)).append_column(
        "angle", pa.array(angles)
    )


def find_linked_components(tile: pa.Table, threshold: float) -> pa.Table:
    """Return edges from the tile's component (``src``) to each ``home`` (``dst``) with a linked ``is_row`` point."""
    rows, columns = _split_tile(tile)
    linked = np.zeros(len(rows), bool)
    if len(rows) and len(columns):
        linked = (
            unit_vectors(rows["vector"]) @ unit_vectors(columns["vector"]).T
            >= threshold
        ).any(axis=1)
    linked_components = rows["home"].filter(pa.array(linked)).unique()
    return pa.table(
        {
            "src": pa.repeat(tile["component"][0], len(linked_components)),
            "dst": linked_components,
        }
    )


def count_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """For each ``is_row`` point, sum ``copies`` over the tile's column points it links to, excluding itself."""
    rows, columns = _split_tile(tile)
    neighbour_counts = np.zeros(len(rows), np.int64)
    if len(rows) and len(columns):
        linked = (
            unit_vectors(rows["vector"]) @ unit_vectors(columns["vector"]).T
            >= threshold
        )
        linked &= rows["point"].to_numpy()[:, None] != columns["point"].to_numpy()
        neighbour_counts = linked @ columns["copies"].to_numpy()
    return pa.table({"point": rows["point"], "partners": neighbour_counts})


def count_probe_links(batches: Batches, shared: Broadcast, threshold: float) -> Batches:
    """For each broadcast probe, sum ``copies`` over the other points it links to, using brute-force search."""
    probes = shared.value
    for block in iter_key_groups(batches, ["space"], _BLOCK_ROWS):
        query = probes.filter(pc.equal(probes["space"], block["space"][0]))
        if len(query):
            linked = (
                unit_vectors(query["vector"]) @ unit_vectors(block["vector"]).T
                >= threshold
            )
            linked &= query["point"].to_numpy()[:, None] != block["point"].to_numpy()
            yield pa.record_batch(
                {
                    "point": query["point"].to_numpy(),
                    "expected": linked @ block["copies"].to_numpy(),
                }
            )


def _angles(cosines: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    return tile.filter(tile["is_row"]), tile.filter(pc.invert(tile["is_row"]))


def _split_by_vector_length(batches: Batches) -> Batches:
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        yield from (
            batch.filter(pc.equal(lengths, length)) for length in lengths.unique()
        )


def _candidate_edges(
    block: pa.RecordBatch, threshold: float, fewest: int, most: int
) -> list[np.ndarray]:
    point_ids = block["point"].to_numpy()
    is_fresh = np.asarray(block["fresh"])
    vectors = unit_vectors(block["vector"])
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -np.inf)
    linked = cosines >= threshold
    cosines[~(is_fresh[:, None] | is_fresh)] = -np.inf
    n_neighbours = np.minimum(linked.sum(axis=1).clip(fewest, most), len(point_ids))
    kth_cosine = np.sort(cosines, axis=1)[np.arange(len(point_ids)), -n_neighbours]
    is_candidate = (cosines >= kth_cosine[:, None]) & (
        cosines > block["bar"].to_numpy()[:, None]
    )
    src, dst = np.nonzero(is_candidate & (is_candidate.cumsum(axis=1) <= most))
    roots = min_connected_vertex(len(point_ids), *np.nonzero(linked))
    non_roots = np.flatnonzero(roots != np.arange(len(point_ids)))
    return [
        point_ids[np.concatenate([src, non_roots])],
        point_ids[np.concatenate([dst, roots[non_roots]])],
        np.concatenate([cosines[src, dst], np.full(len(non_roots), -np.inf)]),
        np.arange(len(src) + len(non_roots)) >= len(src),
    ]


def _edges_to_batch(edges: list[list[np.ndarray]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(np.concatenate, zip(*edges))),
        names=["src", "dst", "cosine", "spanning"],
    )
