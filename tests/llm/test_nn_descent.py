import math

import numpy as np
import pyarrow as pa
import pytest

from tests.support import row_multiset, read_rows
from trialyard.llm import plans, vector_blocks
from trialyard.llm.nn_descent import NNDescentConfig, embedding_near_duplicates

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows, threshold=0.98):
    unit_vectors = np.array([vector for _, vector, _ in rows], np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    labels = np.array([row[2] for row in rows])
    ids = np.array([row[0] for row in rows])
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    component_ids = ids
    while not np.array_equal(
        component_ids,
        next_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1),
    ):
        component_ids = next_ids
    return list(
        zip(ids.tolist(), (adjacency.sum(axis=1) - 1).tolist(), component_ids.tolist())
    )


def make_clustered_vectors(sizes, spread, seed=0):
    rng = np.random.default_rng(seed)
    vectors = np.vstack(
        [rng.normal(size=24) + rng.normal(0, spread, (size, 24)) for size in sizes]
    )
    return [vector.tolist() for vector in rng.permutation(vectors)]


def test_clusters_chains_and_duplicates_match_brute_force(spark, as_if_large):
    arc = [[math.cos(step / 7), math.sin(step / 7), *[0.0] * 22] for step in range(30)]
    vectors = (
        make_clustered_vectors([250, 20, 12, 7, *[2] * 40, *[1] * 300], 0.12)
        + arc
        + arc[:1] * 200
    )
    rows = [(n, vector, int(n % 11 == 0)) for n, vector in enumerate(vectors)]
    config = NNDescentConfig(
        neighbours=4, max_neighbours=32, block_size=128, tile_size=64, settled_share=0
    )
    result = embedding_near_duplicates(
        spark.createDataFrame(rows, SCHEMA), search=config
    )
    assert row_multiset(result.rows) == row_multiset(brute_force(rows))
    assert result.recall == 1


def test_tight_loose_and_ring_clusters_with_mixed_dimensions_match_brute_force(spark):
    tight = make_clustered_vectors([150], 0.02)
    loose = make_clustered_vectors([200], 0.1, seed=1)
    ring = [
        [math.cos(step * math.tau / 400), math.sin(step * math.tau / 400)]
        for step in range(400)
    ]
    high_dim_rows = [
        (n, vector, 0)
        for n, vector in enumerate(tight + tight[:9] + loose + loose[:30])
    ]
    low_dim_rows = [(1000 + n, vector, 0) for n, vector in enumerate(ring)]
    config = NNDescentConfig(neighbours=4, max_neighbours=8, tile_size=32)
    result = embedding_near_duplicates(
        spark.createDataFrame(high_dim_rows + low_dim_rows, SCHEMA), search=config
    )
    assert row_multiset(result.rows) == row_multiset(
        brute_force(high_dim_rows) + brute_force(low_dim_rows)
    )


def make_adjacent_clusters(size, seed):
    """Generate two clusters centred on a circle, each with one extra bridging point on the arc between them."""
    rng = np.random.default_rng(seed)
    angles = np.array([*[0.0] * size, *[0.47] * size, 0.136, 0.334])
    noise = rng.normal(size=(len(angles), 22))
    noise *= 0.14 / np.linalg.norm(noise, axis=1, keepdims=True)
    noise[-2:] = 0
    rotation = np.linalg.qr(rng.normal(size=(24, 24))).Q
    return (
        np.column_stack([np.cos(angles), np.sin(angles), noise]) @ rotation
    ).tolist()


def test_single_edge_connects_clusters_larger_than_block_size(spark):
    labelled = [
        (vector, label)
        for label in range(4)
        for vector in make_adjacent_clusters(150, seed=label)
    ]
    rows = [(n, *row) for n, row in enumerate(labelled)]
    config = NNDescentConfig(
        neighbours=4, max_neighbours=8, trees=2, block_size=16, tile_size=64
    )
    result = embedding_near_duplicates(
        spark.createDataFrame(rows, SCHEMA), search=config
    ).rows.collect()
    assert len({row.component_id for row in result}) == 4
    assert sorted(map(tuple, result)) == brute_force(rows)


@pytest.mark.parametrize("threshold", [0.0, 0.5, 0.98, 0.999])
def test_core_radius_is_just_under_half_the_threshold_angle(threshold):
    angles = math.acos(threshold) / 2 * np.array([0, 0.999, -0.999, 1, -1.001, 2])
    batch = pa.record_batch(
        {
            "vector": [[3 * math.cos(a), 3 * math.sin(a)] for a in angles],
            "centre": [[1.0, 0.0]] * 6,
        }
    )
    (marked,) = vector_blocks.mark_core([batch], threshold)
    assert marked["core"].to_pylist() == [True, True, True, False, False, False]


def test_descent_recovers_from_poor_initialisation_without_overstating_recall(spark):
    rows = [
        (n, vector, 0)
        for n, vector in enumerate(make_clustered_vectors([14] * 30, 0.1))
    ]
    # Two trees with block size 8 cover about half the edges; neighbour lists must grow beyond 2 to find the rest.
    config = NNDescentConfig(
        neighbours=2, trees=2, block_size=8, max_plantings=1, settled_share=0.02
    )
    result = embedding_near_duplicates(
        spark.createDataFrame(rows, SCHEMA), search=config
    )
    true_degrees = {vec_id: n_links for vec_id, n_links, _ in brute_force(rows)}
    recalls = [
        row.n_links / true_degrees[row.vec_id]
        for row in result.rows.collect()
        if true_degrees[row.vec_id]
    ]
    assert max(recalls) <= 1
    assert 0.9 <= result.recall <= np.mean(recalls)


def test_large_cluster_does_not_mask_low_recall_in_small_clusters(spark):
    pair_rows = [
        (n, vector, 0)
        for n, vector in enumerate(make_clustered_vectors([2] * 150, 0.1))
    ]
    large_cluster_rows = [
        (1000 + n, vector, 1)
        for n, vector in enumerate(make_clustered_vectors([900], 0.02))
    ]
    # One tree with block size 4 and a single iteration misses many of the pairs.
    config = NNDescentConfig(
        neighbours=1,
        max_neighbours=2,
        trees=1,
        block_size=4,
        max_plantings=1,
        settled_share=1,
    )
    result = embedding_near_duplicates(
        spark.createDataFrame(pair_rows + large_cluster_rows, SCHEMA), search=config
    )
    degrees = {row.vec_id: row.n_links for row in result.rows.collect()}
    pair_recall = np.mean(
        [
            degrees[vec_id] / n_links
            for vec_id, n_links, _ in brute_force(pair_rows)
            if n_links
        ]
    )
    assert pair_recall < 0.9
    assert result.recall == pytest.approx(pair_recall, abs=1e-6)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    isolated = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)] + [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
    ]
    isolated += [
        (32, [1.0, 0.0, 0.0], 1),
        (33, [1.0, 0.0], 2),
        (34, [-1.0, 0.0], 1),
        (35, [1.0, -0.21], 1),
    ]
    connected = [
        (5, [1.0, 0.0], 1),
        (5, [1.0, 0.0], 1),
        (None, [1e-200, -0.0], 1),
        (7, [1e200, 1e199], 1),
    ]
    vectors = spark.createDataFrame(isolated + connected, SCHEMA).selectExpr(
        "*", "0 AS point", "0 AS space", "0 AS n_links"
    )
    expected = [(row[0], 0, row[0]) for row in isolated] + [
        (row[0], 3, 5) for row in connected
    ]
    assert row_multiset(embedding_near_duplicates(vectors).rows) == row_multiset(
        expected
    )


def test_empty_table(spark):
    assert embedding_near_duplicates(spark.createDataFrame([], SCHEMA)).rows.isEmpty()


def test_plan_matches_brute_force_on_sample_data(spark, small_dir):
    rows = [tuple(row.values()) for row in read_rows(small_dir, "embeddings")]
    expected = [(*row, row[0] == row[2], pytest.approx(1)) for row in brute_force(rows)]
    assert (
        sorted(map(tuple, plans.embedding_near_dedup(spark, small_dir).collect()))
        == expected
    )
