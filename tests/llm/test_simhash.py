import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import documents, lower_ascii, edge_case_rows, split_words
from tests.support import row_multiset, read_rows
from trialyard.llm import plans
from trialyard.llm.bk_tree import BKTree
from trialyard.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    group_fingerprints,
    near_duplicates,
)


def simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force(rows, radius=3):
    components = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (
            components[a] != components[b]
            and (rows[a][1] ^ rows[b][1]).bit_count() <= radius
        ):
            components = [
                components[a] if label == components[b] else label
                for label in components
            ]
    get_member_ids = lambda label: (
        row[0]
        for row, row_label in zip(rows, components)
        if row_label == label and row[0] is not None
    )
    return [
        (*row, min(get_member_ids(label), default=None))
        for row, label in zip(rows, components)
    ]


def collect_unsigned(df):
    return row_multiset(
        [
            (row.doc_id, row.fingerprint % 2**64, row.component_id)
            for row in df.collect()
        ]
    )


def flip_random_bits(rng, value, n_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def make_mixed_fingerprints():
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(150):
        chain.append(flip_random_bits(rng, chain[-1], rng.choice([3] * 9 + [4])))
    cluster = [flip_random_bits(rng, centre, rng.randrange(6)) for _ in range(400)]
    return [
        *cluster,
        *chain,
        *(rng.getrandbits(64) for _ in range(200)),
        0,
        7,
        2**64 - 1,
    ]


@pytest.mark.parametrize("radius", [0, 3, 40])
def test_bk_tree_search_matches_brute_force(radius):
    probes = np.array(make_mixed_fingerprints(), np.uint64)
    tree = BKTree.build(np.unique(probes))
    assert sorted(tree.nodes) == sorted(set(probes))
    within_radius = np.bitwise_count(probes[:, None] ^ tree.nodes) <= radius
    assert sorted(zip(*tree.search(probes, radius))) == sorted(
        zip(*np.nonzero(within_radius))
    )


@pytest.mark.parametrize("n, tables", [(10, 4), (10**9, 10), (10**12, 20)])
def test_near_duplicates_share_a_block_at_any_corpus_size(n, tables):
    masks = block_masks(n, 3, 512)
    assert len(masks) == tables
    assert all(
        any(not mask & sum(1 << bit for bit in bits) for mask in masks)
        for bits in combinations(range(64), 3)
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_near_duplicates_match_brute_force(spark, rows):
    expected = brute_force([(doc_id, simhash(text)) for doc_id, text in rows])
    assert collect_unsigned(
        near_duplicates(documents(spark, rows, clashing=True))
    ) == row_multiset(expected)


def test_shard_splitting_preserves_connected_components(spark, as_if_large):
    rows = list(enumerate(make_mixed_fingerprints()))
    signed_rows = [(doc_id, value - (value >> 63 << 64)) for doc_id, value in rows]
    result = group_fingerprints(
        spark.createDataFrame(signed_rows, "doc_id long, fingerprint long"),
        shard_size=8,
    )
    assert collect_unsigned(result) == row_multiset(brute_force(rows))


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = [
        (3, "a b c"),
        (3, "a b c"),
        (4, "A B  C"),
        (None, "a b c"),
        (None, "on its own"),
        (3, "not the same"),
    ]
    docs = documents(spark, rows, clashing=True)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == row_multiset(
        [rows[0], *rows[-2:]]
    )


def test_plan_matches_brute_force_on_sample_data(spark, small_dir):
    rows = [
        (row["doc_id"], simhash(row["text"]))
        for row in read_rows(small_dir, "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in brute_force(rows)
    ]
    assert row_multiset(plans.simhash_near_dedup(spark, small_dir)) == row_multiset(
        expected
    )
