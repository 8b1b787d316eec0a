"""Near-duplicate detection with SimHash, using sharded BK-trees to find all fingerprint pairs within a Hamming radius.

Fingerprints within the radius match exactly on some blocks of bits. Each distinct fingerprint is assigned to one
shard per combination of blocks, so every such pair shares at least one shard. Each shard is indexed by one BK-tree,
or by several if it is oversized, and its fingerprints are matched across all of its trees. Trees are built on the
executors. They are broadcast if their total size is below Spark's broadcast threshold, and shuffle-joined otherwise.
"""

import math
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialyard.llm.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    pack,
    concat_ranges,
    split_words,
    unpack,
)
from trialyard.llm.bk_tree import BKTree
from trialyard.llm.stored import StoredCorpus
from trialyard.llm.tasks import Batches, iter_key_groups, map_batches, map_texts
from trialyard.operators.graph import connected_components, to_undirected
from trialyard.operators.graph_tasks import min_connected_vertex
from trialyard.operators.sizing import fits_broadcast
from trialyard.operators.skew import skew_join
from trialyard.storage.scratch import materialize

SEED = 42

# Target number of fingerprints per shard. A shard over _CROWDED times the target is split into trees near that limit.
SHARD_SIZE = 512
_CROWDED = 4

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute the SimHash ``fingerprint`` for each ``doc_id``: the bits set in over half of its XXH64 shingle hashes.

    A shingle is ``shingle_words`` ASCII-lowercased words joined by spaces; every occurrence counts. A shorter text
    forms a single shingle, and null, empty or blank text gets fingerprint 0.
    """
    return map_texts(
        docs,
        lambda texts: {"fingerprint": _simhash(texts, shingle_words)},
        "fingerprint long",
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Rows are connected if their fingerprints differ in at most ``radius`` bits, which includes exact duplicates,
    repeated rows and all texts without words. Rows with a null id are connected as usual, but are ignored when
    choosing the component id. Other columns are ignored, and empty input returns no rows.
    """
    return group_fingerprints(fingerprints(docs, shingle_words), radius)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the full row with the smallest id in each component (nulls last), breaking ties by storage order."""
    corpus = StoredCorpus.of(docs)
    rows = corpus.read("doc_id", "text").withColumn(
        "doc_id", F.expr("struct(doc_id IS NULL, doc_id, locator)")
    )
    duplicates = near_duplicates(rows, shingle_words, radius).filter(
        "doc_id.locator != component_id.locator"
    )
    return corpus.without(duplicates.select("doc_id.locator"))


def group_fingerprints(
    df: DataFrame, radius: int = 3, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Like ``near_duplicates``, for rows that already have ``doc_id`` and ``fingerprint`` columns."""
    if not 0 <= radius < 64:
        raise ValueError("The radius must be from 0 to 63 bits")
    df = materialize(df.select("doc_id", "fingerprint"), "fingerprints")
    distinct = materialize(
        df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct"
    )
    edges = materialize(
        to_undirected(_find_edges(_build_forest(distinct, radius, shard_size), radius)),
        "links",
    )
    labeled = distinct.join(
        connected_components(edges).toDF("fingerprint", "component"),
        "fingerprint",
        "left",
    )
    members = materialize(
        labeled.withColumn("component", F.coalesce("component", "fingerprint")),
        "members",
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = skew_join(members, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    return skew_join(df, component_lookup, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def block_masks(n_fingerprints: int, radius: int, shard_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    More blocks produce more and wider masks. Uses the fewest blocks that leave about ``shard_size`` fingerprints
    per masked value, capped at the number where each mask covers half the bits.
    """
    bits = math.log2(max(n_fingerprints / shard_size, 1))
    n_blocks = next(
        (b for b in range(radius + 1, 2 * radius) if 64 * (b - radius) / b >= bits),
        max(2 * radius, 1),
    )
    n_blocks = min(n_blocks, 64)
    block_bits = [
        (1 << 64 * (block + 1) // n_blocks) - (1 << 64 * block // n_blocks)
        for block in range(n_blocks)
    ]
    return [
        sum(combination) for combination in combinations(block_bits, n_blocks - radius)
    ]


def _build_forest(distinct: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Build the sharded BK-trees, returning one row per tree with ``shard``, ``part``, ``nodes`` and ``edges``."""
    n = distinct.count()
    masks = (
        np.array(block_masks(n, radius, shard_size), np.uint64).view(np.int64).tolist()
    )
    n_shards = n * len(masks) // shard_size + 1
    keys = [
        F.pmod(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)),
            F.lit(n_shards),
        )
        for mask in masks
    ]
    sharded = distinct.select(
        "fingerprint", F.explode(F.array_distinct(F.array(*keys))).alias("shard")
    )
    part_counts = sharded.groupBy("shard").agg(
        F.expr(f"ceil(count(*) / {_CROWDED * shard_size}) AS parts")
    )
    oversized_shards = materialize(part_counts.filter("parts > 1"), "crowded")
    salt = F.expr("pmod(xxhash64(fingerprint), coalesce(parts, 1)) AS part")
    salted = skew_join(sharded, oversized_shards, "shard", "left").select(
        "shard", salt, "fingerprint"
    )
    sorted_df = salted.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "fingerprint"
    )
    build = partial(_build_trees, max_nodes=2 * _CROWDED * shard_size)
    return materialize(
        map_batches(
            sorted_df, build, "shard long, part long, nodes binary, edges binary"
        ),
        "forest",
    )


def _find_edges(forest: DataFrame, radius: int) -> DataFrame:
    """Return enough (``src``, ``dst``) edges to connect all fingerprints within ``radius`` of each other."""
    queries = forest.selectExpr(
        "shard", "explode(sequence(0, part)) AS part", "nodes AS probes"
    )
    joined = queries.join(
        F.broadcast(forest) if fits_broadcast(forest) else forest, ["shard", "part"]
    )
    return map_batches(
        joined, partial(_search_trees, radius=radius), "src long, dst long"
    )


def _build_trees(batches: Batches, max_nodes: int) -> Batches:
    for group in iter_key_groups(batches, ["shard", "part"], max_nodes):
        tree = BKTree.build(group["fingerprint"].to_numpy().view(np.uint64))
        packed = {
            name: pack(values, [0, len(values)])
            for name, values in tree._asdict().items()
        }
        yield pa.record_batch(
            {"shard": group["shard"][:1], "part": group["part"][:1], **packed}
        )


def _search_trees(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        for row in (batch.slice(i, 1) for i in range(len(batch))):
            probes, nodes, edges = (
                unpack(row[name], np.int64)[0] for name in ("probes", "nodes", "edges")
            )
            probe_idx, node_idx = BKTree(nodes.view(np.uint64), edges).search(
                probes.view(np.uint64), radius
            )
            # A dense cluster matches on every pair, but one edge per vertex is enough to keep it connected.
            vertices = np.concatenate([nodes, probes])
            roots = vertices[
                min_connected_vertex(len(vertices), node_idx, probe_idx + len(nodes))
            ]
            yield pa.record_batch(
                {"src": vertices[vertices != roots], "dst": roots[vertices != roots]}
            )


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, counts = split_words(pc.ascii_lower(texts))
    data, word_offsets = unpack(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    n_shingles = np.maximum(counts - shingle_words + 1, counts > 0)
    doc_idx = counts_to_segment_ids(n_shingles)
    first_word = concat_ranges(counts_to_offsets(counts)[:-1], n_shingles)
    stops = word_offsets[first_word + np.minimum(counts, shingle_words)[doc_idx]] - 1
    shingles = map(
        data.tobytes().__getitem__,
        map(slice, memoryview(word_offsets[first_word]), memoryview(stops)),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(first_word)
    )
    majority_bits = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        histogram = np.bincount(
            doc_idx * 256 + byte, minlength=256 * len(texts)
        ).reshape(-1, 256)
        majority_bits.append(2 * (histogram @ _BITS_OF_BYTE) > n_shingles[:, None])
    return (
        np.packbits(np.hstack(majority_bits), axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
