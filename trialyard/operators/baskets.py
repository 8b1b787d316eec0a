"""Item co-occurrence and frequent itemset mining.

The ``items`` input must contain distinct (``basket``, ``item``) rows and is scanned several times.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialyard.operators.counts import group_count
from trialyard.operators.sizing import shuffle_partitions
from trialyard.operators.skew import skew_join, unnest_evenly
from trialyard.storage.scratch import materialize

# Baskets with more items than this are hashed into blocks of roughly this size.
BLOCK_ITEMS = 256


def pair_counts(items: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Return the basket count ``n`` for each co-occurring item pair, with ``first`` < ``second``.

    Every pair in a basket appears in the result, so none can be pruned. To distribute the work, large baskets
    are split into blocks and the block pairs are spread across all shuffle partitions.
    """
    basket_sizes = group_count(items, "basket").filter(f"n > {block_items}")
    large_baskets = materialize(
        basket_sizes.selectExpr("basket", f"int(ceil(n / {block_items})) AS blocks"),
        "large-baskets",
    )
    pairs = _pairs_in_lists(
        _item_lists(skew_join(items, large_baskets, "basket", "left_anti"), "basket")
    )
    if not large_baskets.isEmpty():
        hashed = skew_join(items, large_baskets, "basket").withColumn(
            "block", F.expr("pmod(hash(item), blocks)")
        )
        pairs = pairs.union(
            _pairs_across_blocks(
                materialize(_item_lists(hashed, "basket", "blocks", "block"), "blocks")
            )
        )
    return group_count(pairs, "first", "second")


def frequent_itemsets(items: DataFrame, min_count: int, max_size: int) -> DataFrame:
    """Return each sorted ``itemset`` of 2 to ``max_size`` items with support count ``n`` >= ``min_count``.

    Itemsets grow one item at a time, using only items that also form a frequent itemset with their prefix.
    Infrequent items are pruned before baskets are aggregated, so no basket exceeds ``len(items) / min_count``
    items. MLlib's FP-growth has no size limit and would enumerate every subset of a long frequent itemset.
    """
    frequent_items = materialize(
        group_count(items, "item").filter(f"n >= {min_count}").select("item"),
        "common-items",
    )
    baskets = _item_lists(
        skew_join(items, frequent_items, "item", "left_semi"), "basket"
    ).filter("size(items) > 1")
    candidates = materialize(group_count(baskets, "items"), "baskets").withColumn(
        "prefix", F.expr("slice(items, 1, 0)")
    )
    levels = []
    for _ in range(max_size - 1):
        if levels:
            extensions = _item_lists(levels[-1], "prefix").toDF("prefix", "followers")
            candidates = skew_join(candidates, extensions, "prefix").withColumn(
                "items", F.array_intersect("items", "followers")
            )
            candidates = _extend_prefixes(candidates)
        else:
            candidates = unnest_evenly(
                candidates, _extend_prefixes, f"size(items) > {BLOCK_ITEMS}", "prefix"
            )
        grouped = candidates.selectExpr(
            "prefix", "explode(items) AS item", "n"
        ).groupBy("prefix", "item")
        levels.append(
            materialize(
                grouped.agg(F.expr("sum(n) AS n")).filter(f"n >= {min_count}"),
                "itemsets",
            )
        )
    return reduce(DataFrame.union, levels).selectExpr(
        "concat(prefix, array(item)) AS itemset", "n"
    )


def _item_lists(items: DataFrame, *keys: str) -> DataFrame:
    return items.groupBy(*keys).agg(F.expr("sort_array(collect_list(item)) AS items"))


def _extend_prefixes(rows: DataFrame) -> DataFrame:
    """Emit a row for each item except the last, appending it to ``prefix`` and keeping the items after it."""
    exploded = rows.selectExpr("prefix", "items", "n", "posexplode(items)").filter(
        "pos + 1 < size(items)"
    )
    return exploded.selectExpr(
        "concat(prefix, array(col)) AS prefix",
        "slice(items, pos + 2, size(items)) AS items",
        "n",
    )


def _pairs_in_lists(item_lists: DataFrame) -> DataFrame:
    exploded = item_lists.selectExpr("items", "posexplode(items) AS (pos, first)")
    return exploded.selectExpr(
        "first", "explode(slice(items, pos + 2, size(items))) AS second"
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    join_keys = ["basket", "low", "high"]
    num_partitions = shuffle_partitions(blocks.sparkSession)
    low_blocks = blocks.selectExpr(
        "basket",
        "block AS low",
        "explode(sequence(block, blocks - 1)) AS high",
        "items AS lows",
    )
    high_blocks = blocks.selectExpr(
        "basket",
        "explode(sequence(0, block)) AS low",
        "block AS high",
        "items AS highs",
    )
    # Blocks are small but expensive to process, so set the partition count explicitly rather than by data size.
    block_pairs = low_blocks.repartition(num_partitions, *join_keys).join(
        high_blocks.hint("merge"), join_keys
    )
    pairs = block_pairs.selectExpr(
        "low < high AS apart", "highs", "explode(lows) AS a"
    ).selectExpr("apart", "a", "explode(highs) AS b")
    return pairs.filter("apart OR a < b").selectExpr(
        "least(a, b) AS first", "greatest(a, b) AS second"
    )
