"""Test that skew-aware operators match Spark's built-in operators and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import row_multiset, create_df, listed
from trialyard.operators import joins
from trialyard.operators.counts import fill_missing_months, rank_all
from trialyard.operators.ordered import OrderedGroups
from trialyard.operators.skew import (
    find_hot_join_keys,
    find_hot_keys,
    is_hot,
    skew_join,
    unnest_evenly,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where about a third of the rows have the key ``hot`` and another third have a null key."""
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", None, f"k{rng.randrange(90)}"]), i, rng.randrange(5))
        for i in range(900)
    ]
    return create_df(
        spark, "key string, at bigint, value bigint", rng.sample(rows, len(rows))
    )


@pytest.fixture
def lookup(spark):
    return create_df(
        spark,
        "key string, label string",
        [("hot", "a"), ("hot", "b"), ("k1", "c"), (None, "d"), ("x", "e")],
    )


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_detects_only_hot_keys(skewed):
    hot_df = skewed.filter(is_hot(["key"], find_hot_keys(skewed, ["key"])))
    assert {row.key for row in hot_df.collect()} == {"hot", None}
    assert (
        find_hot_keys(skewed, ["key", "at"])
        == find_hot_keys(skewed.limit(0), ["key"])
        == []
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_builtin_join(skewed, lookup, how):
    assert row_multiset(skew_join(skewed, lookup, "key", how)) == row_multiset(
        skewed.join(lookup, "key", how)
    )


def test_skew_join_rejects_full_outer_join(skewed, lookup):
    with pytest.raises(ValueError):
        skew_join(skewed, lookup, "key", "full")


def test_exact_duplicates_are_distributed_across_partitions(spark):
    duplicates_df = spark.range(0, 6400, numPartitions=32).selectExpr("'hot' AS key")
    lookup_df = create_df(spark, "key string, label string", [("hot", "a")])
    assert (
        largest_task_share(skew_join(duplicates_df.checkpoint(), lookup_df, "key"))
        < 0.5
    )


def test_right_side_hot_key_is_distributed_across_partitions(spark, skewed):
    left = create_df(
        spark,
        "name string",
        [(f"other{i}",) for i in range(40)] + [("hot",), (None,), ("k1",)],
    )
    joined_df = joins.left_outer_join(left, skewed, "name", "key")
    assert row_multiset(joined_df) == row_multiset(
        left.join(skewed, left.name == skewed.key, "left")
    )
    assert largest_task_share(joined_df) < 0.5


@pytest.mark.parametrize(
    "right, passing", [([], [None, "", "a"]), (["a", "a"], [""]), (["a", None], [])]
)
def test_not_in_uses_three_valued_logic(spark, right, passing):
    def create_keys_df(values):
        return create_df(spark, "key string", [(value,) for value in values])

    assert row_multiset(
        joins.not_in_table(
            create_keys_df([None, "", "a"]), create_keys_df(right), "key", "key"
        )
    ) == row_multiset(create_keys_df(passing))


def test_sliced_windows_match_builtin_window_functions(skewed):
    groups = OrderedGroups(["key"], ["at"])
    result_df = groups.with_previous(groups.slice(skewed), "value", "before")
    assert largest_task_share(result_df.filter("before IS NOT NULL")) < 1 / 3
    result_df = groups.with_running_sums(
        groups.with_next(result_df, "value", "after"), total=F.col("value")
    )
    window = Window.partitionBy("key").orderBy("at")
    expected_df = skewed.select(
        "*", *(window_fn("value").over(window) for window_fn in (F.lag, F.lead, F.sum))
    )
    assert row_multiset(
        result_df.select(*skewed.columns, "before", "after", "total")
    ) == row_multiset(expected_df)


def test_rank_all_breaks_ties_with_nulls_last(spark):
    counts_df = create_df(
        spark,
        "key string, n bigint",
        [(None, 2), ("b", 2), ("z", 5), ("", 2), ("a", 1)],
    )
    expected = [
        ("z", 5, 1, 5),
        ("", 2, 2, 7),
        ("b", 2, 3, 9),
        (None, 2, 4, 11),
        ("a", 1, 5, 12),
    ]
    assert row_multiset(rank_all(counts_df, "key")) == row_multiset(expected)


def test_fill_missing_months_sorts_and_preserves_counts(spark):
    months_df = fill_missing_months(
        create_df(spark, "month int, n bigint", [(12, 4), (2, 7)])
    )
    assert listed(months_df) == [
        (month, {2: 7, 12: 4}.get(month, 0)) for month in range(1, 13)
    ]


def test_hot_join_keys_are_detected_by_output_row_count(spark):
    left, right = (
        spark.range(5000).selectExpr(f"if(id < {n}, -1, id) AS k") for n in (200, 300)
    )
    assert find_hot_keys(left, ["k"]) == find_hot_keys(right, ["k"]) == []
    assert [len(keys) for keys in find_hot_join_keys(left, right, "k")] == [0, 1]


def test_large_array_is_exploded_across_partitions(spark):
    arrays_df = spark.range(0, 3, numPartitions=1).selectExpr(
        "id", "sequence(1, if(id = 0, 500, 2)) AS items"
    )
    explode_items = lambda df: df.select("id", F.explode("items").alias("item"))
    exploded_df = unnest_evenly(arrays_df, explode_items, "size(items) > 100", "item")
    assert row_multiset(exploded_df) == row_multiset(explode_items(arrays_df))
    assert (
        exploded_df.filter("id = 0").select(F.spark_partition_id()).distinct().count()
        == 8
    )
