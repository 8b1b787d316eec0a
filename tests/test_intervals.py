"""Test that sweep-line interval counts are exact and partition sizes stay bounded."""

import random

from pyspark.sql import functions as F

from tests.support import row_multiset, create_df, settings
from trialyard.operators import intervals
from trialyard.operators.skew import HOT_ROWS_SETTING


def test_open_interval_counts_are_exact_with_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(intervals, "ROWS_PER_SWEEP", 100, raising=False)
    rng = random.Random(1)
    keys = [-1] * 200 + [rng.randrange(500) for _ in range(1800)]
    rows = [
        (n, key, begin := rng.randrange(50), begin + rng.randrange(20))
        for n, key in enumerate(keys)
    ]
    intervals_df = create_df(
        spark, "id int, key int, begin int, finish int", rows + rows[::50]
    )
    with settings(spark, {HOT_ROWS_SETTING: "100"}):
        counts_df = intervals.with_open_at_start(
            intervals_df, {"n": ["key"]}, "begin", "finish"
        )
        actual = counts_df.withColumn("task", F.spark_partition_id()).collect()
    expected = [
        (
            *row,
            sum(
                key == row[1] and start <= row[2] <= end for _, key, start, end in rows
            ),
        )
        for row in rows
    ]
    assert row_multiset(row[:-1] for row in actual) == row_multiset(expected)
    assert max(row_multiset(row[-1:] for row in actual).values()) <= 200
