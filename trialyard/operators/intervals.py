"""Sweep-line counts of overlapping intervals. Both endpoints are inclusive."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialyard.operators.sizing import shuffle_partitions
from trialyard.operators.skew import find_hot_keys, is_hot, skew_join
from trialyard.storage.scratch import materialize

# A sweep sorts both endpoints of each row once per count, using far more memory than the shuffle size suggests.
ROWS_PER_SWEEP = 150_000


def count_open_intervals(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Count open intervals at each endpoint, without a self-join or expanding intervals into all their points.

    For each key and each ``point`` where an interval starts or ends, returns ``n_started``, ``n_ended`` and
    ``n_running`` (the number of intervals containing the point). There is at most one row per key and point.
    """
    endpoints = df.selectExpr(
        *keys, f"posexplode(array({start_col}, {end_col})) AS (is_end, point)"
    )
    point_counts = endpoints.groupBy(*keys, "point").agg(
        F.expr("sum(1 - is_end) AS n_started"), F.expr("sum(is_end) AS n_ended")
    )
    open_count = F.sum(F.expr("n_started - n_ended")).over(
        Window.partitionBy(*keys).orderBy("point")
    )
    return point_counts.withColumn("n_running", open_count + F.col("n_ended"))


def with_open_at_start(
    df: DataFrame, count_keys: Mapping[str, Sequence[str]], start_col: str, end_col: str
) -> DataFrame:
    """Deduplicate rows and add the number of intervals in the same group that contain each row's start.

    ``count_keys`` maps each output column to its grouping keys, which must include those of the first entry.
    Regular keys are counted with window functions after a single shuffle, with a partition count that scales with
    the row count. Hot keys too large for one task are aggregated to counts per point and joined back.
    """
    partition_keys = next(iter(count_keys.values()))
    intervals = materialize(df, "intervals")
    num_partitions = max(
        shuffle_partitions(df.sparkSession), 1 + intervals.count() // ROWS_PER_SWEEP
    )
    hot_keys = find_hot_keys(intervals, partition_keys, num_partitions)
    if not hot_keys:
        return _count_by_windows(
            intervals, count_keys, start_col, end_col, num_partitions
        )
    is_hot_key = is_hot(partition_keys, hot_keys)
    regular_counts = _count_by_windows(
        intervals.filter(~is_hot_key), count_keys, start_col, end_col, num_partitions
    )
    return regular_counts.unionByName(
        _count_by_points(intervals.filter(is_hot_key), count_keys, start_col, end_col)
    )


def _count_by_windows(
    df: DataFrame,
    count_keys: Mapping[str, Sequence[str]],
    start_col: str,
    end_col: str,
    num_partitions: int,
) -> DataFrame:
    # An explicit partition count stops adaptive query execution from coalescing the partitions.
    intervals = df.repartition(
        num_partitions, *next(iter(count_keys.values()))
    ).distinct()
    endpoints = intervals.selectExpr(
        "*", f"posexplode(array({start_col}, {end_col})) AS (is_end, point)"
    )
    net_change = F.sum(F.expr("1 - 2 * is_end"))
    open_counts = {
        name: net_change.over(Window.partitionBy(*keys).orderBy("point", "is_end"))
        for name, keys in count_keys.items()
    }
    return (
        endpoints.withColumns(open_counts).filter("is_end = 0").drop("is_end", "point")
    )


def _count_by_points(
    df: DataFrame, count_keys: Mapping[str, Sequence[str]], start_col: str, end_col: str
) -> DataFrame:
    intervals = result = materialize(df.distinct(), "intervals")
    for name, keys in count_keys.items():
        start_points = count_open_intervals(intervals, keys, start_col, end_col).filter(
            "n_started > 0"
        )
        join_keys = [*keys, start_col]
        open_counts = start_points.select(*keys, "point", "n_running").toDF(
            *join_keys, name
        )
        result = skew_join(
            result, open_counts, join_keys, hot=find_hot_keys(intervals, join_keys)
        )
    return result
