"""Exact aggregations that are cheaper than their built-in Spark equivalents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialyard.operators.counts import group_count


def distinct_cube(df: DataFrame, dimensions: Sequence[str], column: str) -> DataFrame:
    """Count rows (``n_rows``) and distinct non-null ``column`` values (``n_distinct``) over a cube of the dimensions.

    ``rolled_up`` is the grouping ID. A cube shuffles each distinct value once per grouping set. Values confined to
    one cell, like most IDs, have additive counts and are pre-aggregated, so only the rest need a distinct count.
    """
    value_counts = group_count(df, *dimensions, column)
    multi_cell_value = F.when(
        F.count("*").over(Window.partitionBy(column)) > 1, F.col(column)
    )
    pre_aggregated = (
        value_counts.withColumn("spanning", multi_cell_value)
        .groupBy(*dimensions, "spanning")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr(f"count_if(spanning IS NULL AND {column} IS NOT NULL) AS n_local"),
        )
    )
    return pre_aggregated.cube(*dimensions).agg(
        F.expr("int(grouping_id()) AS rolled_up"),
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(n_local) + count(DISTINCT spanning) AS n_distinct"),
    )


def distribution(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the row count ``n``, the ``mean`` and exact nearest-rank percentiles of ``column`` per key.

    Uses a histogram, so it suits low-cardinality columns such as durations in days.
    """
    key_window = Window.partitionBy(*keys)
    histogram = group_count(df, *keys, column).withColumns(
        {
            "up_to": F.sum("n").over(key_window.orderBy(column)),
            "total": F.sum("n").over(key_window),
        }
    )
    return histogram.groupBy(*keys).agg(
        F.expr("sum(n) AS n"),
        F.expr(f"sum(double({column}) * n) / sum(n) AS mean"),
        *(
            F.expr(
                f"min(if(up_to * 100 >= total * {percent}, {column}, NULL)) AS {name}"
            )
            for name, percent in percentiles.items()
        ),
    )
