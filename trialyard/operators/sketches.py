"""Sketch-based aggregations that trade a bounded error for a small memory footprint."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of per-partition sketches merged into each intermediate sketch before the final merge.
MERGE_FAN_IN = 256


def merge_bucket() -> Column:
    """Return a grouping column for a two-stage sketch merge, so no single task receives every partition's sketch."""
    return F.expr(f"spark_partition_id() div {MERGE_FAN_IN} AS lane")


def heavy_hitters(df: DataFrame, column: str, share: float, error: float) -> DataFrame:
    """Return the values in at least ``share`` of the rows, with their estimated count ``n`` and the exact ``total``.

    Scans the data once and shuffles only sketches. Counts are never underestimated, and are overestimated by at most
    ``error * total``, so values just below the threshold may be included. Keep ``error`` below ``share / 2``.
    """
    max_items_tracked = math.ceil(3 / error)
    buckets = df.select(column, merge_bucket()).groupBy("lane")
    sketches = buckets.agg(
        F.expr(f"approx_top_k_accumulate({column}, {max_items_tracked}) AS sketch"),
        F.expr("count(*) AS n"),
    )
    # Group by a constant to handle empty input: Spark raises an error when combining zero sketches.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {math.ceil(2 / share)}) AS leaders"
        ),
        F.expr("sum(n) AS total"),
    )
    candidates = merged.selectExpr(f"inline(leaders) AS ({column}, n)", "total")
    return candidates.filter(f"n >= total * {share!r}BD")
