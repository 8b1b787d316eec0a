"""Hot key detection and salted joins for skewed data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialyard.operators.sizing import fits_broadcast, shuffle_partitions
from trialyard.operators.sketches import heavy_hitters

# Keys at or below this row count are never worth salting.
HOT_ROWS_SETTING = "spark.trialyard.minHotKeyRows"
DEFAULT_HOT_ROWS = 10_000

# Key hashes from ``find_hot_keys``, or None if not yet computed.
HotKeys = Sequence[int] | None

# Caps the sketch size on very large clusters.
_MAX_SHARES = 10_000
_SALT = "_salt"


def num_salt_buckets(spark: SparkSession) -> int:
    """Return the salt bucket count per hot key. Hash partitioning needs several buckets per partition to balance."""
    return 4 * shuffle_partitions(spark)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> list[int]:
    """Return hashes of keys with over ``1 / num_partitions`` of the rows, using the shuffle partitions by default.

    Uses a single-pass sketch that shuffles no rows, and returns at most twice as many keys as partitions.
    Occasional false positives add a little overhead but do not affect results.
    """
    min_share, min_rows = _hot_key_thresholds(df.sparkSession, num_partitions)
    frequent_keys = heavy_hitters(
        df.select(F.xxhash64(*keys)).toDF("key"), "key", min_share, error=min_share / 3
    )
    return sorted(row.key for row in frequent_keys.filter(f"n > {min_rows}").collect())


def find_hot_keys_if_large(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Run ``find_hot_keys`` on a stored table, skipping the scan if the table is small enough to broadcast."""
    return [] if fits_broadcast(df) else find_hot_keys(df, keys)


def find_hot_join_keys(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[list[int], list[int]]:
    """Return hashes of the hot keys in a left join's output, split into left-heavy and right-heavy keys."""
    min_share, min_rows = _hot_key_thresholds(left.sparkSession)
    left_counts, right_counts = (df.groupBy(key).count() for df in (left, right))
    key_counts = (
        left_counts.toDF("key", "n_left")
        .join(right_counts.toDF("key", "n_right"), "key", "left")
        .fillna(1, "n_right")
    )
    output_rows = F.expr("double(n_left) * n_right")
    skewed_counts = key_counts.filter(
        (output_rows > min_rows)
        & (output_rows >= min_share * key_counts.agg(F.sum(output_rows)).scalar())
    )
    hot_keys = skewed_counts.selectExpr(
        "xxhash64(key) AS key", "n_left >= n_right AS on_left"
    ).collect()
    return sorted(row.key for row in hot_keys if row.on_left), sorted(
        row.key for row in hot_keys if not row.on_left
    )


def is_hot(keys: Sequence[str], hot: Sequence[int]) -> Column:
    """Return a predicate matching rows whose key hash is in ``hot``, as returned by ``find_hot_keys``."""
    return F.xxhash64(*keys).isin(list(hot))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates arbitrary join key skew in ``left``.

    A small ``right`` is broadcast, so ``left`` is not shuffled. Otherwise the rows of each hot key are
    salted across all partitions, and the matching rows in ``right`` are replicated for each salt. Adaptive query
    execution (AQE) is not a substitute: it skips skew handling when one side is an aggregate on the join key.

    Detecting hot keys requires a scan of the key columns of ``left``; pass ``hot`` if they are already known.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Cannot salt a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    if hot is None:
        hot = [] if fits_broadcast(right) else find_hot_keys(left, keys)
    if not hot:
        return left.join(right, keys, how)
    num_salts = F.when(
        is_hot(keys, hot), num_salt_buckets(left.sparkSession)
    ).otherwise(1)
    # The partition ID spreads out duplicate rows. Unlike a random salt, it is deterministic across task retries.
    salted_left = left.withColumn(
        _SALT, F.pmod(F.hash(F.spark_partition_id(), "*"), num_salts)
    )
    replicated_right = right.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_left.join(replicated_right, [*keys, _SALT], how).drop(_SALT)


def unnest_evenly(
    df: DataFrame,
    unnest: Callable[[DataFrame], DataFrame],
    large_row_predicate: str,
    key: str,
) -> DataFrame:
    """Apply ``unnest`` and repartition the output of large rows, so a later explode does not create stragglers.

    Output from rows matching the SQL condition ``large_row_predicate``, which must never be null, is repartitioned by
    ``key``. The other rows are not shuffled.
    """
    repartitioned = unnest(df.filter(large_row_predicate)).repartition(
        shuffle_partitions(df.sparkSession), key
    )
    return unnest(df.filter(f"NOT ({large_row_predicate})")).union(repartitioned)


def _hot_key_thresholds(
    spark: SparkSession, num_partitions: int | None = None
) -> tuple[float, int]:
    min_share = 1 / min(num_partitions or shuffle_partitions(spark), _MAX_SHARES)
    return min_share, int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
