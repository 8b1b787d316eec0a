"""Skew-aware outer, semi and anti joins for DataFrames of any size.

``hot`` is forwarded to ``skew_join``. Pass ``hot=()`` to skip hot key detection when the left keys are unique.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialyard.operators.sizing import fits_broadcast
from trialyard.operators.skew import HotKeys, find_hot_join_keys, is_hot, skew_join
from trialyard.storage.scratch import materialize


def key_set(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Return the distinct non-null values of ``column`` as ``output_col``."""
    return df.filter(F.isnotnull(column)).select(column).toDF(output_col).distinct()


def left_outer_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Left outer join on ``left_key`` = ``right_key``, handling skew on either side.

    The inputs must not share any column names. Hot keys are identified by their output row count, so a key that
    is only moderately frequent on both sides can be hot. The side with more rows for a hot key is salted.
    """
    columns = [*left.columns, *right.columns]
    keyed_right = right.filter(F.isnotnull(right_key)).withColumn(
        left_key, F.col(right_key)
    )
    if fits_broadcast(keyed_right):
        return left.join(keyed_right, left_key, "left").select(*columns)
    hot_left, hot_right = find_hot_join_keys(left, keyed_right, left_key)
    is_hot_right = is_hot([left_key], hot_right)
    left_joined = skew_join(
        left.filter(~is_hot_right),
        keyed_right.filter(~is_hot_right),
        left_key,
        "left",
        hot_left,
    )
    hot_right_joined = skew_join(
        keyed_right.filter(is_hot_right),
        left.filter(is_hot_right),
        left_key,
        "inner",
        hot_right,
    )
    return left_joined.select(*columns).union(hot_right_joined.select(*columns))


def anti_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    hot: HotKeys = None,
) -> DataFrame:
    """Return left rows with no matching right key. Null keys never match, so those rows are kept."""
    return _join_keys(
        left, key_set(right, right_key, left_key), "left_anti", hot
    ).select(*left.columns)


def semi_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    hot: HotKeys = None,
) -> DataFrame:
    """Return left rows with a matching right key. Multiple matches do not duplicate rows."""
    return _join_keys(
        left, key_set(right, right_key, left_key), "left_semi", hot
    ).select(*left.columns)


def flag_matches(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    flag_col: str,
    hot: HotKeys = None,
) -> DataFrame:
    """Add a non-null boolean ``flag_col`` to ``left`` indicating whether the row's key exists in ``right``."""
    flagged_keys = key_set(right, right_key, left_key).withColumn(flag_col, F.lit(True))
    return _join_keys(left, flagged_keys, "left", hot).select(
        *left.columns, F.isnotnull(flag_col).alias(flag_col)
    )


def not_in_table(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    hot: HotKeys = None,
) -> DataFrame:
    """Filter ``left`` using SQL's three-valued ``NOT IN`` semantics.

    Returns all rows if ``right`` is empty, none if it contains a null key, and otherwise the rows with an
    unmatched non-null key. Spark's built-in ``NOT IN`` broadcasts the right side regardless of size, so this
    determines the case from the right side's row and non-null key counts, and joins only in the last case.
    """
    num_rows, num_keys = right.agg(F.count("*"), F.count(right_key)).first()
    if num_rows == 0:
        return left
    if num_keys < num_rows:
        return left.filter("false")
    return anti_join(
        left.filter(F.isnotnull(left_key)), right, left_key, right_key, hot
    )


def _join_keys(left: DataFrame, keys: DataFrame, how: str, hot: HotKeys) -> DataFrame:
    if hot is None and not fits_broadcast(keys):
        # Spark often overestimates distinct keys. Their actual size may allow a broadcast and avoid shuffling ``left``.
        keys = materialize(keys, "keys")
    return skew_join(left, keys, keys.columns[0], how, hot)
