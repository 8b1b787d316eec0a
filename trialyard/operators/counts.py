"""Row counts and frequency rankings. Counts are stored in column ``n``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialyard.functions.values import is_missing
from trialyard.operators.ordered import OrderedGroups


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(column).distinct()


def count_rows(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return group_count(df)


def group_count(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows per key. Null and ``''`` are separate keys."""
    return df.groupBy(*keys).agg(F.expr("count(*) AS n"))


def missing_value_profile(df: DataFrame) -> DataFrame:
    """Return a single row with the number of null or NaN values in each column, keeping the column names."""
    return df.select(
        *(F.count_if(is_missing(name, dtype)) for name, dtype in df.dtypes)
    ).toDF(*df.columns)


def fill_missing_months(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Expand counts per ``month`` to all twelve months, filling missing months with 0.

    All columns other than ``month`` and ``by`` are treated as counts. Each group in ``by`` gets twelve rows;
    without ``by``, the result has twelve rows even if ``counts`` is empty.
    """
    count_cols = [name for name in counts.columns if name != "month" and name not in by]
    groups = counts.groupBy(*by).agg(
        F.map_from_entries(
            F.collect_list(F.struct("month", F.struct(*count_cols)))
        ).alias("by_month")
    )
    months = groups.selectExpr("*", "explode(sequence(1, 12)) AS month")
    return months.selectExpr(
        *by,
        "month",
        *(
            f"coalesce(try_element_at(by_month, month).{name}, 0) AS {name}"
            for name in count_cols
        ),
    )


def count_desc_order(key: str) -> list[Column]:
    """Return the sort order used by all rankings: count descending, then key ascending with nulls last."""
    return [F.desc("n"), F.asc_nulls_last(key)]


def sort_by_count(counts: DataFrame, key: str) -> DataFrame:
    """Sort keys by descending count."""
    return counts.orderBy(*count_desc_order(key))


def top_k(counts: DataFrame, key: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent keys. Each task emits only its local top ``k``."""
    return sort_by_count(counts, key).limit(k)


def limit_rows(
    df: DataFrame, n: int, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return up to ``n`` rows. The result is nondeterministic without ``order_by``."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def first_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int = 1,
    place: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in column ``place``.

    Spark limits each group to ``k`` rows per task before the shuffle, so large groups do not cause skew.
    """
    ranked = df.withColumn(
        place, F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    )
    return ranked.filter(f"{place} <= {k}")


def rank_all(counts: DataFrame, key: str) -> DataFrame:
    """Rank all keys by descending count, adding the rank ``place`` and the cumulative count ``n_so_far``."""
    ranking = OrderedGroups([], ["_rarity", "_unnamed", key])
    sortable = counts.selectExpr("*", "-n AS _rarity", f"{key} IS NULL AS _unnamed")
    ranked = ranking.with_running_sums(
        ranking.slice(sortable), place=F.lit(1), n_so_far=F.col("n")
    )
    return ranked.select(*counts.columns, "place", "n_so_far")


def most_frequent(key: str, count_col: str = "n") -> Column:
    """Return an aggregate expression for the key with the highest count, breaking ties by the smallest key."""
    return F.expr(f"min_by({key}, struct(-{count_col}, {key}))")
