"""Lag, lead and running sums over groups that may be too large for one task.

A window function processes each group in a single task, so hot groups are first range-partitioned into slices.
The window runs within each slice, and one summary row per slice carries values across slice boundaries. The
shuffle partition count bounds the number of hot groups and boundaries, so the summaries can be broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trialyard.operators.skew import num_salt_buckets, find_hot_keys, is_hot
from trialyard.storage.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-aware window operations partitioned by ``keys`` and sorted ascending by ``order``.

    ``order`` must have no ties within a group. Call ``slice`` once, then pass the result to the other methods.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition hot groups into slices. Without keys, the whole DataFrame is one hot group."""
        if not self.keys:
            return _as_slices(df.repartitionByRange(*self.order))
        hot_keys = find_hot_keys(df, self.keys)
        if not hot_keys:
            return df
        is_hot_key = is_hot(self.keys, hot_keys)
        partitioned = df.filter(is_hot_key).repartitionByRange(
            num_salt_buckets(df.sparkSession), *self.keys, *self.order
        )
        return df.filter(~is_hot_key).unionByName(
            _as_slices(partitioned), allowMissingColumns=True
        )

    def with_previous(
        self, sliced: DataFrame, column: str, output_col: str
    ) -> DataFrame:
        """Add the lag of ``column`` as ``output_col`` (null in a group's first row). ``column`` must have no nulls."""
        return self._with_neighbour(sliced, column, output_col, F.lag, F.max_by)

    def with_next(self, sliced: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the lead of ``column`` as ``output_col`` (null in a group's last row). ``column`` must have no nulls."""
        return self._with_neighbour(sliced, column, output_col, F.lead, F.min_by)

    def with_running_sums(self, sliced: DataFrame, **amounts: Column) -> DataFrame:
        """Add a column per keyword argument with its running sum over the group, including the current row."""
        running_window = self._within_slice(sliced).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        partial_sums = sliced.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        if _SLICE not in sliced.columns:
            return partial_sums
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets = F.struct(
            *(
                F.sum(F.sum(amount)).over(preceding_slices).alias(name)
                for name, amount in amounts.items()
            )
        )
        totals = {
            name: F.expr(f"{name} + coalesce(_carry.{name}, 0)") for name in amounts
        }
        return (
            self._with_carry(partial_sums, sliced, offsets)
            .withColumns(totals)
            .drop("_carry")
        )

    def _within_slice(self, sliced: DataFrame) -> WindowSpec:
        keys = [*self.keys, _SLICE] if _SLICE in sliced.columns else self.keys
        return Window.partitionBy(*keys).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)

    def _with_neighbour(
        self, sliced: DataFrame, column: str, output_col: str, shift_fn, boundary_agg
    ) -> DataFrame:
        shifted = sliced.withColumn(
            output_col, shift_fn(column).over(self._within_slice(sliced))
        )
        if _SLICE not in sliced.columns:
            return shifted
        boundary_value = shift_fn(boundary_agg(column, F.struct(*self.order))).over(
            self._across_slices()
        )
        return (
            self._with_carry(shifted, sliced, boundary_value)
            .withColumn(output_col, F.coalesce(output_col, "_carry"))
            .drop("_carry")
        )

    def _with_carry(self, df: DataFrame, sliced: DataFrame, carry: Column) -> DataFrame:
        # Structs with null fields compare equal, which makes this join key null-safe.
        join_key = F.struct(*self.keys, _SLICE).alias("_which")
        summaries = (
            sliced.filter(F.isnotnull(_SLICE))
            .groupBy(*self.keys, _SLICE)
            .agg(carry.alias("_carry"))
        )
        carry_lookup = F.broadcast(summaries.select(join_key, "_carry"))
        return (
            df.select("*", join_key).join(carry_lookup, "_which", "left").drop("_which")
        )


def _as_slices(partitioned: DataFrame) -> DataFrame:
    # Range boundaries are nondeterministic, so materialize the slice IDs before they are used.
    return materialize(partitioned.withColumn(_SLICE, F.spark_partition_id()), "slices")
