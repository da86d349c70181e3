"""Skew-aware window functions.

A standard window sends all rows of a key to one task. Here each hot key is range-partitioned into
ordered slices. The window runs within each slice, and a second window over one summary row per slice
adds the contribution of the other slices. The result matches a standard window, and so does the query
plan when there are no hot keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillhouse.operators.skew import find_hot_keys
from tillhouse.scratch import materialize

# Slice ID column. Within a key, it either increases with the sort order or is null for every row.
SLICE = "_slice"

Order = Sequence[Column | str]


class WindowFunction(Protocol):
    """A window function that can be computed per slice and then combined."""

    def inside(self, window: WindowSpec, order: Order) -> Column:
        """Return the partial result within the row's own slice."""

    def summary(self, order: Order) -> Column:
        """Return the per-slice aggregate that the other slices depend on."""

    def outside(self, summary: Column, window: WindowSpec) -> Column:
        """Return the contribution of the key's other slices, computed from their summaries."""

    def combine(self, inside: Column, outside: Column) -> Column:
        """Combine both partial results into the value over the whole key."""


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum up to and including the current row. The value must not be null."""

    value: Column

    def inside(self, window: WindowSpec, order: Order) -> Column:
        return F.sum(self.value).over(
            window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, order: Order) -> Column:
        return F.sum(self.value)

    def outside(self, summary: Column, window: WindowSpec) -> Column:
        return F.sum(summary).over(
            window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, inside: Column, outside: Column) -> Column:
        return inside + zeroifnull(outside)


@dataclass(frozen=True)
class PreviousValue:
    """The last non-null value before the current row."""

    value: Column

    _towards_row = staticmethod(asc)
    _nearest = staticmethod(max_by)

    def inside(self, window: WindowSpec, order: Order) -> Column:
        return self._carry(self.value, window, order)

    def summary(self, order: Order) -> Column:
        return self._nearest(self.value, when(self.value.isNotNull(), struct(*order)))

    def outside(self, summary: Column, window: WindowSpec) -> Column:
        return self._carry(summary, window, [SLICE])

    def combine(self, inside: Column, outside: Column) -> Column:
        return coalesce(inside, outside)

    def _carry(self, value: Column, window: WindowSpec, order: Order) -> Column:
        preceding_window = window.orderBy(*map(self._towards_row, order)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return last(value, ignorenulls=True).over(preceding_window)


class NextValue(PreviousValue):
    """The first non-null value after the current row."""

    _towards_row = staticmethod(desc)
    _nearest = staticmethod(min_by)


def row_number() -> RunningSum:
    """Return a window function for the 1-based row number within each key."""
    return RunningSum(lit(1))


def slice_by_range(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition all rows into slices of roughly equal size, regardless of value distribution.

    The result is materialized because Spark resamples range boundaries each time a plan runs.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(SLICE, spark_partition_id()), "slices"
    )


def slice_hot_keys(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Split the rows of hot keys into slices. All other rows get a null slice ID."""
    df = materialize(df)
    unsliced_df = df.withColumn(SLICE, lit(None).cast("int"))
    is_hot_key = find_hot_keys(df, keys)
    if is_hot_key is None:
        return unsliced_df
    return unsliced_df.filter(~is_hot_key).unionByName(
        slice_by_range(df.filter(is_hot_key), [*keys, *order])
    )


def apply_sliced_window(
    df: DataFrame, keys: Sequence[str], order: Order, /, **measures: WindowFunction
) -> DataFrame:
    """Add one column per measure to a sliced DataFrame, computed per key in ascending order.

    Keys must not be null. If ``keys`` is empty, the whole table is one window partition. The result keeps
    its slice IDs, so it can be filtered and passed to another window with the same ordering.
    """
    slice_window = Window.partitionBy(*keys, SLICE)
    key_window = Window.partitionBy(*keys)
    within_slice_df = df.withColumns(
        {
            f"_inside_{name}": m.inside(slice_window, order)
            for name, m in measures.items()
        }
    )
    cross_slice_df = (
        df.filter(col(SLICE).isNotNull())
        .groupBy(*keys, SLICE)
        .agg(*(m.summary(order).alias(name) for name, m in measures.items()))
        .withColumns(
            {
                f"_outside_{name}": m.outside(col(name), key_window)
                for name, m in measures.items()
            }
        )
        .drop(*measures)
    )
    measure_columns = [
        m.combine(col(f"_inside_{name}"), col(f"_outside_{name}")).alias(name)
        for name, m in measures.items()
    ]
    return within_slice_df.join(cross_slice_df, [*keys, SLICE], "left").select(
        *df.columns, *measure_columns
    )


def flag_changes(
    df: DataFrame, keys: Sequence[str], order: Order, tracked_columns: Sequence[str]
) -> DataFrame:
    """Slice the rows and add ``changed``, true for a key's first row and whenever a tracked column changes."""
    state = struct(*tracked_columns)
    lagged_df = apply_sliced_window(
        slice_hot_keys(df, keys, order), keys, order, _before=PreviousValue(state)
    )
    return lagged_df.withColumn("changed", ~state.eqNullSafe(col("_before"))).drop(
        "_before"
    )


def filter_changes(
    df: DataFrame, keys: Sequence[str], order: Order, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return the rows flagged by :func:`flag_changes`, with their slice IDs."""
    return (
        flag_changes(df, keys, order, tracked_columns).filter("changed").drop("changed")
    )
