"""Window functions over groups of any size.

Spark evaluates each window partition in a single task, which does not scale to hot keys or global
rankings. Here rows are range partitioned into even slices regardless of group boundaries. Windows run
within each slice, and the few groups that span slices are corrected with a carry from their other slices.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedmart.functions.arithmetic import isin_integers
from feedmart.scratch import materialize

_SLICE, _GROUP = "_slice", "_group"


@dataclass(frozen=True)
class WindowFunction(ABC):
    """A window function over ``value``, decomposed into four steps so it can be evaluated per slice."""

    value: Column

    @abstractmethod
    def within(self, row_window: WindowSpec) -> Column:
        """Compute a row's local result, treating its slice as the whole group."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Aggregate a slice into the summary needed by the other slices of its group."""

    @abstractmethod
    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute a slice's carry from the summaries of the other slices."""

    def combine(self, local_result: Column, carry: Column) -> Column:
        """Combine a row's local result with its slice's carry to get the final result."""
        return F.coalesce(local_result, carry)


class RunningSum(WindowFunction):
    """Cumulative sum of a non-null value, including the current row."""

    def within(self, row_window: WindowSpec) -> Column:
        return F.sum(self.value).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, local_result: Column, carry: Column) -> Column:
        return local_result + F.coalesce(carry, F.lit(0))


class PreviousValue(WindowFunction):
    """The last non-null value before the current row."""

    def within(self, row_window: WindowSpec) -> Column:
        return self.carry(self.value, row_window)

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.last(summary, ignorenulls=True).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )


class NextValue(WindowFunction):
    """The next row's value, like ``lead``. The value must be non-null."""

    def within(self, row_window: WindowSpec) -> Column:
        return self.carry(self.value, row_window)

    def summary(self, sort_key: Column) -> Column:
        return F.min_by(self.value, sort_key)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.lead(summary).over(slice_window)


def apply_window_functions(
    df: DataFrame,
    key: str | None,
    order_by: Sequence[str],
    *passes: Mapping[str, WindowFunction],
) -> DataFrame:
    """Add window columns per group, in ascending ``order_by`` order. A pass may use columns from earlier passes.

    ``key`` is a non-null integer column, or ``None`` to treat the table as one group. ``order_by`` must
    be unique within a group. The input is eagerly range partitioned and materialized, which reads it twice.
    """
    grouped = df.withColumn(_GROUP, F.col(key) if key else F.lit(0))
    sliced = materialize(
        grouped.repartitionByRange(_GROUP, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )

    # Collects only one row per shuffle partition.
    bounds = sorted(
        sliced.groupBy(_SLICE)
        .agg(F.min(_GROUP).alias("first"), F.max(_GROUP).alias("last"))
        .collect()
    )
    split_groups = {
        right["first"]
        for left, right in pairwise(bounds)
        if left["last"] == right["first"]
    }

    result = sliced.repartitionById(bounds[-1][_SLICE] + 1 if bounds else 1, _SLICE)
    summary_input = sliced
    for functions in passes:
        row_window = Window.partitionBy(_SLICE, _GROUP).orderBy(*order_by)
        result = result.withColumns(
            {name: func.within(row_window) for name, func in functions.items()}
        )
        if split_groups:
            result = _apply_slice_carries(
                result,
                summary_input.filter(isin_integers(_GROUP, split_groups)),
                order_by,
                functions,
            )
        summary_input = result
    return result.drop(_SLICE, _GROUP)


def _apply_slice_carries(
    df: DataFrame,
    split_groups_df: DataFrame,
    order_by: Sequence[str],
    functions: Mapping[str, WindowFunction],
) -> DataFrame:
    """Correct per-slice results with the carries from each group's other slices."""
    carry_columns = {name: f"_carried_{name}" for name in functions}
    sort_key = F.struct(*order_by)
    slice_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    carries = (
        split_groups_df.groupBy(_SLICE, _GROUP)
        .agg(
            *(
                func.summary(sort_key).alias(carry_columns[name])
                for name, func in functions.items()
            )
        )
        .withColumns(
            {
                carry_columns[name]: func.carry(
                    F.col(carry_columns[name]), slice_window
                )
                for name, func in functions.items()
            }
        )
    )
    # Only a slice's first and last groups can span slices, so there are at most two carry rows per slice.
    joined = df.join(F.broadcast(materialize(carries)), [_SLICE, _GROUP], "left")
    corrected = {
        name: func.combine(F.col(name), F.col(carry_columns[name]))
        for name, func in functions.items()
    }
    return joined.withColumns(corrected).drop(*carry_columns.values())
