"""Window functions over groups of any size.

A standard window processes each group in one task. Here each group is split into ordered slices. The function runs
within each slice, then again over one summary row per slice to compute the contribution of the other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lag,
    lead,
    max_by,
    min_by,
    nullifzero,
    spark_partition_id,
    struct,
    zeroifnull,
)

from orderlake.functions.logic import any_of
from orderlake.functions.values import as_column
from orderlake.sources.scratch import materialize

SLICE_COLUMN = "_slice"

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowFunction:
    """A window function over ``value`` in the other rows of a group.

    ``over`` evaluates it over a window, ``summarise`` aggregates a slice's values given their sort key, and
    ``merge`` combines a row's within-slice result with the result from the other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(value: Column | str) -> WindowFunction:
    """Sum over the preceding rows; 0 for the first row."""
    return WindowFunction(
        as_column(value),
        over=lambda values, window: F.sum(values).over(
            window.rowsBetween(*_PRECEDING_ROWS)
        ),
        summarise=lambda values, _: F.sum(values),
        merge=_null_safe_add,
    )


def sum_of_others(value: Column | str) -> WindowFunction:
    """Sum a non-null value over all other rows in the group; 0 for a single-row group."""
    return WindowFunction(
        as_column(value),
        over=lambda values, window: nullifzero(
            F.sum(values).over(window.rowsBetween(*_ALL_ROWS)) - values
        ),
        summarise=lambda values, _: F.sum(values),
        merge=_null_safe_add,
    )


def max_before(value: Column | str) -> WindowFunction:
    """Take the maximum over the preceding rows; null for the first row."""
    return WindowFunction(
        as_column(value),
        over=lambda values, window: F.max(values).over(
            window.rowsBetween(*_PRECEDING_ROWS)
        ),
        summarise=lambda values, _: F.max(values),
        merge=greatest,
    )


def previous_row(*columns: str) -> WindowFunction:
    """Get the previous row's ``columns`` as a struct; null for the first row."""
    return WindowFunction(
        struct(*columns), lambda row, window: lag(row).over(window), max_by, coalesce
    )


def next_row(*columns: str) -> WindowFunction:
    """Get the next row's ``columns`` as a struct; null for the last row."""
    return WindowFunction(
        struct(*columns), lambda row, window: lead(row).over(window), min_by, coalesce
    )


def with_range_slices(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a :data:`SLICE_COLUMN` column that splits the rows into ranges of about one shuffle partition each.

    Spark resamples the range bounds on every execution, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
    )


def with_window_functions(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column | str = SLICE_COLUMN,
    **columns: WindowFunction,
) -> DataFrame:
    """Add a column for each named window function. ``order_by`` must be unique within a group.

    ``slice_by`` must be non-decreasing in that order. Use an expression whose slices are naturally bounded in size,
    such as a block of offsets, or use :func:`with_range_slices`. The input is read twice.
    """
    df = df.withColumn(
        "_part", struct(*group_by, as_column(slice_by).alias(SLICE_COLUMN))
    )
    within_slice = Window.partitionBy("_part").orderBy(*order_by)
    across_slices = Window.partitionBy(*(f"_part.{name}" for name in group_by)).orderBy(
        f"_part.{SLICE_COLUMN}"
    )

    local_cols = {}
    slice_aggs = []
    carry_cols = {}
    merged_cols = {}
    for name, function in columns.items():
        local_cols[name] = function.over(function.value, within_slice)
        slice_aggs.append(
            function.summarise(function.value, struct(*order_by)).alias(name)
        )
        carry_cols[f"_carried_{name}"] = function.over(col(name), across_slices)
        merged_cols[name] = function.merge(col(name), col(f"_carried_{name}"))

    slice_summaries = df.groupBy("_part").agg(*slice_aggs).withColumns(carry_cols)
    carries = slice_summaries.filter(any_of(map(isnotnull, carry_cols))).select(
        "_part", *carry_cols
    )
    return (
        df.withColumns(local_cols)
        .join(carries, "_part", "left")
        .withColumns(merged_cols)
        .drop("_part", *carry_cols)
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return zeroifnull(left) + zeroifnull(right)
