"""Exact ranks and quantiles within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from orderlake.operators.running import (
    SLICE_COLUMN,
    with_range_slices,
    sum_before,
    sum_of_others,
    with_window_functions,
)


def value_ranks(df: DataFrame, group_by: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct non-null value, with ``rows_below``, ``rows_equal`` and ``group_rows``."""
    counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*group_by, value_col)
        .agg(count("*").alias("rows_equal"))
    )
    ranked = with_window_functions(
        with_range_slices(counts, group_by, [value_col]),
        group_by,
        [value_col],
        rows_below=sum_before("rows_equal"),
        rows_unequal=sum_of_others("rows_equal"),
    )
    return ranked.withColumn(
        "group_rows", col("rows_equal") + col("rows_unequal")
    ).drop(SLICE_COLUMN, "rows_unequal")


def exact_percentiles(
    df: DataFrame, group_by: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Return ``group_rows`` (n) per group and, for each named percentile p, the value at rank ceil(n * p / 100).

    Unlike Spark's built-in exact ``percentile``, this does not collect a group's values in one task's memory.
    """
    scaled_rank = (col("rows_below") + col("rows_equal")) * 100
    aggs = [
        F.min(
            when(scaled_rank >= col("group_rows") * percentile, col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return (
        value_ranks(df, group_by, value_col)
        .groupBy(*group_by)
        .agg(F.max("group_rows").alias("group_rows"), *aggs)
    )
