"""Consecutive row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from orderlake.sources.scratch import materialize

_NUMBERS_PER_ROW = 4_096


def add_row_numbers(df: DataFrame, output_col: str, first: int = 0) -> DataFrame:
    """Add consecutive row numbers starting at ``first``, in the current partition and row order.

    Each task assigns local IDs, which are materialized so that a task retry cannot produce duplicates. The IDs are
    then offset by the row count of the preceding partitions, using a table with one row per partition.
    """
    id_cols = {"_task": spark_partition_id(), "_local": monotonically_increasing_id()}
    with_ids = materialize(df.withColumns(id_cols))
    partition_stats = with_ids.groupBy("_task").agg(
        count("*").alias("rows"), F.min("_local").alias("lowest")
    )
    rows_before = F.sum("rows").over(Window.orderBy("_task")) - col("rows")
    offsets = partition_stats.select(
        "_task", (rows_before - col("lowest") + first).alias("_shift")
    )
    row_number = (col("_local") + col("_shift")).alias(output_col)
    return with_ids.join(broadcast(offsets), "_task").select(row_number, *df.columns)


def add_ordered_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str, first: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``, in global sort order. Ties are broken arbitrarily.

    The input partition ID is the last range key, so even a very large set of tied rows is spread across tasks.
    """
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order_by, col("_origin")
    )
    return add_row_numbers(
        partitioned.sortWithinPartitions(*order_by).drop("_origin"), output_col, first
    )


def explode_sequence(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Explode each row into copies numbered from 1 to ``count_col``, dropping rows without a positive count.

    Long sequences are split into chunks and rebalanced across tasks before they are expanded.
    """
    chunk_starts = sequence(
        lit(1).cast("bigint"), col(count_col), lit(_NUMBERS_PER_ROW)
    )
    chunks = (
        df.filter(col(count_col) >= 1)
        .withColumn("_from", explode(chunk_starts))
        .hint("rebalance")
    )
    numbers = sequence(
        "_from", least(col("_from") + (_NUMBERS_PER_ROW - 1), col(count_col))
    )
    return chunks.withColumn(output_col, explode(numbers)).drop("_from")
