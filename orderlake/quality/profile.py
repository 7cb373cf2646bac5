"""Column profiling for string-typed tables, used to configure checks and column sizes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from orderlake.operators.frames import prepend_literal_columns, union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts, length range and most frequent value per table and column.

    Each table is scanned once to count its values, and all metrics are derived from those counts.
    """
    unpivoted = union_all(
        prepend_literal_columns(_unpivot_columns(table), table_name=name)
        for name, table in tables.items()
    )
    value_counts = unpivoted.groupBy("table_name", "column_name", "value").agg(
        F.sum("rows").alias("rows")
    )
    row_count = col("rows")
    has_value = isnotnull("value")
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(~has_value, row_count)).alias("null_count"),
        count("value").alias("distinct_count"),
        F.min(length("value")).alias("min_length"),
        F.max(length("value")).alias("max_length"),
        F.min(when(has_value, struct(-row_count, "value")))["value"].alias("top_value"),
        F.max(when(has_value, row_count).otherwise(0)).alias("top_count"),
    )


def _unpivot_columns(table: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, adding a zero-count null row per column so that empty tables are still profiled."""
    unpivoted = table.unpivot([], table.columns, "column_name", "value").withColumn(
        "rows", lit(1)
    )
    one_row = table.sparkSession.range(1, numPartitions=1)
    return unpivoted.union(
        one_row.select(explode(lit(table.columns)), lit(None), lit(0))
    )
