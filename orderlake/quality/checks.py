"""Data quality checks that run as Spark aggregations and return their results as DataFrames."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from orderlake.operators.frames import prepend_literal_columns, explode_rows, union_all


@dataclass(frozen=True)
class NotNull:
    """Check that the column contains no nulls."""

    name: ClassVar[str] = "not_null"
    column: str

    def is_broken(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class InSet:
    """Check that every non-null value exactly matches an allowed value."""

    name: ClassVar[str] = "in_set"
    column: str
    allowed: tuple[str, ...]

    def is_broken(self) -> Column:
        return isnotnull(self.column) & ~col(self.column).isin(*self.allowed)


@dataclass(frozen=True)
class Unique:
    """Check that non-null values are unique. Every row with a duplicated value counts as unexpected."""

    name: ClassVar[str] = "unique"
    column: str


@dataclass(frozen=True)
class RowCount:
    """Check that the row count is between ``at_least`` and ``at_most``, inclusive."""

    name: ClassVar[str] = "row_count"
    column: ClassVar[str] = "table"
    at_least: int
    at_most: int | None = None

    @classmethod
    def around(cls, expected: int, tolerance: Fraction = Fraction(1, 10)) -> "RowCount":
        """Create a check that accepts row counts within a relative ``tolerance`` of ``expected``."""
        return cls(
            math.ceil(expected * (1 - tolerance)),
            math.floor(expected * (1 + tolerance)),
        )

    def allows(self, row_count: Column) -> Column:
        return (
            row_count >= self.at_least
            if self.at_most is None
            else row_count.between(self.at_least, self.at_most)
        )


Check = NotNull | InSet | Unique | RowCount


def run_checks(table_name: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with ``rows_checked``, ``unexpected_rows`` and ``success``, even for an empty table.

    The checks share one scan of just the checked columns; each ``Unique`` check after the first needs its own scan.
    """
    extra_unique_checks = [check for check in checks if isinstance(check, Unique)][1:]
    check_groups = [
        [check for check in checks if check not in extra_unique_checks],
        *([check] for check in extra_unique_checks),
    ]
    return prepend_literal_columns(
        union_all(_aggregate_check_metrics(df, group) for group in check_groups),
        table_name=table_name,
    )


def summarize_checks(report: DataFrame) -> DataFrame:
    """Count passed and failed checks per table and ``overall``, with an exit code for each scope."""
    failed_count = count_if(~col("success"))
    scoped_report = report.withColumn(
        "scope", explode(array("table_name", lit("overall")))
    )
    return scoped_report.groupBy("scope").agg(
        count("*").cast("int").alias("total_checks"),
        count_if("success").cast("int").alias("passed"),
        failed_count.cast("int").alias("failed"),
        (failed_count == 0).alias("success"),
        (failed_count > 0).cast("int").alias("exit_code"),
    )


def find_failing_values(
    table_name: str, df: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Return each value that fails a row-level check, with the count and fraction of rows that contain it."""
    failure_candidates = [
        {
            "check_name": lit(check.name),
            "column_name": lit(check.column),
            "failing_value": col(check.column).cast("string"),
            "suspect": (
                isnotnull(check.column)
                if isinstance(check, Unique)
                else check.is_broken()
            ),
        }
        for check in checks
        if not isinstance(check, RowCount)
    ]
    return (
        df.select(explode_rows(*failure_candidates))
        .filter("suspect")
        .groupBy(
            lit(table_name).alias("table_name"),
            "check_name",
            "column_name",
            "failing_value",
        )
        .agg(count("*").alias("row_count"))
        .filter((col("check_name") != Unique.name) | (col("row_count") > 1))
        .withColumn("row_share", col("row_count") / df.agg(count("*")).scalar())
    )


def _aggregate_check_metrics(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Aggregate in two stages: count per value of the ``Unique`` column, if any, then sum the partial counts."""
    group_keys = [check.column for check in checks if isinstance(check, Unique)]
    partial_aggs = [count("*").alias("_rows")]
    final_aggs = [zeroifnull(F.sum("_rows")).alias("_rows")]
    results = []
    for index, check in enumerate(checks):
        count_alias = f"_unexpected_{index}"
        unexpected_count = col(count_alias)
        success = col(count_alias) == 0
        if isinstance(check, RowCount):
            unexpected_count = lit(None).cast("bigint")
            success = check.allows(col("_rows"))
        elif isinstance(check, Unique):
            duplicate_count = when(
                isnotnull(check.column) & (col("_rows") > 1), col("_rows")
            )
            final_aggs.append(zeroifnull(F.sum(duplicate_count)).alias(count_alias))
        else:
            partial_aggs.append(count_if(check.is_broken()).alias(count_alias))
            final_aggs.append(zeroifnull(F.sum(count_alias)).alias(count_alias))
        results.append(
            {
                "check_name": lit(check.name),
                "column_name": lit(check.column),
                "rows_checked": col("_rows"),
                "unexpected_rows": unexpected_count,
                "success": success,
            }
        )
    return (
        df.groupBy(*group_keys)
        .agg(*partial_aggs)
        .agg(*final_aggs)
        .select(explode_rows(*results))
    )
