"""Helpers for building and combining DataFrames, and for counting rows during a write."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def prepend_literal_columns(df: DataFrame, **literals: str) -> DataFrame:
    """Prepend literal columns, to identify the source of each row in a union."""
    return df.select(*(lit(value).alias(name) for name, value in literals.items()), "*")


def explode_rows(*rows: dict[str, Column]) -> Column:
    """Return a generator for ``select`` that expands each input row into one row per column-to-value mapping."""
    return inline(
        array(
            *(
                struct(*(value.alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literals, such as run metrics, without starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = array(*(struct(*map(lit, row)).cast(schema.toNullable()) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(records.cast(ArrayType(schema.toNullable())))
    )


class RowCounter:
    """Counts rows as they are written, so reporting the count needs no second job.

    The count is exact if there is no shuffle between the counter and the write. Upstream of a shuffle, rows
    recomputed after an executor failure are counted again, so such a count is only suitable for logging.
    """

    def __init__(self) -> None:
        self._observation = Observation()

    def attach(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with an observation that counts its rows during the first action."""
        return df.observe(self._observation, count(lit(1)).alias("rows"))

    @property
    def rows(self) -> int:
        """The row count, available once the first action has completed."""
        return self._observation.get["rows"]
