"""Deterministic deduplication by key.

``dropDuplicates`` keeps an arbitrary row. These operators define which row is kept, and because they are
aggregations, each task pre-aggregates before the shuffle, so a hot key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], rank_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``rank_by`` values for each key. The remaining columns break ties."""
    tiebreakers = [name for name in df.columns if name not in (*keys, *rank_by)]
    return _deduplicate_by_key(df, keys, F.max(struct(*rank_by, *tiebreakers)))


def smallest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the smallest row for each key, comparing columns from left to right with nulls last."""
    sort_fields = []
    for name in df.columns:
        if name not in keys:
            sort_fields += [isnull(name).alias(f"_no_{name}"), name]
    return _deduplicate_by_key(df, keys, F.min(struct(*sort_fields)))


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark plans a bounded ``row_number`` as a partial group limit before the shuffle, so each task emits at most
    ``limit`` rows per group. This applies up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000).
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    deduplicated = df.groupBy(*keys).agg(agg_expr.alias("_kept"))
    return deduplicated.select(
        *(name if name in keys else f"_kept.{name}" for name in df.columns)
    )
