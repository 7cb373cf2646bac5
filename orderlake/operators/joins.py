"""Lookup joins that tolerate heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, last, struct

BROADCAST_ENTRIES = 1_000_000


def broadcast_if_small(
    table: DataFrame, entries_per_row: Column | None = None
) -> DataFrame:
    """Count a materialized table of a few fixed-width columns and add a broadcast hint if it is small.

    A larger table is returned unchanged, for a shuffle join. If rows contain arrays, ``entries_per_row`` is their size.
    """
    total = (
        table.count()
        if entries_per_row is None
        else table.agg(F.sum(entries_per_row)).first()[0] or 0
    )
    return broadcast(table) if total <= BROADCAST_ENTRIES else table


def lookup(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that has few rows per key. Null keys never match.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. No join hint is set: Spark broadcasts the table
    if its measured size allows, and otherwise adaptive query execution (AQE) splits skewed partitions.
    AQE can only do so if both sides come directly from a shuffle and no downstream step relies on the join's
    partitioning, which rules out a plain join to a table that was just grouped by its key. A null-safe
    comparison hashes differently from a grouping, so this join always gets its own shuffles.

    Materialize a small aggregate of a large table before using it as a lookup table. Otherwise Spark only learns its
    size after shuffling ``df``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    table = table.dropna(subset=join_keys).withColumnsRenamed(aliases)
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(table, join_conditions, how).drop(*aliases.values())


def lookup_as_of(
    df: DataFrame, versions: DataFrame, on: str, day: str, valid_from: str
) -> DataFrame:
    """As-of join each row to the version of its key that was valid on ``day``, with nulls if there is none.

    A version is valid from its ``valid_from`` date (unbounded if null) until the next version starts.
    Versions are resolved once per key and day rather than per row and version, so the work for one key is
    bounded by the number of dates, regardless of its row count.
    """
    attributes = [name for name in versions.columns if name not in (on, valid_from)]
    probes = df.select(on, day).dropna().distinct()
    version_starts = versions.select(
        on, col(valid_from).alias(day), struct(*attributes).alias("_start")
    )
    is_probe = isnull("_start")
    running_window = (
        Window.partitionBy(on)
        .orderBy(day, is_probe)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    resolved_versions = (
        version_starts.unionByName(probes, allowMissingColumns=True)
        .withColumn("_version", last("_start", ignorenulls=True).over(running_window))
        .filter(is_probe)
        .select(on, day, "_version.*")
    )
    return lookup(df, resolved_versions, [on, day])
