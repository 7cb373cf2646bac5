"""Change data capture (CDC): diff two snapshots of a keyed table and apply the changes."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when

from orderlake.functions.logic import all_of, first_matching_label


def diff_snapshots(
    old: DataFrame, new: DataFrame, key: str, ignore: Collection[str] = ()
) -> DataFrame:
    """Return one row per changed key, with ``change_type`` (``insert``, ``update``, ``delete``) and ``old``'s columns.

    Compares the columns of ``new``, except those in ``ignore``, using null-safe equality. Rows contain the new
    values, or the old ones for deletes and for columns missing from ``new``. Both inputs must have one row per key.
    """
    before, after = col("_old"), col("_new")
    joined = _pack_non_key_columns(old, key, "_old").join(
        _pack_non_key_columns(new, key, "_new"), key, "full"
    )
    equal = all_of(
        before[name].eqNullSafe(after[name])
        for name in new.columns
        if name != key and name not in ignore
    )
    change_type = first_matching_label(
        {"insert": before.isNull(), "delete": after.isNull(), "update": ~equal}
    )

    def resolve_value(name: str) -> Column:
        return (
            when(after.isNull(), before[name]).otherwise(after[name])
            if name in new.columns
            else before[name]
        )

    values = [resolve_value(name).alias(name) for name in old.columns if name != key]
    return joined.select(key, change_type.alias("change_type"), *values).filter(
        isnotnull("change_type")
    )


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return the snapshot with the inserts, updates and deletes in ``changes`` applied."""
    upserts = changes.filter(col("change_type") != "delete").drop("change_type")
    return snapshot.join(changes, key, "left_anti").unionByName(upserts)


def _pack_non_key_columns(df: DataFrame, key: str, struct_col: str) -> DataFrame:
    return df.select(
        key,
        struct(*(column for column in df.columns if column != key)).alias(struct_col),
    )
