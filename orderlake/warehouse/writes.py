"""Write modes for lake tables that populate default columns from the table definition."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from orderlake.functions.times import utc_now
from orderlake.operators.changes import apply_changes, diff_snapshots
from orderlake.operators.frames import RowCounter
from orderlake.operators.numbering import add_row_numbers
from orderlake.sources.scratch import materialize
from orderlake.sources.tables import Table
from orderlake.warehouse.definitions import ColumnDefault, TableDefinition

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class InsertCounts:
    """Row counts for an append: inserted, skipped because the key exists, or rejected by a constraint."""

    inserted: int
    skipped: int
    refused: int = 0


def replace(
    table: Table, definition: TableDefinition, df: DataFrame, load_id: str | None = None
) -> None:
    """Overwrite the entire table with ``df``."""
    table.overwrite(with_defaults(definition, df), load_id)


def with_defaults(definition: TableDefinition, df: DataFrame) -> DataFrame:
    """Add the load time and serial ids to the full contents of a table.

    The ids are unique but not consecutive: each task uses its own range, which avoids an extra pass over the data.
    """
    if definition.has_serial_key:
        df = df.select(
            (monotonically_increasing_id() + 1).alias(definition.primary_key), "*"
        )
    return _with_load_time(definition, df)


def append(
    table: Table, definition: TableDefinition, df: DataFrame, load_id: str | None = None
) -> None:
    """Append rows without checking constraints. Serial ids continue consecutively from the current maximum."""
    if definition.has_serial_key:
        key = definition.primary_key
        max_id = (
            table.read().agg(zeroifnull(F.max(key))).first()[0] if table.exists() else 0
        )
        df = add_row_numbers(df, key, first=max_id + 1)
    table.append(_with_load_time(definition, df), load_id)


def insert_new(
    table: Table, definition: TableDefinition, df: DataFrame
) -> InsertCounts:
    """Append only rows whose primary key is not already in the table, so reruns are idempotent."""
    input_counter = RowCounter()
    insert_counter = RowCounter()
    new_df = input_counter.attach(df)
    if table.exists():
        new_df = new_df.join(table.read(), definition.primary_key, "left_anti")
    append(table, definition, insert_counter.attach(new_df))
    counts = InsertCounts(insert_counter.rows, input_counter.rows - insert_counter.rows)
    log.info(
        "%s: %d rows inserted, %d skipped",
        definition.name,
        counts.inserted,
        counts.skipped,
    )
    return counts


def upsert(
    table: Table,
    definition: TableDefinition,
    df: DataFrame,
    ignore: Collection[str] = (),
) -> DataFrame:
    """Atomically insert new keys and update changed rows; existing keys missing from ``df`` are retained.

    A row has changed if any column not in ``ignore`` differs. Updated rows keep their original load time.
    Returns the key and ``merge_action`` of the inserted and updated rows.
    """
    key = definition.primary_key
    target_df = table.read()
    changes_df = diff_snapshots(target_df, df, key, ignore).filter(
        col("change_type") != "delete"
    )
    changes_df = materialize(
        changes_df.withColumns(
            {name: coalesce(name, utc_now()) for name in _load_time_columns(definition)}
        )
    )
    if not changes_df.isEmpty():
        table.overwrite(apply_changes(target_df, changes_df, key))
    action = when(col("change_type") == "insert", "inserted").otherwise("updated")
    return changes_df.select(key, action.alias("merge_action"))


def _load_time_columns(definition: TableDefinition) -> list[str]:
    return [
        column.name
        for column in definition.columns
        if column.default is ColumnDefault.LOAD_TIME
    ]


def _with_load_time(definition: TableDefinition, df: DataFrame) -> DataFrame:
    return df.withColumns({name: utc_now() for name in _load_time_columns(definition)})
