"""Load targets for the star schema: a directory of lake tables or a relational database."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from orderlake.operators.frames import union_all
from orderlake.operators.joins import lookup
from orderlake.sources.database import Database
from orderlake.sources.files import HadoopPath
from orderlake.sources.scratch import materialize
from orderlake.sources.tables import Table
from orderlake.warehouse import ddl, writes
from orderlake.warehouse.constraints import with_refusal_reason
from orderlake.warehouse.definitions import TABLES, TableDefinition

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedTable:
    """Validated rows that are staged but unpublished. Lake targets also set the accepted rows' directory and count."""

    table: TableDefinition
    accepted: DataFrame
    refused: DataFrame
    folder: str | None = None
    accepted_count: int | None = None


class Warehouse(Protocol):
    """The interface that a load target must implement."""

    def create_tables(self) -> list[str]:
        """Create any missing tables and return their names."""

    def table_names(self) -> list[str]:
        """Return the sorted names of the existing tables."""

    def read(self, name: str) -> DataFrame:
        """Read the stored rows of a table."""

    def draft(
        self, table: TableDefinition, validated_df: DataFrame, label: str | None = None
    ) -> StagedTable:
        """Stage rows without exposing them to readers. Rejected rows have a non-null ``reason``.

        The same ``label`` must identify the same rows, so data already staged under it may be reused.
        """

    def load(
        self, staged_tables: Sequence[StagedTable], load_id: str
    ) -> Iterator[tuple[str, int]]:
        """Replace each table's contents with its accepted rows, yielding its name and the number of rows written."""

    def has_load(self, table: TableDefinition, load_id: str) -> bool:
        """Return whether the given load is known to have completed for this table."""


@dataclass(frozen=True)
class LakeWarehouse:
    """A warehouse with one Parquet table per subdirectory. Atomic overwrites handle reruns and status changes.

    If ``namespace`` is set, each table also has a permanent view of the same name there, updated on every load. Any
    session that shares the catalog can then query it in plain SQL.
    """

    spark: SparkSession
    path: str
    namespace: str | None = None

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}")

    def create_tables(self) -> list[str]:
        created = [
            name
            for name, definition in TABLES.items()
            if self.table(name).create(definition.schema)
        ]
        for name in TABLES:
            self._publish_name(name)
        return created

    def table_names(self) -> list[str]:
        return [
            name
            for name in HadoopPath(self.spark, self.path).names()
            if self.table(name).exists()
        ]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def draft(
        self, table: TableDefinition, validated_df: DataFrame, label: str | None = None
    ) -> StagedTable:
        """Write the rows once in their final form, so publishing only has to point the table at their directory."""
        with_defaults_df = writes.with_defaults(table, validated_df)
        staged = self.table(table.name).stage(with_defaults_df, isnull("reason"), label)
        accepted_df, rejected_df = (
            df.select(*validated_df.columns) for df in (staged.chosen, staged.others)
        )
        return StagedTable(
            table,
            accepted_df.drop("reason"),
            rejected_df,
            staged.folder,
            staged.chosen_count,
        )

    def load(
        self, staged_tables: Sequence[StagedTable], load_id: str
    ) -> Iterator[tuple[str, int]]:
        for staged in staged_tables:
            self.table(staged.table.name).publish(staged.folder, load_id)
            self._publish_name(staged.table.name)
            yield staged.table.name, staged.accepted_count

    def has_load(self, table: TableDefinition, load_id: str) -> bool:
        return self.table(table.name).last_written_as(load_id)

    def remove_superseded(self) -> list[str]:
        """Apply :meth:`Table.remove_superseded` to every table."""
        return [
            folder for name in TABLES for folder in self.table(name).remove_superseded()
        ]

    def _publish_name(self, name: str) -> None:
        """Create or update the table's catalog view if a namespace is set.

        A view is altered atomically and, unlike a table's location, is not cached by the sessions that read it.
        """
        if self.namespace:
            namespace = ".".join(
                f"`{part.replace('`', '``')}`" for part in self.namespace.split(".")
            )
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
            command = (
                "ALTER"
                if self.spark.catalog.tableExists(f"{namespace}.{name}")
                else "CREATE"
            )
            self.spark.sql(
                f"{command} VIEW {namespace}.{name} AS {self.table(name).as_sql()}"
            )


@dataclass(frozen=True)
class DatabaseWarehouse:
    """A warehouse backed by a relational database that enforces the table constraints.

    Writing directly from Spark would commit per task, and a retried task would conflict with rows it already wrote.
    Instead, tasks write to staging tables, and the database moves each row into the target table exactly once.
    """

    database: Database

    def create_tables(self) -> list[str]:
        existing = self.table_names()
        missing = [name for name in TABLES if name not in existing]
        for name in missing:
            self.database.execute(
                ddl.create_table(TABLES[name], self.database.is_derby)
            )
        return missing

    def table_names(self) -> list[str]:
        return [name for name in self.database.table_names() if name in TABLES]

    def read(self, name: str) -> DataFrame:
        return self.database.read(
            name, TABLES[name].schema.names, TABLES[name].primary_key
        )

    def draft(
        self, table: TableDefinition, validated_df: DataFrame, label: str | None = None
    ) -> StagedTable:
        staged_df = materialize(validated_df)
        return StagedTable(
            table,
            staged_df.filter(isnull("reason")).drop("reason"),
            staged_df.filter(isnotnull("reason")),
        )

    def load(
        self, staged_tables: Sequence[StagedTable], load_id: str
    ) -> Iterator[tuple[str, int]]:
        """Compute changes in Spark and apply them to all tables in one transaction, leaving other rows untouched.

        Upserts run on parent tables first, then deletes run on child tables first, so the constraints hold throughout.
        """
        is_derby = self.database.is_derby
        merge_statements = []
        delete_statements = []
        row_counts = {}
        with ExitStack() as exit_stack:
            for staged in staged_tables:
                table = staged.table
                upserts, deletes = map(
                    materialize,
                    _compute_changes(table, self.read(table.name), staged.accepted),
                )
                row_counts[table.name] = upserts.count()
                if row_counts[table.name]:
                    merge_statements += ddl.merge_from(
                        table, self._deliver(table, upserts, exit_stack), is_derby
                    )
                if not deletes.isEmpty():
                    delete_statements.append(
                        ddl.delete_keys_of(
                            table, self._deliver(table, deletes, exit_stack)
                        )
                    )
            self.database.execute(*merge_statements, *reversed(delete_statements))
        yield from row_counts.items()

    def has_load(self, table: TableDefinition, load_id: str) -> bool:
        """Always return False. Loads are idempotent, so they are not recorded."""
        return False

    def append(self, table: TableDefinition, df: DataFrame) -> writes.InsertCounts:
        """Insert valid rows whose keys are not yet in the table, and return inserted, skipped and rejected counts."""
        staged = self.draft(
            table, with_refusal_reason(df, table, lambda parent: self.read(parent.name))
        )
        with self._staged(
            staged.accepted.select(*(column.name for column in table.supplied))
        ) as staging_table:
            inserted = self.database.execute(
                ddl.insert_staged(table, staging_table, self.database.is_derby)
            )
        counts = writes.InsertCounts(
            inserted, staged.accepted.count() - inserted, staged.refused.count()
        )
        log.info("%s: %s", table.name, counts)
        return counts

    def _staged(self, df: DataFrame) -> AbstractContextManager[str]:
        return self.database.staged(
            materialize(df.withColumn(ddl.STAGED_ROW_ID, monotonically_increasing_id()))
        )

    def _deliver(
        self, table: TableDefinition, df: DataFrame, exit_stack: ExitStack
    ) -> str:
        """Write each row exactly once to a work table with the target table's column types, and return its name."""
        name = exit_stack.enter_context(self.database.work_table())
        with self._staged(df) as staging_table:
            self.database.execute(
                *ddl.fill_work_table(
                    table, df.columns, name, staging_table, self.database.is_derby
                )
            )
        return name


def register_views(warehouse: Warehouse) -> None:
    """Register each table's current contents as a temporary view of the same name for ``spark.sql``."""
    for name in warehouse.table_names():
        warehouse.read(name).createOrReplaceTempView(name)


def list_tables(warehouse: Warehouse) -> DataFrame:
    """List the warehouse tables with their column names and row counts, sorted by table name."""

    def describe_table(name: str) -> DataFrame:
        df = warehouse.read(name)
        metadata_columns = lit(name).alias("table_name"), lit(
            ",".join(df.columns)
        ).alias("column_names")
        return df.select(*metadata_columns, count("*").alias("row_count"))

    return union_all(map(describe_table, warehouse.table_names())).orderBy("table_name")


def _compute_changes(
    table: TableDefinition, target_df: DataFrame, source_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to upsert and the primary keys to delete, ignoring differences in ``ingestion_timestamp``.

    Rows with a serial key are matched by content only. If the count of identical rows changes, all copies are replaced.
    """
    key = table.primary_key
    columns = [column.name for column in table.supplied]
    content = struct(
        *(name for name in columns if name != "ingestion_timestamp")
    ).alias("content")
    target_df, source_df = materialize(
        target_df.select(key, content)
    ), source_df.select(*columns, content)
    if not table.has_serial_key:
        upserts = source_df.join(target_df, "content", "left_anti")
        deletes = target_df.join(source_df, key, "left_anti")
        return upserts.select(*columns), deletes.select(key)
    signed_df = source_df.select("content", lit(1).alias("sign")).union(
        target_df.select("content", lit(-1))
    )
    count_mismatches = (
        signed_df.groupBy("content")
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
        .select("content")
    )
    upserts, deletes = (
        lookup(df, count_mismatches, "content", "left_semi")
        for df in (source_df, target_df)
    )
    return upserts.select(*columns), deletes.select(key)
