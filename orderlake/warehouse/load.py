"""Load the full star schema into a warehouse, enforcing its constraints."""

import hashlib
import logging
import posixpath
import uuid
from collections.abc import Iterable, Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, count, lit

from orderlake.functions.money import money_sum
from orderlake.operators.frames import create_literal_df, union_all
from orderlake.plans.gold import StarSchema
from orderlake.session import run_concurrently
from orderlake.sources.files import HadoopPath
from orderlake.sources.tables import Table
from orderlake.warehouse.constraints import with_refusal_reason
from orderlake.warehouse.definitions import TABLES, TableDefinition
from orderlake.warehouse.targets import StagedTable, Warehouse

log = logging.getLogger(__name__)

_AMOUNT_COLUMNS = {"fact_orders": "total_amount", "fact_order_items": "price"}


class StarLoad:
    """A load that builds and validates the six tables, quarantines rejected rows and publishes the rest.

    Rejections cascade to child rows. Validated rows are staged, so that checks see exactly what will be published.
    To resume an interrupted load, create another with the same ``load_id``; completed tables are skipped. It must be
    given the same star schema, because a lake target reuses each fully staged table unless its input files or rules
    have changed. ``rules`` defines additional rejection rules as ``{table_name: {reason: condition}}``.
    """

    def __init__(
        self,
        star: StarSchema,
        warehouse: Warehouse,
        quarantine_path: str,
        load_id: str | None = None,
        rules: Mapping[str, Mapping[str, Column]] | None = None,
    ) -> None:
        self._spark = star.orders.sparkSession
        self._star = star
        self._warehouse = warehouse
        self._quarantine_path = quarantine_path
        self._load_id = load_id or uuid.uuid4().hex
        self._is_named = bool(load_id)
        self._rules = rules or {}
        self._screened: dict[str, StagedTable] = {}
        self._written: dict[str, int] = {}

    def accepted(self, table: TableDefinition) -> DataFrame:
        """Return the valid rows that this load publishes to the table."""
        return self._screen(table).accepted

    def quarantine(self, table: TableDefinition) -> Table:
        """Return the quarantine table that stores the table's rejected rows with ``reason`` and ``table_name``."""
        return Table(self._spark, f"{self._quarantine_path}/{table.name}")

    def set_aside(self) -> None:
        """Quarantine the rejected rows of every table that has not been published yet."""
        pending = self._pending()
        self._screen_all(pending)
        run_concurrently(
            self._spark, [partial(self._set_aside, table) for table in pending]
        )

    def publish(self) -> dict[str, int]:
        """Publish pending tables, parents first, and return the row counts written by this instance per table."""
        self._warehouse.create_tables()
        self.set_aside()
        for name, row_count in self._warehouse.load(
            list(map(self._screen, self._pending())), self._load_id
        ):
            self._written[name] = row_count
            log.info("Load %s wrote %d rows to %s", self._load_id, row_count, name)
        return dict(self._written)

    def summary(self) -> DataFrame:
        """Return built, rejected and loaded row counts per table, plus fact amount totals. Call after publishing."""
        self._screen_all(TABLES.values())
        table_names = create_literal_df(
            self._spark, [(name,) for name in TABLES], "table_name string"
        )
        flagged_rows = union_all(self._marked_rows(table) for table in TABLES.values())
        load_order = array_position(lit(list(TABLES)), col("table_name")).cast("int")
        return (
            flagged_rows.unionByName(table_names, allowMissingColumns=True)
            .groupBy("table_name", load_order.alias("load_order"))
            .agg(
                count("built").alias("rows_built"),
                count("reason").alias("rows_refused"),
                count("loaded").alias("rows_loaded"),
                money_sum("amount").alias("amount_loaded"),
            )
        )

    def _pending(self) -> list[TableDefinition]:
        unwritten = [
            table for name, table in TABLES.items() if name not in self._written
        ]
        return [
            table
            for table in unwritten
            if not self._warehouse.has_load(table, self._load_id)
        ]

    def _screen(self, table: TableDefinition) -> StagedTable:
        if table.name not in self._screened:
            source_df = self._star.table(table.name)
            validated_df = with_refusal_reason(
                source_df, table, self._parent_keys, self._rules.get(table.name)
            )
            label = (
                self._draft_label(table, validated_df)
                if self._is_named and source_df.inputFiles()
                else None
            )
            self._screened[table.name] = self._warehouse.draft(
                table, validated_df, label
            )
        return self._screened[table.name]

    def _draft_label(self, table: TableDefinition, validated_df: DataFrame) -> str:
        """Build a staging label from the load ID and a hash of the rules and input files, including staged parents."""
        files = sorted(map(unquote, validated_df.inputFiles()))
        listings = [
            HadoopPath(self._spark, folder).listing()
            for folder in sorted(set(map(posixpath.dirname, files)))
        ]
        hash_input = repr((files, listings, self._rules.get(table.name)))
        return f"{self._load_id}-{hashlib.sha256(hash_input.encode()).hexdigest()}"

    def _screen_all(self, tables: Iterable[TableDefinition]) -> None:
        """Validate and stage tables concurrently. Only leaf tables are submitted, as each stages its parents first."""
        tables = [table for table in tables if table.name not in self._screened]
        parents = {column.parent for table in tables for column in table.foreign_keys}
        run_concurrently(
            self._spark,
            [
                partial(self._screen, table)
                for table in tables
                if table.name not in parents
            ],
        )

    def _parent_keys(self, parent: TableDefinition) -> DataFrame:
        if self._warehouse.has_load(parent, self._load_id):
            return self._warehouse.read(parent.name)
        return self.accepted(parent)

    def _set_aside(self, table: TableDefinition) -> None:
        rejected_df = self._screen(table).refused
        self.quarantine(table).overwrite(
            rejected_df.withColumn("table_name", lit(table.name)), self._load_id
        )

    def _marked_rows(self, table: TableDefinition) -> DataFrame:
        amount = (
            col(_AMOUNT_COLUMNS[table.name])
            if table.name in _AMOUNT_COLUMNS
            else lit(None).cast("double")
        )
        staged = self._screen(table)
        built_df = staged.accepted.unionByName(staged.refused, True).select(
            lit(True).alias("built"), "reason"
        )
        loaded_df = self._warehouse.read(table.name).select(
            lit(True).alias("loaded"), amount.alias("amount")
        )
        return built_df.unionByName(loaded_df, allowMissingColumns=True).withColumn(
            "table_name", lit(table.name)
        )
