"""A Parquet snapshot of the shop's raw data, used as input by the ``queries`` modules."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake.lake import Lake
from orderlake.plans.bronze import to_bronze_rows
from orderlake.plans.gold import StarSchema
from orderlake.plans.silver import get_current_orders, get_as_of_and_current_orders
from orderlake.plans.silver_store import build_silver
from orderlake.schemas import CSV_LINES_SCHEMA, EXPORT_SCHEMAS, export_schema
from orderlake.session import run_concurrently
from orderlake.sources.exports import empty_cells_to_null
from orderlake.sources.topics import FileTopic

ORDER_MESSAGES = "order_messages"
ITEM_MESSAGES = "item_messages"

# Query defaults: the initial load cutoff for jobs that run two loads, and the as-of date for reports.
FIRST_LOAD_END = datetime(2025, 7, 1)
REPORT_DATE = date(2025, 10, 1)


@dataclass(frozen=True)
class Snapshot:
    """A folder containing one ``<table>.parquet`` file or folder per topic, export and extract."""

    spark: SparkSession
    folder: str

    def topic(self, name: str = ORDER_MESSAGES) -> FileTopic:
        return FileTopic(self.spark, self._path(name))

    def messages(self, name: str = ORDER_MESSAGES) -> DataFrame:
        return self.topic(name).read()

    def bronze(self, name: str = ORDER_MESSAGES) -> DataFrame:
        """Read a topic's messages as bronze rows."""
        return to_bronze_rows(self.messages(name))

    def export(self, name: str) -> DataFrame:
        """Read an export or extract with its declared schema, converting empty strings to null."""
        return empty_cells_to_null(
            self.spark.read.schema(export_schema(name)).parquet(self._path(name))
        )

    def landed_lines(self) -> DataFrame:
        """Read the raw, unparsed lines of the customer CSV files."""
        return self.spark.read.schema(CSV_LINES_SCHEMA).parquet(
            self._path("customer_csv_lines")
        )

    def star(self, *order_fields: str) -> StarSchema:
        """Build the star schema without persisting silver, pruning orders to ``order_fields`` if given."""
        return StarSchema(get_current_orders(self.bronze(), *order_fields), self.export)

    def next_export(self, name: str) -> DataFrame:
        """Like :meth:`export`, but read ``raw_products_next`` in place of ``raw_products``."""
        return self.export("raw_products_next" if name == "raw_products" else name)

    def star_then_and_now(self, cutoff: datetime) -> list[StarSchema]:
        """Build two star schemas: one from messages timestamped before ``cutoff``, and one from all messages."""
        return [
            StarSchema(orders_df, self.export)
            for orders_df in get_as_of_and_current_orders(self.bronze(), cutoff)
        ]

    def stored_star(self, lake: Lake) -> StarSchema:
        """Write silver and the exports that gold depends on to the lake, then return the lake's star schema."""
        steps = [
            lambda: build_silver(self.bronze(), lake.silver_path),
            lambda: lake.exports.land_all(
                self.export, EXPORT_SCHEMAS.keys() - {"raw_orders"}
            ),
        ]
        run_concurrently(self.spark, steps)
        return lake.star()

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
