"""The standard directory layout of a data lake under a single root."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans.bronze import read_bronze
from orderlake.plans.gold import StarSchema
from orderlake.plans.silver_store import read_silver
from orderlake.sources.exports import CsvExports
from orderlake.sources.scratch import scratch_path
from orderlake.sources.tables import Table
from orderlake.sources.topics import FileTopic
from orderlake.warehouse.targets import LakeWarehouse


@dataclass(frozen=True)
class Lake:
    """Resolves the path of every layer, so multi-stage pipelines only need the root directory."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in scratch storage, which is deleted when the application exits."""
        return cls(spark, scratch_path(spark, "lake"))

    @property
    def bronze_path(self) -> str:
        return f"{self.root}/bronze/orders"

    @property
    def bronze_progress_path(self) -> str:
        return f"{self.root}/bronze/progress"

    @property
    def silver_path(self) -> str:
        return f"{self.root}/silver/orders"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def exports(self) -> CsvExports:
        return CsvExports(self.spark, f"{self.root}/landing")

    @property
    def warehouse(self) -> LakeWarehouse:
        return LakeWarehouse(self.spark, f"{self.root}/gold")

    @property
    def customers(self) -> Table:
        """The current customer dimension, updated from the daily extracts."""
        return self.table("dimensions/customers")

    @property
    def customer_history(self) -> Table:
        return self.table("dimensions/customer_history")

    @property
    def products(self) -> Table:
        """The current product dimension, updated from full exports."""
        return self.table("dimensions/products")

    @property
    def product_changes(self) -> Table:
        return self.table("dimensions/product_changes")

    @property
    def waiting_orders(self) -> Table:
        """Orders quarantined until their late-arriving customer record is loaded."""
        return self.quarantine("waiting_orders")

    @property
    def check_report(self) -> Table:
        return self.table("quality/report")

    def topic(self, name: str) -> FileTopic:
        return FileTopic(self.spark, f"{self.root}/topics/{name}")

    def table(self, relative_path: str) -> Table:
        return Table(self.spark, f"{self.root}/{relative_path}")

    def quarantine(self, name: str) -> Table:
        return Table(self.spark, f"{self.quarantine_path}/{name}")

    def bronze(self) -> DataFrame:
        return read_bronze(self.spark, self.bronze_path)

    def export(self, name: str) -> DataFrame:
        return self.exports.read(name)

    def silver(self) -> DataFrame:
        return read_silver(self.spark, self.silver_path)

    def star(self) -> StarSchema:
        """Build the gold star schema from the silver table and the landed exports."""
        return StarSchema(self.silver(), self.export)
