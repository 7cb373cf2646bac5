"""Commands that create, load, validate and update the warehouse."""

from argparse import Namespace

from pyspark.sql import SparkSession

from orderlake.cli import options
from orderlake.lake import Lake
from orderlake.plans.gold import StarSchema, dim_customer, dim_product
from orderlake.plans.silver_store import read_silver
from orderlake.quality import gate
from orderlake.quality.checks import RowCount, summarize_checks
from orderlake.sources.tables import Table
from orderlake.warehouse import dimensions, late_customers
from orderlake.warehouse.load import StarLoad
from orderlake.warehouse.targets import list_tables, register_views


def create_tables(spark: SparkSession, args: Namespace) -> None:
    """Create any missing warehouse tables, then list all tables."""
    warehouse = options.warehouse(spark, args)
    warehouse.create_tables()
    list_tables(warehouse).show(truncate=False)


def gold(spark: SparkSession, args: Namespace) -> None:
    """Build the star schema from silver and the exports, and load it into the warehouse."""
    star = StarSchema(
        read_silver(spark, args.silver), options.exports(spark, args).read
    )
    StarLoad(
        star, options.warehouse(spark, args), args.quarantine, args.load_id
    ).publish()


def check(spark: SparkSession, args: Namespace) -> int:
    """Run the ten data quality checks on the warehouse. Exit with 1 if any fail."""
    warehouse = options.warehouse(spark, args)
    count_check = RowCount(args.min_rows, args.max_rows)
    results = gate.run_gold_checks(
        warehouse.read("fact_orders"),
        warehouse.read("dim_customer"),
        count_check,
        count_check,
    )
    report_table = Table(spark, args.output)
    failed_count = gate.save_report(results, report_table)
    report_table.read().show(truncate=False)
    summarize_checks(report_table.read()).orderBy("scope").show()
    return int(failed_count > 0)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query on the warehouse tables and write the result."""
    register_views(options.warehouse(spark, args))
    spark.sql(args.statement).write.parquet(args.output)


def update_customers(spark: SparkSession, args: Namespace) -> None:
    """Apply the landed customer extracts to the current customer dimension, and rebuild its history."""
    lake = Lake(spark, args.lake)
    raw_customers = lake.export("raw_customers")
    extracts = lake.export("raw_customer_deltas")
    if not lake.customers.exists():
        dimensions.initialize_customer_dimension(
            lake.customers, dim_customer(raw_customers)
        )
    dimensions.apply_customer_extracts(lake.customers, extracts)
    lake.customer_history.overwrite(
        dimensions.customer_history(raw_customers, extracts)
    )


def update_products(spark: SparkSession, args: Namespace) -> None:
    """Diff the next product export against the current product dimension, then record and apply the changes (CDC)."""
    lake = Lake(spark, args.lake)
    categories = lake.export("raw_categories")
    if not lake.products.exists():
        lake.products.overwrite(dim_product(lake.export("raw_products"), categories))
    incoming_products = dim_product(lake.export("raw_products_next"), categories)
    dimensions.apply_product_export(
        lake.products, incoming_products, lake.product_changes
    )


def update_orders(spark: SparkSession, args: Namespace) -> None:
    """Upsert silver into an order fact table, deferring orders whose customer is not yet in the dimension."""
    lake = Lake(spark, args.lake)
    orders = lake.star().fact_orders
    late_customers.upsert_or_hold(
        orders, lake.customers.read(), Table(spark, args.output), lake.waiting_orders
    )


COMMANDS = {
    create_tables: ("--warehouse", "--namespace"),
    gold: (
        "--silver",
        *options.CSV,
        "--warehouse",
        "--namespace",
        "--quarantine",
        "--load-id",
    ),
    check: ("--warehouse", "--output", *options.ROW_BOUNDS),
    sql: ("statement", "--warehouse", "--output"),
    update_customers: ("--lake",),
    update_products: ("--lake",),
    update_orders: ("--lake", "--output"),
}
