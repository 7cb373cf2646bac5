"""Queries that run the warehouse loads and constraint reports on a snapshot in a scratch lake."""

import uuid
from contextlib import AbstractContextManager, nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderlake.functions.times import date_of, timestamp_ntz_literal
from orderlake.lake import Lake
from orderlake.operators.joins import lookup
from orderlake.plans import gold
from orderlake.snapshot import FIRST_LOAD_END, Snapshot
from orderlake.sources.database import Database, embedded_database
from orderlake.sources.scratch import materialize
from orderlake.warehouse import dimensions, late_customers, preflight, writes
from orderlake.warehouse.definitions import (
    DIM_CUSTOMER,
    DIM_SELLER,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
)
from orderlake.warehouse.load import StarLoad
from orderlake.warehouse.targets import DatabaseWarehouse, LakeWarehouse, list_tables


def gold_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema from stored silver and CSV exports; count built, rejected and loaded rows per table."""
    lake = Lake.scratch(spark)
    load = StarLoad(
        Snapshot(spark, data_dir).stored_star(lake),
        lake.warehouse,
        lake.quarantine_path,
    )
    load.publish()
    return load.summary()


def gold_catalog_publish(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None = None,
    first_run: datetime = FIRST_LOAD_END,
) -> DataFrame:
    """Run two loads, remove superseded versions, then join lines, orders and dimensions read from the catalog.

    A unique namespace is generated if none is given.
    """
    snapshot = Snapshot(spark, data_dir)
    lake = Lake.scratch(spark)
    warehouse = LakeWarehouse(
        spark, lake.warehouse.path, namespace or f"gold_{uuid.uuid4().hex}"
    )
    initial_star, current_star = snapshot.star_then_and_now(first_run)
    for star in initial_star, gold.StarSchema(
        current_star.orders, snapshot.next_export
    ):
        StarLoad(star, warehouse, lake.quarantine_path).publish()
    warehouse.remove_superseded()

    def read_view(table_name: str) -> DataFrame:
        return spark.table(f"{warehouse.namespace}.{table_name}").drop("created_at")

    orders = read_view("fact_orders").withColumn(
        "date_id", date_of("order_purchase_timestamp")
    )
    lines = read_view("fact_order_items")
    orders_without_lines = orders.join(
        lines.select("order_id").distinct(), "order_id", "left_anti"
    )
    joined_df = lookup(lines, orders, "order_id").unionByName(
        orders_without_lines, allowMissingColumns=True
    )
    for dimension in "customer", "date", "product", "seller":
        joined_df = lookup(joined_df, read_view(f"dim_{dimension}"), f"{dimension}_id")
    return joined_df.select(
        *(
            "order_id",
            "item_sequence",
            "product_id",
            "seller_id",
            "price",
            "order_status",
            "total_amount",
        ),
        *(
            "customer_state",
            "date_id",
            "is_weekend",
            "product_category_name_english",
            "product_weight_g",
        ),
        "seller_state",
    )


def warehouse_database_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the customer dimension to a relational warehouse twice and return the stored rows."""
    customers = gold.dim_customer(Snapshot(spark, data_dir).export("raw_customers"))
    with _open_database(spark) as database:
        warehouse = DatabaseWarehouse(database)
        warehouse.create_tables()
        warehouse.append(DIM_CUSTOMER, customers)
        warehouse.append(DIM_CUSTOMER, customers)
        return materialize(warehouse.read("dim_customer").drop("created_at"))


def warehouse_serial_append(
    spark: SparkSession, data_dir: str, split_at: datetime = FIRST_LOAD_END
) -> DataFrame:
    """Return ``fact_order_items`` with serial IDs after loading orders purchased before ``split_at``, then the rest."""
    star = Snapshot(spark, data_dir).star("order_purchase_timestamp")
    table = Lake.scratch(spark).warehouse.table("fact_order_items")
    early_orders = star.orders.filter(
        col("order_purchase_timestamp") < timestamp_ntz_literal(split_at)
    )
    first_load = early_orders.select("order_id", lit(1).alias("load_no"))
    lines = materialize(
        lookup(star.fact_order_items, first_load, "order_id").fillna({"load_no": 2})
    )
    for load_no in (1, 2):
        writes.append(table, FACT_ORDER_ITEMS, lines.filter(col("load_no") == load_no))
    return table.read().select("id", "load_no", *star.fact_order_items.columns)


def gold_rerun_insert_new(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_LOAD_END
) -> DataFrame:
    """Return ``fact_orders`` after an initial load as of ``first_run`` and an insert-only rerun on current data."""
    snapshot = Snapshot(spark, data_dir)
    table = Lake.scratch(spark).warehouse.table("fact_orders")
    for run_no, star in enumerate(snapshot.star_then_and_now(first_run), start=1):
        writes.insert_new(
            table,
            FACT_ORDERS,
            star.fact_orders.withColumn("loaded_in_run", lit(run_no)),
        )
    return table.read().drop("ingestion_timestamp", "created_at")


def fact_orders_upsert(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_LOAD_END
) -> DataFrame:
    """Load ``fact_orders`` as of ``first_run``, upsert current data and return each order with its merge action."""
    snapshot = Snapshot(spark, data_dir)
    table = Lake.scratch(spark).warehouse.table("fact_orders")
    initial_star, current_star = snapshot.star_then_and_now(first_run)
    writes.replace(table, FACT_ORDERS, initial_star.fact_orders)
    merge_actions = writes.upsert(
        table, FACT_ORDERS, current_star.fact_orders, ignore=["ingestion_timestamp"]
    )
    orders = table.read().drop("ingestion_timestamp", "created_at")
    return orders.join(merge_actions, "order_id", "left").fillna(
        {"merge_action": "unchanged"}
    )


def fact_orders_late_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders that were held back for an unknown customer, and whether a later extract released them."""
    snapshot = Snapshot(spark, data_dir)
    lake = Lake.scratch(spark)
    fact_table = lake.warehouse.table("fact_orders")
    holding_table = lake.waiting_orders
    late_customers.load_or_hold(
        snapshot.star().orders,
        snapshot.export("raw_customers"),
        fact_table,
        holding_table,
    )
    return late_customers.release_held_orders(
        snapshot.export("raw_customer_deltas"), fact_table, holding_table
    )


def dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all daily extracts into the customer dimension and return the stored rows."""
    snapshot = Snapshot(spark, data_dir)
    table = Lake.scratch(spark).customers
    dimensions.initialize_customer_dimension(
        table, gold.dim_customer(snapshot.export("raw_customers"))
    )
    dimensions.apply_customer_extracts(table, snapshot.export("raw_customer_deltas"))
    return table.read()


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 customer history, with a validity interval for each version."""
    snapshot = Snapshot(spark, data_dir)
    table = Lake.scratch(spark).customer_history
    customers = snapshot.export("raw_customers")
    extracts = snapshot.export("raw_customer_deltas")
    table.overwrite(dimensions.customer_history(customers, extracts))
    return table.read()


def orders_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer's address as of the purchase date."""
    snapshot = Snapshot(spark, data_dir)
    history = dimensions.customer_history(
        snapshot.export("raw_customers"), snapshot.export("raw_customer_deltas")
    )
    return dimensions.join_address_as_of_purchase(snapshot.star().orders, history)


def dim_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the next full export to the product dimension and return the resulting inserts, updates and deletes."""
    snapshot = Snapshot(spark, data_dir)
    lake = Lake.scratch(spark)
    categories = snapshot.export("raw_categories")
    old_df, new_df = (
        gold.dim_product(snapshot.export(name), categories)
        for name in ("raw_products", "raw_products_next")
    )
    lake.products.overwrite(old_df)
    dimensions.apply_product_export(lake.products, new_df, lake.product_changes)
    return lake.product_changes.read()


def constraint_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate primary keys in the exports."""
    return preflight.check_primary_keys(Snapshot(spark, data_dir).export)


def constraint_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys in the fact tables, and whether the warehouse would reject them."""
    return preflight.foreign_keys(Snapshot(spark, data_dir).star())


def constraint_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report strings in the gold tables that exceed their warehouse column's maximum length."""
    return preflight.check_string_lengths(Snapshot(spark, data_dir).star())


def constraint_type_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report export values that become null when cast to warehouse types."""
    return preflight.check_type_conversions(Snapshot(spark, data_dir).export)


def _open_database(spark: SparkSession) -> AbstractContextManager[Database]:
    configured_database = Database.from_settings(spark)
    return (
        nullcontext(configured_database)
        if configured_database
        else embedded_database(spark)
    )
