"""Handle late-arriving customers by holding their orders for a later load instead of rejecting them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, isnotnull, isnull, lit, when

from orderlake.functions.times import date_of
from orderlake.operators.joins import lookup
from orderlake.sources.scratch import materialize
from orderlake.sources.tables import Table
from orderlake.warehouse.definitions import FACT_ORDERS
from orderlake.warehouse.writes import insert_new, upsert


def load_or_hold(
    orders: DataFrame, customers: DataFrame, fact_table: Table, holding_table: Table
) -> None:
    """Insert new orders whose customer is in ``customers``, and add unmatched new orders to ``holding_table``."""
    if holding_table.exists():
        orders = orders.unionByName(
            holding_table.read().join(orders, "order_id", "left_anti")
        )
    if fact_table.exists():
        orders = orders.join(fact_table.read(), "order_id", "left_anti")
    customer_keys = customers.select("customer_id", lit(True).alias("known")).distinct()
    _write_facts_and_held_orders(
        materialize(lookup(orders, customer_keys, "customer_id")),
        "known",
        fact_table,
        holding_table,
    )


def upsert_or_hold(
    orders: DataFrame, customers: DataFrame, fact_table: Table, holding_table: Table
) -> None:
    """Update orders that are already loaded, then handle new ones with :func:`load_or_hold`."""
    if fact_table.exists():
        orders = materialize(orders)
        updates = orders.join(fact_table.read(), "order_id", "left_semi")
        upsert(fact_table, FACT_ORDERS, updates, ignore=["ingestion_timestamp"])
    load_or_hold(orders, customers, fact_table, holding_table)


def release_held_orders(
    extracts: DataFrame, fact_table: Table, holding_table: Table
) -> DataFrame:
    """Load held orders whose customer appears in the extracts, and return the outcome for every held order."""
    first_extract_dates = extracts.groupBy("customer_id").agg(
        F.min("extract_date").alias("first_extract_date")
    )
    held_orders = materialize(
        lookup(holding_table.read(), first_extract_dates, "customer_id")
    )
    _write_facts_and_held_orders(
        held_orders, "first_extract_date", fact_table, holding_table
    )
    days_waited = datediff("first_extract_date", date_of("order_purchase_timestamp"))
    return held_orders.select(
        "order_id",
        "customer_id",
        when(isnull("first_extract_date"), "waiting")
        .otherwise("released")
        .alias("outcome"),
        "first_extract_date",
        when(days_waited < 0, 0).otherwise(days_waited).alias("days_waited"),
    )


def _write_facts_and_held_orders(
    orders: DataFrame, match_column: str, fact_table: Table, holding_table: Table
) -> None:
    """Write facts before held orders, so a failure in between loses nothing. A rerun skips orders already loaded."""
    insert_new(
        fact_table,
        FACT_ORDERS,
        orders.filter(isnotnull(match_column)).drop(match_column),
    )
    holding_table.overwrite(orders.filter(isnull(match_column)).drop(match_column))
