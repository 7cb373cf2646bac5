"""Maintain slowly changing dimensions (SCD Types 1 and 2) from subsequent extracts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    lag,
    lead,
    lit,
    row_number,
    struct,
    unix_date,
)

from orderlake.functions.times import date_of
from orderlake.operators.changes import apply_changes, diff_snapshots
from orderlake.operators.dedup import smallest_per_key
from orderlake.operators.joins import lookup_as_of
from orderlake.plans.gold import to_customer_rows
from orderlake.sources.tables import Table

ADDRESS_COLUMNS = ("customer_zip_code", "customer_city", "customer_state")
CUSTOMER_ATTRIBUTES = ("customer_unique_id", *ADDRESS_COLUMNS)


def initialize_customer_dimension(table: Table, dim_customer: DataFrame) -> None:
    """Write the initial customer dimension in the schema expected by :func:`apply_customer_extracts`."""
    table.overwrite(
        dim_customer.withColumn("last_extract_date", lit(None).cast("date"))
    )


def apply_customer_extracts(table: Table, extracts: DataFrame) -> None:
    """Atomically upsert daily extracts into the dimension, keeping each customer's latest values (SCD Type 1).

    Existing and incoming rows are ranked together by latest extract date, with ties broken by smallest values.
    The merge is therefore idempotent and independent of how extracts are ordered or batched.
    """
    updates = to_customer_rows(extracts).withColumnRenamed(
        "extract_date", "last_extract_date"
    )
    age = (-unix_date("last_extract_date")).alias("age")
    candidates = table.read().unionByName(updates)
    ranked = candidates.select(
        "customer_id", age, *CUSTOMER_ATTRIBUTES, "last_extract_date"
    )
    table.overwrite(smallest_per_key(ranked, ["customer_id"]).drop("age"))


def customer_history(customers: DataFrame, extracts: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer history, with ``[valid_from, valid_to)`` intervals where null means unbounded.

    An extract creates a version only if an attribute changes. Rows are first deduplicated per customer and day,
    so the number of days bounds each window partition, even for skewed keys.
    """
    customer_rows = to_customer_rows(
        customers.unionByName(extracts, allowMissingColumns=True)
    )
    daily_rows = smallest_per_key(
        customer_rows.withColumnRenamed("extract_date", "valid_from"),
        ["customer_id", "valid_from"],
    )
    window = Window.partitionBy("customer_id").orderBy(asc_nulls_first("valid_from"))
    attributes = struct(*CUSTOMER_ATTRIBUTES)
    versions = daily_rows.withColumn(
        "changed", ~lag(attributes).over(window).eqNullSafe(attributes)
    ).filter("changed")
    valid_to = lead("valid_from").over(window)
    return versions.select(
        "customer_id",
        row_number().over(window).alias("version_no"),
        *CUSTOMER_ATTRIBUTES,
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def join_address_as_of_purchase(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Join each order to its customer's version and address as of the purchase date."""
    purchases = orders.select(
        "order_id",
        "customer_id",
        date_of("order_purchase_timestamp").alias("purchase_date"),
    )
    versions = history.select(
        "customer_id", "valid_from", "version_no", *ADDRESS_COLUMNS
    )
    return lookup_as_of(
        purchases, versions, "customer_id", "purchase_date", "valid_from"
    )


def apply_product_export(
    table: Table, new_dimension: DataFrame, change_set: Table
) -> None:
    """Diff a full rebuild against the stored product dimension, write the changes to ``change_set`` and apply them."""
    current_dimension = table.read()
    change_set.overwrite(diff_snapshots(current_dimension, new_dimension, "product_id"))
    table.overwrite(apply_changes(current_dimension, change_set.read(), "product_id"))
