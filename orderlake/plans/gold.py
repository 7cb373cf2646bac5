"""Gold layer: a star schema of four dimensions and two fact tables, built from silver orders and the exports."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    dayofweek,
    isnotnull,
    month,
    quarter,
    year,
)

from orderlake.functions.money import money_sum
from orderlake.functions.times import date_of
from orderlake.functions.values import read_number
from orderlake.operators.dedup import smallest_per_key
from orderlake.operators.joins import lookup
from orderlake.plans.silver import LINE_COLUMNS, cast_line_numeric_columns
from orderlake.schemas import CATEGORY_COLUMNS, ORDER_COLUMNS, PRODUCT_MEASURES
from orderlake.sources.exports import ExportReader

_SUNDAY, _SATURDAY = 1, 7


class StarSchema:
    """The gold tables built from silver orders, before any rows are rejected on load. Each plan is built lazily."""

    def __init__(self, orders: DataFrame, export: ExportReader) -> None:
        self.orders = orders
        self.export = export

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dim_customer(self.export("raw_customers"))

    @cached_property
    def dim_product(self) -> DataFrame:
        return dim_product(self.export("raw_products"), self.export("raw_categories"))

    @cached_property
    def dim_seller(self) -> DataFrame:
        return dim_seller(self.export("raw_sellers"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.orders)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return fact_orders(self.orders, self.fact_order_items)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return fact_order_items(self.export("raw_order_items"))

    def table(self, name: str) -> DataFrame:
        """Return the DataFrame for the named warehouse table."""
        return getattr(self, name)

    def orders_with(self, *attributes: str) -> DataFrame:
        """The silver orders with columns of the customer dimension, which are null for an unknown customer."""
        return lookup(
            self.orders,
            self.dim_customer.select("customer_id", *attributes),
            "customer_id",
        )


def to_customer_rows(customers: DataFrame) -> DataFrame:
    """Map a customer export or extract to the dimension's column names and drop rows with a null ID."""
    renamed = customers.withColumnRenamed(
        "customer_zip_code_prefix", "customer_zip_code"
    )
    return renamed.filter(isnotnull("customer_id"))


def dim_customer(customers: DataFrame) -> DataFrame:
    """Build the customer dimension, deduplicated to the smallest row per ``customer_id``."""
    return smallest_per_key(to_customer_rows(customers), ["customer_id"])


def dim_seller(sellers: DataFrame) -> DataFrame:
    """Build the seller dimension, deduplicated to the smallest row per ``seller_id``."""
    renamed = sellers.withColumnRenamed("seller_zip_code_prefix", "seller_zip_code")
    return smallest_per_key(renamed.filter(isnotnull("seller_id")), ["seller_id"])


def dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the product dimension: one row per product, with numeric measures and the English category name, if any.

    Translations are deduplicated to the smallest per category before the join, so duplicates cannot cause fan-out.
    """
    category_col, english_col = CATEGORY_COLUMNS
    translations = categories.groupBy(category_col).agg(
        F.min(english_col).alias(english_col)
    )
    typed_products = products.withColumns(
        {measure: read_number(measure) for measure in PRODUCT_MEASURES}
    )
    catalog = smallest_per_key(
        typed_products.filter(isnotnull("product_id")), ["product_id"]
    )
    return lookup(catalog, translations, category_col).select(
        "product_id", category_col, english_col, *PRODUCT_MEASURES
    )


def calendar_attributes(day: Column) -> dict[str, Column]:
    """Return the date dimension attributes of ``day``. Days of the week are numbered from 1 (Sunday)."""
    return {
        "year": year(day),
        "month": month(day),
        "day": dayofmonth(day),
        "quarter": quarter(day),
        "day_of_week": dayofweek(day),
        "is_weekend": dayofweek(day).isin(_SATURDAY, _SUNDAY),
    }


def dim_date(orders: DataFrame) -> DataFrame:
    """Build the date dimension with one row per purchase date. Dates without orders are omitted."""
    dates = (
        orders.select(date_of("order_purchase_timestamp").alias("date_id"))
        .dropna()
        .distinct()
    )
    return dates.withColumns(calendar_attributes(col("date_id")))


def fact_order_items(items: DataFrame) -> DataFrame:
    """Return every exported line item, with its line number and amounts cast to numeric types."""
    return cast_line_numeric_columns(items).select(*LINE_COLUMNS)


def order_totals(items: DataFrame) -> DataFrame:
    """Count the line items of each order and sum their parseable price and freight values."""
    return items.groupBy("order_id").agg(
        count("*").cast("int").alias("total_items"),
        money_sum("price").alias("total_amount"),
        money_sum("freight_value").alias("total_freight"),
    )


def fact_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Join each silver order to its totals, which are null if it has no line items.

    Both sides have one row per order, so the join cannot be skewed and reuses the shuffle from the aggregation.
    """
    totals = ("total_items", "total_amount", "total_freight")
    return orders.join(order_totals(items), "order_id", "left").select(
        *ORDER_COLUMNS, *totals, "ingestion_timestamp"
    )
