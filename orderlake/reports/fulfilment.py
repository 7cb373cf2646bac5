"""Order fulfilment metrics by seller, region and shipping lane."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    struct,
    try_divide,
    when,
)

from orderlake.functions.money import money_sum, money_sum_or_zero
from orderlake.functions.times import date_of, days_between, hours_between, month_of
from orderlake.operators.joins import lookup
from orderlake.operators.quantiles import exact_percentiles
from orderlake.plans.gold import StarSchema
from orderlake.sources.scratch import materialize

_GRAMS_PER_KILOGRAM = 1_000


def delivery_days() -> Column:
    """Return fractional days from purchase to delivery, or null if either is missing or the duration is negative."""
    days = days_between("order_purchase_timestamp", "order_delivered_customer_date")
    return when(days >= 0, days)


def was_late() -> Column:
    """Return whether an order was delivered after its estimated delivery date, or null if either date is missing."""
    return date_of("order_delivered_customer_date") > date_of(
        "order_estimated_delivery_date"
    )


def seller_scorecard(star: StarSchema) -> DataFrame:
    """Compute each seller's line count, revenue, mean handling time, and total, canceled, delivered and late orders."""
    sales = star.fact_order_items.groupBy("seller_id", "order_id").agg(
        count("*").alias("line_count"), money_sum_or_zero("price").alias("revenue")
    )
    handling_hours = hours_between(
        "order_purchase_timestamp", "order_delivered_carrier_date"
    )
    totals = {
        "line_count": F.sum("line_count"),
        "revenue": money_sum_or_zero("revenue"),
        "orders": count("*"),
        "canceled_orders": count_if(col("order_status") == "canceled"),
        "delivered_orders": count("order_delivered_customer_date"),
        "late_orders": count_if(was_late()),
    }
    matched_sales = lookup(sales, star.orders, "order_id", "inner")
    seller_metrics = matched_sales.groupBy("seller_id").agg(
        *(total.alias(name) for name, total in totals.items()),
        avg(when(handling_hours >= 0, handling_hours)).alias("mean_handling_hours"),
    )
    return (
        star.dim_seller.select("seller_id", "seller_state")
        .join(seller_metrics, "seller_id", "left")
        .fillna(0, list(totals))
    )


def delivery_performance(star: StarSchema) -> DataFrame:
    """Compute delivered and late counts and mean, median and p90 delivery days per purchase month and customer state."""
    group_key = struct(
        month_of("order_purchase_timestamp").alias("month"), "customer_state"
    ).alias("cell")
    orders = star.orders_with("customer_state").select(
        group_key, delivery_days().alias("days"), was_late().alias("late")
    )
    delivered_orders = materialize(orders.filter(isnotnull("days")))
    totals = delivered_orders.groupBy("cell").agg(
        count("*").alias("delivered_orders"),
        count_if("late").alias("late_orders"),
        avg("days").alias("mean_days"),
    )
    percentiles = exact_percentiles(
        delivered_orders, ["cell"], "days", median_days=50, p90_days=90
    )
    return totals.join(percentiles, "cell").select(
        "cell.*", *totals.columns[1:], "median_days", "p90_days"
    )


def freight_lanes(star: StarSchema) -> DataFrame:
    """Compute total and per-kilogram freight cost for each lane from seller state to customer state.

    The per-kilogram cost only includes lines with a positive product weight.
    """
    lines = star.fact_order_items.filter(isnotnull("freight_value"))
    lines = lookup(
        lines, star.dim_seller.select("seller_id", "seller_state"), "seller_id"
    )
    weights = star.dim_product.filter(col("product_weight_g") > 0).select(
        "product_id", "product_weight_g"
    )
    lines = lookup(lines, weights, "product_id")
    shipments = lines.groupBy("order_id", "seller_state").agg(
        count("*").alias("line_count"),
        money_sum("freight_value").alias("freight"),
        F.sum("product_weight_g").alias("grams"),
        money_sum(when(isnotnull("product_weight_g"), col("freight_value"))).alias(
            "weighed_freight"
        ),
    )
    kilograms = F.sum("grams") / _GRAMS_PER_KILOGRAM
    return (
        lookup(shipments, star.orders_with("customer_state"), "order_id", "inner")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.sum("line_count").alias("line_count"),
            count("*").alias("orders"),
            money_sum("freight").alias("freight"),
            kilograms.alias("kilograms"),
            try_divide(money_sum("weighed_freight"), kilograms).alias("freight_per_kg"),
        )
    )
