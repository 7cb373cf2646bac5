"""Booked revenue by day, region, category and product. Includes all orders regardless of status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    date_add,
    desc,
    explode,
    grouping,
    isnotnull,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from orderlake.functions.logic import first_matching_label
from orderlake.functions.money import money_sum, money_sum_or_zero
from orderlake.functions.times import date_of
from orderlake.operators.dedup import top_per_group
from orderlake.operators.joins import lookup
from orderlake.plans.gold import StarSchema, calendar_attributes

_DAYS_PER_WEEK = 7


def daily_revenue(star: StarSchema) -> DataFrame:
    """Aggregate orders, items, revenue and freight for each date with a purchase, with rolling 7-day revenue."""
    dated_orders_df = star.fact_orders.filter(isnotnull("order_purchase_timestamp"))
    daily_df = dated_orders_df.groupBy(
        date_of("order_purchase_timestamp").alias("date_id")
    ).agg(
        count("*").alias("orders"),
        zeroifnull(F.sum("total_items")).alias("item_count"),
        money_sum_or_zero("total_amount").alias("revenue"),
        money_sum_or_zero("total_freight").alias("freight"),
        try_divide(money_sum("total_amount"), count("total_amount")).alias(
            "mean_order_value"
        ),
    )
    # Explode each row to its own date and the next six for the rolling revenue sum. Daily metrics use only offset 0.
    daily_aggs = [
        F.max(when(col("days_on") == 0, col(name))).alias(name)
        for name in daily_df.columns[1:]
    ]
    rolling_df = (
        daily_df.withColumn(
            "days_on", explode(sequence(lit(0), lit(_DAYS_PER_WEEK - 1)))
        )
        .groupBy(date_add("date_id", "days_on").alias("date_id"))
        .agg(*daily_aggs, money_sum_or_zero("revenue").alias("revenue_7d"))
        .filter(isnotnull("orders"))
    )
    is_weekend = calendar_attributes(col("date_id"))["is_weekend"]
    return rolling_df.select(
        "date_id", is_weekend.alias("is_weekend"), *rolling_df.columns[1:]
    )


def revenue_by_state_and_category(star: StarSchema) -> DataFrame:
    """Aggregate line items, distinct orders and revenue by customer state and category, with subtotals and a total.

    Line items are pre-aggregated per order, with and without category. Each order has one state, so it then
    contributes exactly one row to each of its groups, and the row count equals the distinct order count.
    """
    categories_df = star.dim_product.select(
        "product_id", col("product_category_name_english").alias("category")
    )
    per_order_df = (
        lookup(star.fact_order_items, categories_df, "product_id")
        .groupingSets([("order_id", "category"), ("order_id",)], "order_id", "category")
        .agg(
            (grouping("category") == 0).alias("by_category"),
            count("*").alias("line_count"),
            money_sum_or_zero("price").alias("revenue"),
        )
    )
    by_state = col("by_state")
    by_category = col("by_category")
    level = first_matching_label(
        {
            "state_category": by_state & by_category,
            "state": by_state,
            "category": by_category,
        },
        "total",
    )
    return (
        lookup(
            per_order_df,
            star.orders_with("customer_state").select("order_id", "customer_state"),
            "order_id",
            "inner",
        )
        .withColumn("by_state", explode(lit([True, False])))
        .groupBy(
            level.alias("level"),
            when(by_state, col("customer_state")).alias("customer_state"),
            "category",
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            count("*").alias("orders"),
            money_sum_or_zero("revenue").alias("revenue"),
        )
    )


def top_products_per_category(star: StarSchema, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` products by revenue in each category, breaking ties by lowest product ID."""
    items_df = lookup(star.fact_order_items, star.orders, "order_id", "left_semi")
    sales_df = items_df.groupBy("product_id").agg(
        count("*").alias("units"),
        F.round(money_sum_or_zero("price"), 2).alias("revenue"),
    )
    product_sales_df = sales_df.join(star.dim_product, "product_id")
    order_by = [desc("revenue"), asc("product_id")]
    ranked_df = top_per_group(
        product_sales_df, ["product_category_name"], order_by, limit, "product_rank"
    )
    return ranked_df.select(
        "product_category_name", "product_rank", "product_id", "units", "revenue"
    )
