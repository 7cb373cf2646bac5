"""Report queries that run against a snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.lake import Lake
from orderlake.plans.silver_store import build_silver
from orderlake.reports import buyers, estimates, fulfilment, products, progress, revenue
from orderlake.snapshot import REPORT_DATE, Snapshot


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue and freight by purchase date, with rolling 7-day revenue."""
    return revenue.daily_revenue(Snapshot(spark, data_dir).star())


def revenue_by_state_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by customer state and product category, with subtotals and a grand total."""
    return revenue.revenue_by_state_and_category(
        Snapshot(spark, data_dir).star("customer_id")
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return revenue.top_products_per_category(Snapshot(spark, data_dir).star())


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, cancellations, late deliveries and handling time per seller."""
    return fulfilment.seller_scorecard(Snapshot(spark, data_dir).star())


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery times and late deliveries by purchase month and customer state."""
    return fulfilment.delivery_performance(Snapshot(spark, data_dir).star())


def freight_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate freight cost by lane (seller state to customer state)."""
    return fulfilment.freight_lanes(Snapshot(spark, data_dir).star("customer_id"))


def silver_open_orders(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Build the silver table and return its open orders, reading only the open-status partitions."""
    silver_path = Lake.scratch(spark).silver_path
    build_silver(Snapshot(spark, data_dir).bronze(), silver_path)
    return progress.open_orders(spark, silver_path, report_date)


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approved, shipped, delivered and lost orders per purchase month."""
    return progress.order_funnel(Snapshot(spark, data_dir).star())


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders at the end of each day."""
    return progress.open_order_backlog(Snapshot(spark, data_dir).star())


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals that each order spent in each status."""
    return progress.status_history(Snapshot(spark, data_dir).bronze())


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyer retention by first-purchase cohort."""
    return buyers.cohort_retention(
        Snapshot(spark, data_dir).star("customer_id", "order_purchase_timestamp")
    )


def buyer_value_scores(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return buyers.rfm_scores(Snapshot(spark, data_dir).star(), report_date)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that belong to the same buyer, resolving account merges transitively."""
    snapshot = Snapshot(spark, data_dir)
    return buyers.identity_groups(
        snapshot.export("raw_customers"), snapshot.export("raw_customer_deltas")
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    return products.copurchase_pairs(
        Snapshot(spark, data_dir).export("raw_order_items")
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return products.copurchase_rank(Snapshot(spark, data_dir).export("raw_order_items"))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by month and state, and at every rollup level, from persisted sketches."""
    sketch_table = Lake.scratch(spark).table("summaries/buyers")
    star = Snapshot(spark, data_dir).star("customer_id", "order_purchase_timestamp")
    sketch_table.overwrite(estimates.buyer_sketches(star))
    return estimates.distinct_buyers(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of order value, per month and overall."""
    return estimates.order_value_quantiles(Snapshot(spark, data_dir).star())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message keys, customers, sellers and products that account for at least 1% of their table's rows."""
    snapshot = Snapshot(spark, data_dir)
    items_df = snapshot.export("raw_order_items")
    return estimates.hot_keys(
        {
            "order_messages.key": snapshot.topic().read().select("key"),
            "raw_orders.customer_id": snapshot.export("raw_orders").select(
                "customer_id"
            ),
            "raw_order_items.seller_id": items_df.select("seller_id"),
            "raw_order_items.product_id": items_df.select("product_id"),
        }
    )
