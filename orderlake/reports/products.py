"""Market basket analysis of co-purchased products."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from orderlake.operators import baskets
from orderlake.session import run_concurrently
from orderlake.sources.scratch import materialize


def copurchase_pairs(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Return product pairs that appear together in at least ``min_orders`` orders, with their lift."""
    memberships = baskets.build_memberships(lines, "order_id", "product_id")
    total_orders = memberships.agg(count_distinct("basket")).scalar()
    support_count_product = col("baskets_a").cast("double") * col("baskets_b")
    return baskets.frequent_pairs(memberships, min_orders).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("baskets_both").alias("orders_both"),
        col("baskets_a").alias("orders_a"),
        col("baskets_b").alias("orders_b"),
        (
            col("baskets_both").cast("double") * total_orders / support_count_product
        ).alias("lift"),
    )


def copurchase_rank(
    lines: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the degree and PageRank in the co-purchase graph for each product ordered with another."""
    memberships = baskets.build_memberships(lines, "order_id", "product_id")
    degrees, scores = run_concurrently(
        lines.sparkSession,
        [
            lambda: materialize(baskets.partner_counts(memberships)),
            lambda: baskets.page_rank(memberships, iterations, damping),
        ],
    )
    return degrees.join(scores, "item").toDF("product_id", "neighbours", "score")
