"""Anomaly checks for well-formed but implausible data."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    explode,
    isnotnull,
    lit,
    when,
)

from orderlake.functions.logic import first_matching_label
from orderlake.functions.times import date_of
from orderlake.operators.calendar import build_date_spine
from orderlake.operators.frames import explode_rows
from orderlake.operators.joins import lookup
from orderlake.operators.quantiles import exact_percentiles
from orderlake.sources.scratch import materialize

# Order milestones in their expected sequence, mapped to their timestamp columns.
MILESTONE_COLUMNS = {
    "purchase": "order_purchase_timestamp",
    "approval": "order_approved_at",
    "carrier": "order_delivered_carrier_date",
    "delivery": "order_delivered_customer_date",
}

# Daily volume is compared with the same weekday in the previous four weeks.
BASELINE_LAG_DAYS = (7, 14, 21, 28)


def find_timeline_violations(orders: DataFrame) -> DataFrame:
    """Return one row per order and milestone pair, adjacent or not, whose timestamps are out of sequence."""
    comparisons = [
        {
            "earlier_step": lit(earlier),
            "later_step": lit(later),
            "earlier_step_time": col(MILESTONE_COLUMNS[earlier]),
            "later_step_time": col(MILESTONE_COLUMNS[later]),
        }
        for earlier, later in combinations(MILESTONE_COLUMNS, 2)
    ]
    milestone_pairs = orders.select("order_id", explode_rows(*comparisons))
    return milestone_pairs.filter(col("later_step_time") < col("earlier_step_time"))


def check_daily_volume(
    orders: DataFrame, low_factor: float = 0.5, high_factor: float = 2.0
) -> DataFrame:
    """Compare daily order counts with an ``expected`` baseline from recent weeks, from the first purchase to the last."""
    purchases = orders.select(
        date_of("order_purchase_timestamp").alias("purchase_date")
    ).dropna()
    counts = materialize(
        purchases.groupBy("purchase_date").agg(count("*").alias("orders"))
    )
    daily_counts = (
        build_date_spine(counts, "purchase_date")
        .join(counts, "purchase_date", "left")
        .fillna(0)
    )

    # Explode each daily count to its own date and the four later dates that use it in their baseline.
    shift = col("shift")
    orders = col("orders")
    expected = col("expected")
    lagged_orders = when(shift > 0, orders)
    counts_with_baseline = (
        daily_counts.withColumn("shift", explode(lit([0, *BASELINE_LAG_DAYS])))
        .groupBy(date_add("purchase_date", shift).alias("purchase_date"))
        .agg(
            F.sum(when(shift == 0, orders)).alias("orders"),
            when(
                count(lagged_orders) == len(BASELINE_LAG_DAYS), avg(lagged_orders)
            ).alias("expected"),
        )
        .filter(orders.isNotNull())
    )
    verdict_conditions = {
        "unknown": expected.isNull(),
        "low": orders < expected * low_factor,
        "high": orders > expected * high_factor,
    }
    return counts_with_baseline.withColumn(
        "verdict", first_matching_label(verdict_conditions, otherwise="ok")
    )


def find_price_outliers(
    lines: DataFrame, factor: float = 4.0, min_lines: int = 5
) -> DataFrame:
    """Return order lines priced more than ``factor`` times above or below their product's median.

    Only positive prices are considered. Products with fewer than ``min_lines`` such lines are skipped.
    """
    price = col("price")
    median = col("median_price")
    priced_lines = lines.filter(isnotnull("product_id") & (price > 0))
    medians = exact_percentiles(priced_lines, ["product_id"], "price", median_price=50)
    eligible_medians = medians.filter(col("group_rows") >= min_lines)
    direction = first_matching_label(
        {"high": price > median * factor, "low": price < median / factor}
    )
    return (
        lookup(priced_lines, eligible_medians, "product_id", "inner")
        .select(
            "order_id",
            "item_sequence",
            "product_id",
            price,
            median,
            direction.alias("direction"),
        )
        .filter(isnotnull("direction"))
    )
