"""Approximate aggregations that use bounded-size sketches where exact results would require a large shuffle."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from orderlake.functions.logic import first_matching_label
from orderlake.functions.times import month_of
from orderlake.functions.values import empty_to_null
from orderlake.operators.frames import prepend_literal_columns, union_all
from orderlake.operators.heavy_hitters import heavy_hitters
from orderlake.plans.gold import StarSchema
from orderlake.reports.buyers import BUYER_KEY, buyer_orders

# 2 ** 14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (25, 50, 75, 90, 99)

HOT_KEY_MIN_SHARE = Decimal("0.01")


def buyer_sketches(star: StarSchema) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of buyers per purchase month and customer state."""
    orders = buyer_orders(star, star.orders, "customer_state")
    return orders.groupBy(
        month_of("order_purchase_timestamp").alias("month"), "customer_state"
    ).agg(
        count("*").alias("orders"),
        hll_sketch_agg(BUYER_KEY, HLL_LG_CONFIG_K).alias("buyers"),
    )


def distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches into order counts and distinct buyer estimates by month and state, month, state and overall."""
    by_month = grouping("month") == 0
    by_state = grouping("customer_state") == 0
    level = first_matching_label(
        {"month_state": by_month & by_state, "month": by_month, "state": by_state},
        "total",
    )
    aggregates = sketches.cube("month", "customer_state").agg(
        level.alias("level"),
        F.sum("orders").alias("orders"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers_estimate"),
    )
    return aggregates.select(
        "level", "month", "customer_state", "orders", "buyers_estimate"
    )


def order_value_quantiles(
    star: StarSchema, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate order value quantiles per purchase month and overall. The overall rows have a null month."""
    order_amounts = star.fact_orders.select(
        month_of("order_purchase_timestamp").alias("month"), "total_amount"
    ).dropna()
    estimates = percentile_approx(
        "total_amount",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    aggregates = order_amounts.rollup("month").agg(
        count("*").alias("orders"), estimates.alias("estimates")
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "estimates")).alias(
        "percent", "amount_estimate"
    )
    return aggregates.select("month", "orders", by_percentile).select(
        "month", "percent", "orders", "amount_estimate"
    )


def hot_keys(
    key_dfs: Mapping[str, DataFrame], min_share: Decimal = HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Find non-empty values that make up at least ``min_share`` of the rows in each named single-column DataFrame."""

    def find_hot_keys(df: DataFrame) -> DataFrame:
        string_keys = df.select(empty_to_null(df[0].cast("string")).alias("text"))
        return heavy_hitters(string_keys, "text", min_share).toDF(
            "key_value", "rows_estimate", "total_rows"
        )

    return union_all(
        prepend_literal_columns(find_hot_keys(df), source_column=name)
        for name, df in key_dfs.items()
    )
