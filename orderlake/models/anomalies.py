"""Anomaly scoring for order review, using the histogram-based outlier score (HBOS).

See Goldstein and Dengel, KI 2012. The model is one histogram per signal. It is non-parametric, so it handles counts,
long tails and multimodal distributions, and each score can be attributed to the signal that caused it.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    create_map,
    expm1,
    floor,
    greatest,
    isnotnull,
    lit,
    log,
    struct,
    try_divide,
    try_element_at,
    when,
)

from orderlake.functions.money import money_sum
from orderlake.functions.times import days_between
from orderlake.operators.frames import explode_rows
from orderlake.operators.joins import lookup
from orderlake.plans.gold import StarSchema
from orderlake.reports.buyers import BUYER_KEY
from orderlake.sources.scratch import materialize

SIGNALS = (
    "amount",
    "amount_for_buyer",
    "price_for_product",
    "freight",
    "freight_per_kg",
    "lines",
    "days_promised",
    "days_to_approval",
    "days_to_carrier",
    "days_in_transit",
)

# Bins are linear near zero and logarithmic further out, so 2,844 bins per signal cover the full range of a double.
# This bounds the model size regardless of the number of training orders.
_BINS_PER_UNIT = 2
_UNSEEN_BIN_PSEUDO_COUNT = 0.5


def order_signals(star: StarSchema) -> DataFrame:
    """Compute the :data:`SIGNALS` for each order. Signals that don't apply are null."""
    order_items = star.fact_order_items
    log_price = log("price")
    mean_log_prices = order_items.groupBy("product_id").agg(
        avg(log_price).alias("usual_price")
    )
    products = mean_log_prices.join(
        star.dim_product.select("product_id", "product_weight_g"), "product_id", "left"
    )
    order_items = lookup(order_items, products, "product_id")
    baskets = order_items.groupBy("order_id").agg(
        count("*").alias("lines"),
        money_sum("price").alias("amount"),
        money_sum("freight_value").alias("freight"),
        try_divide(money_sum("freight_value") * 1_000, F.sum("product_weight_g")).alias(
            "freight_per_kg"
        ),
        expm1(F.max(F.abs(log_price - col("usual_price")))).alias("price_for_product"),
    )
    purchased_at = "order_purchase_timestamp"
    shipped_at = "order_delivered_carrier_date"
    durations = {
        "days_promised": days_between(purchased_at, "order_estimated_delivery_date"),
        "days_to_approval": days_between(purchased_at, "order_approved_at"),
        "days_to_carrier": days_between(purchased_at, shipped_at),
        "days_in_transit": days_between(shipped_at, "order_delivered_customer_date"),
    }
    order_durations = (
        star.orders_with(BUYER_KEY)
        .withColumns(durations)
        .select("order_id", BUYER_KEY, *durations)
    )
    orders = materialize(order_durations.join(baskets, "order_id", "left"))
    buyer_means = orders.groupBy(BUYER_KEY).agg(
        avg(log("amount")).alias("usual_amount")
    )
    amount_deviation = expm1(F.abs(log("amount") - col("usual_amount")))
    signals = lookup(orders, buyer_means, BUYER_KEY).withColumn(
        "amount_for_buyer", amount_deviation
    )
    return materialize(signals.select("order_id", *SIGNALS))


def fit_histograms(signals: DataFrame) -> DataFrame:
    """Fit the model by counting the ``orders`` in each ``bin`` of each ``signal``."""
    binned = signals.select(
        explode_rows(*({"signal": lit(name), "bin": _bin(name)} for name in SIGNALS))
    )
    return binned.dropna().groupBy("signal", "bin").agg(count("*").alias("orders"))


def score_orders(signals: DataFrame, histograms: DataFrame) -> DataFrame:
    """Return each order's ``anomaly_score``, with its top contributor as ``main_signal`` and ``signal_value``.

    Each signal contributes the log ratio of the modal bin's count to the count of the order's bin. An order in the
    modal bin of every signal scores 0 and has no main signal. Bins unseen in training get a pseudo-count of 0.5.
    """
    orders_by_bin = {name: {} for name in SIGNALS}
    for row in histograms.collect():
        orders_by_bin[row.signal][row.bin] = row.orders
    signal_scores = {
        f"{name}_surprise": _signal_score(name, orders_by_bin[name]) for name in SIGNALS
    }
    contributions = [
        struct(
            col(score_col).alias("size"),
            lit(name).alias("name"),
            col(name).cast("double").alias("value"),
        )
        for name, score_col in zip(SIGNALS, signal_scores, strict=True)
    ]
    top_contribution = greatest(*contributions)
    scored = signals.withColumns(signal_scores)
    return scored.withColumn(
        "main", when(top_contribution["size"] > 0, top_contribution)
    ).select(
        "order_id",
        sum(map(col, signal_scores)).alias("anomaly_score"),
        col("main.name").alias("main_signal"),
        col("main.value").alias("signal_value"),
    )


def _signal_score(signal: str, orders_by_bin: Mapping[int, int]) -> Column:
    histogram = create_map(
        *(lit(number) for entry in orders_by_bin.items() for number in entry)
    )
    bin_count = try_element_at(histogram.cast("map<bigint,double>"), _bin(signal))
    max_bin_count = max(orders_by_bin.values(), default=_UNSEEN_BIN_PSEUDO_COUNT)
    inverse_frequency = max_bin_count / coalesce(
        bin_count, lit(_UNSEEN_BIN_PSEUDO_COUNT)
    )
    return when(isnotnull(signal), log(inverse_frequency)).otherwise(0.0)


def _bin(signal: str) -> Column:
    return floor(asinh(signal) * _BINS_PER_UNIT)
