"""Features for the delivery models, limited to information available at purchase time.

The predictors are the promised delivery time, the number and total weight of order lines, whether all shipments are
in-state, and the mean and maximum target encodings of the sellers and routes. Target encodings use only orders
delivered before the cut-off. Durations and weights are log-transformed, so outliers need not be clipped or dropped.
"""

from datetime import date
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan,
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    percentile_approx,
    struct,
    trim,
    upper,
    when,
    zeroifnull,
)

from orderlake.functions.times import days_between, timestamp_ntz_literal
from orderlake.operators.joins import lookup
from orderlake.plans.gold import StarSchema
from orderlake.reports.fulfilment import delivery_days, was_late
from orderlake.session import run_concurrently
from orderlake.sources.scratch import materialize

PREDICTORS = (
    "promise",
    "far_promise",
    "no_promise",
    "stays_in_state",
    "unknown_route",
    "promise_in_state",
    "log_kilograms",
    "log_lines",
    "route_pace",
    "slowest_route",
    "seller_handling",
    "slowest_seller",
    "seller_handling_in_state",
)

_ORDER_COLUMNS = ("order_id", "promised_days", "is_past", "actual_days", "was_late")

# Grouping key for each target: handling time by seller, and transit time relative to the promised time by route.
_TARGET_ENCODING_KEYS = {"handling": "seller_id", "pace": "route"}

# Smoothing strength: each encoding shrinks towards the global mean as if it included this many average orders.
_PRIOR_ORDERS = 3.0


def order_facts(star: StarSchema, cutoff: date) -> DataFrame:
    """Return each order's purchase-time attributes and delivery outcome, with ``is_past`` marking training rows.

    There is one row per order and seller, with that seller's ``lines`` and ``kilograms``.
    Orders purchased before the cut-off but not delivered by then are excluded from both training and scoring.
    """
    cutoff_ts = timestamp_ntz_literal(cutoff)
    purchased_at = col("order_purchase_timestamp")
    is_new = coalesce(purchased_at >= cutoff_ts, lit(False))
    is_past = ~is_new & (col("order_delivered_customer_date") < cutoff_ts)
    shipped_at = when(
        col("order_delivered_carrier_date") < cutoff_ts,
        col("order_delivered_carrier_date"),
    )
    promised_days = _forward(
        days_between(purchased_at, "order_estimated_delivery_date")
    )
    transit_days = _forward(days_between(shipped_at, "order_delivered_customer_date"))
    origin, destination = (
        upper(trim(name)) for name in ("seller_state", "customer_state")
    )
    orders = _with_seller_shipments(star).filter(is_new | is_past)
    return materialize(
        orders.select(
            "order_id",
            "seller_id",
            struct(origin.alias("origin"), destination.alias("destination")).alias(
                "route"
            ),
            promised_days.alias("promised_days"),
            zeroifnull("lines").alias("lines"),
            "kilograms",
            is_past.alias("is_past"),
            when(
                is_past, log1p(_forward(days_between(purchased_at, shipped_at)))
            ).alias("handling"),
            when(is_past, log1p(transit_days) - log1p(promised_days)).alias("pace"),
            delivery_days().alias("actual_days"),
            was_late().alias("was_late"),
        )
    )


def save_target_encodings(past: DataFrame, model_path: str) -> None:
    """Save the seller and route target encodings and the median promised time of past orders with the model."""
    median_promise = past.agg(
        percentile_approx(log1p("promised_days"), 0.5).alias("log_days")
    )
    writes = [
        partial(_save_target_encoding, past, name, model_path)
        for name in _TARGET_ENCODING_KEYS
    ]
    run_concurrently(
        past.sparkSession,
        [*writes, partial(median_promise.write.parquet, f"{model_path}/promise")],
    )


def with_features(facts: DataFrame, model_path: str) -> DataFrame:
    """Return one row per order, with the :data:`PREDICTORS` assembled into a ``features`` vector.

    Missing values are imputed as 0. The promised time and target encodings are centred, so 0 is their typical value.
    """
    spark = facts.sparkSession
    for name, join_key in _TARGET_ENCODING_KEYS.items():
        facts = lookup(facts, spark.read.parquet(f"{model_path}/{name}"), join_key)
    orders = facts.groupBy(*_ORDER_COLUMNS).agg(
        F.sum("lines").alias("lines"),
        F.sum("kilograms").alias("kilograms"),
        F.min((col("route.origin") == col("route.destination")).cast("double")).alias(
            "stays_in_state"
        ),
        *(
            avg(_leave_one_out_encoding(name)).alias(name)
            for name in _TARGET_ENCODING_KEYS
        ),
        *(
            F.max(_leave_one_out_encoding(name)).alias(f"worst_{name}")
            for name in _TARGET_ENCODING_KEYS
        ),
    )
    promise = (
        log1p("promised_days")
        - spark.read.schema("log_days double").parquet(f"{model_path}/promise").scalar()
    )
    stays_in_state = col("stays_in_state")
    # atan is almost linear near the median promised time and saturates beyond it; the residual gets its own coefficient.
    feature_exprs = {
        "promise": atan(promise),
        "far_promise": promise - atan(promise),
        "no_promise": isnull("promised_days"),
        "stays_in_state": stays_in_state,
        "unknown_route": stays_in_state.isNull(),
        "promise_in_state": atan(promise) * stays_in_state,
        "log_kilograms": log1p("kilograms"),
        "log_lines": log("lines"),
        "route_pace": col("pace"),
        "slowest_route": col("worst_pace") - col("pace"),
        "seller_handling": col("handling"),
        "slowest_seller": col("worst_handling") - col("handling"),
        "seller_handling_in_state": col("handling") * stays_in_state,
    }
    features = array(
        *(zeroifnull(feature_exprs[name].cast("double")) for name in PREDICTORS)
    )
    return orders.select(*_ORDER_COLUMNS, array_to_vector(features).alias("features"))


def _with_seller_shipments(star: StarSchema) -> DataFrame:
    """Return one row per order and seller, with the customer and seller states, line count and total weight."""
    lines = lookup(
        star.fact_order_items,
        star.dim_product.select("product_id", "product_weight_g"),
        "product_id",
    )
    kilograms = F.sum(
        when(col("product_weight_g") > 0, col("product_weight_g") / 1_000)
    ).alias("kilograms")
    shipments = lines.groupBy("order_id", "seller_id").agg(
        count("*").alias("lines"), kilograms
    )
    shipments = lookup(
        shipments, star.dim_seller.select("seller_id", "seller_state"), "seller_id"
    )
    return star.orders_with("customer_state").join(shipments, "order_id", "left")


def _forward(days: Column) -> Column:
    return when(days >= 0, days)


def _save_target_encoding(past: DataFrame, name: str, model_path: str) -> None:
    with_median = past.withColumn(
        f"{name}_usual", past.agg(percentile_approx(name, 0.5)).scalar()
    )
    totals = F.sum(_deviation(name)).alias(f"{name}_sum"), count(name).alias(
        f"{name}_orders"
    )
    encoding = with_median.groupBy(_TARGET_ENCODING_KEYS[name], f"{name}_usual").agg(
        *totals
    )
    global_mean = with_median.agg(avg(_deviation(name))).scalar()
    encoding.withColumn(f"{name}_overall", global_mean).write.parquet(
        f"{model_path}/{name}"
    )


def _deviation(name: str) -> Column:
    """Return the deviation from the median, bounded by atan so one placeholder date can't dominate an encoding."""
    return atan(col(name) - col(f"{name}_usual"))


def _leave_one_out_encoding(name: str) -> Column:
    """Return the smoothed target encoding, excluding a training order's own value to prevent target leakage."""
    other_count = col(f"{name}_orders") - isnotnull(name).cast("int")
    centred_sum = (
        col(f"{name}_sum")
        - zeroifnull(_deviation(name))
        - other_count * col(f"{name}_overall")
    )
    return zeroifnull(centred_sum / (other_count + _PRIOR_ORDERS))
