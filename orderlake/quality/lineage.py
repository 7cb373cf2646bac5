"""Audits for orders that are dropped or regress in status between the bronze, silver and gold layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    struct,
    when,
)

from orderlake.functions.values import empty_to_null
from orderlake.plans.gold import dim_customer
from orderlake.plans.silver import parse_orders, get_valid_order_messages
from orderlake.schemas import CLOSED_STATUSES, OPEN_STATUSES, RECENCY_COLUMNS
from orderlake.sources.exports import ExportReader
from orderlake.warehouse.constraints import is_too_long, with_refusal_reason
from orderlake.warehouse.definitions import DIM_CUSTOMER, FACT_ORDERS


def find_orders_missing_from_gold(
    bronze: DataFrame, read_export: ExportReader
) -> DataFrame:
    """Return orders in the export or topic that would not be loaded into the warehouse, with a ``reason``.

    The reason is ``never_sent``, ``no_usable_message``, or the warehouse's rejection reason. If a payload has no
    order ID, the message key is used instead.
    """
    valid_state = when(
        isnull("reason"), struct(*RECENCY_COLUMNS, "customer_id", "order_status")
    )
    topic_orders = parse_orders(bronze).select(
        coalesce("order_id", empty_to_null("message_key")).alias("order_id"),
        lit(True).alias("is_message"),
        valid_state.alias("state"),
    )
    exported_orders = read_export("raw_orders").select(
        "order_id", lit(False).alias("is_message")
    )
    orders = (
        topic_orders.unionByName(exported_orders, allowMissingColumns=True)
        .filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            count_if(~col("is_message")).alias("export_rows"),
            count_if("is_message").alias("messages"),
            F.max("state").alias("state"),
        )
        .select(
            "order_id",
            "state.customer_id",
            "state.order_status",
            "export_rows",
            "messages",
        )
    )
    customers = dim_customer(read_export("raw_customers")).filter(
        ~is_too_long(DIM_CUSTOMER)
    )
    upstream_reasons = {
        "never_sent": col("messages") == 0,
        "no_usable_message": isnull("customer_id"),
    }
    return with_refusal_reason(
        orders, FACT_ORDERS, lambda _: customers, upstream_reasons
    ).filter(isnotnull("reason"))


def find_status_regressions(bronze: DataFrame) -> DataFrame:
    """Return orders whose latest status is earlier in the lifecycle than one they had already reached.

    This happens when a producer replays an old state with a new timestamp. Silver keeps the latest message, so such
    an order counts as open even though it may have been delivered.
    """
    messages = get_valid_order_messages(bronze).withColumn(
        "stage", _status_rank(col("order_status"))
    )
    orders = messages.groupBy("order_id").agg(
        F.max(struct(*RECENCY_COLUMNS, "stage", "order_status")).alias("newest"),
        F.max(struct("stage", *RECENCY_COLUMNS, "order_status")).alias("furthest"),
    )
    return orders.filter(col("newest.stage") < col("furthest.stage")).select(
        "order_id",
        col("newest.order_status").alias("current_status"),
        col("newest.kafka_timestamp").alias("current_sent_at"),
        col("furthest.order_status").alias("furthest_status"),
        col("furthest.kafka_timestamp").alias("furthest_sent_at"),
    )


def _status_rank(status: Column) -> Column:
    """Return a status's rank in the order lifecycle, or null if unknown. All closed statuses share the highest rank."""
    open_rank = nullifzero(array_position(lit(list(OPEN_STATUSES)), status))
    return when(status.isin(*CLOSED_STATUSES), len(OPEN_STATUSES) + 1).otherwise(
        open_rank
    )
