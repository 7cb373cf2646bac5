"""Silver layer: derive the current state of each order and order line from its latest valid message.

This module defines the transformations; :mod:`orderlake.plans.silver_store` persists the results.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from orderlake.functions.logic import first_matching_label
from orderlake.functions.payloads import parse_payload
from orderlake.functions.times import timestamp_ntz_literal
from orderlake.functions.values import (
    empty_to_null,
    read_number,
    read_time,
    read_whole_number,
)
from orderlake.operators.dedup import greatest_per_key
from orderlake.schemas import (
    ORDER_STRING_COLUMNS,
    ORDER_TIMESTAMP_COLUMNS,
    RECENCY_COLUMNS,
    SILVER_SCHEMA,
)
from orderlake.sources.scratch import materialize

LINE_KEY = ("order_id", "item_sequence")
LINE_COLUMNS = (
    "order_id",
    "product_id",
    "seller_id",
    "item_sequence",
    "price",
    "freight_value",
)

_ORDER_STATE_COLUMNS = (
    *ORDER_STRING_COLUMNS,
    *ORDER_TIMESTAMP_COLUMNS,
    *RECENCY_COLUMNS,
    "ingestion_timestamp",
)


def parse_orders(bronze: DataFrame) -> DataFrame:
    """Parse each bronze row's order fields as strings and add a rejection ``reason``, which is null for valid rows.

    The message key is renamed to ``message_key``; ``order_id`` comes only from the payload.
    """
    parsed = _with_payload_fields(bronze, ORDER_STRING_COLUMNS, ORDER_TIMESTAMP_COLUMNS)
    reason = _rejection_reason(
        no_order_id=isnull("order_id"), no_customer_id=isnull("customer_id")
    )
    return parsed.withColumns(
        {"order_status": empty_to_null("order_status"), "reason": reason}
    )


def parse_items(bronze: DataFrame) -> DataFrame:
    """Parse each bronze item row into typed columns and add a rejection ``reason``, which is null for valid rows."""
    id_fields = ("order_id", "product_id", "seller_id")
    numeric_fields = ("order_item_id", "price", "freight_value")
    parsed = cast_line_numeric_columns(
        _with_payload_fields(bronze, id_fields, numeric_fields)
    )
    reason = _rejection_reason(
        no_order_id=isnull("order_id"), no_line_number=isnull("item_sequence")
    )
    return parsed.withColumn("reason", reason)


def usable(parsed: DataFrame) -> DataFrame:
    """Return the parsed messages that passed validation."""
    return parsed.filter(isnull("reason"))


def get_rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return the parsed messages that failed validation, with the columns needed to locate and fix them."""
    rejected = parsed.filter(isnotnull("reason"))
    return rejected.select(
        "partition", "offset", "kafka_timestamp", "message_key", "raw_payload", "reason"
    )


def get_valid_order_messages(bronze: DataFrame) -> DataFrame:
    """Return the order messages that have a parseable payload with an order ID and a customer ID."""
    return usable(parse_orders(bronze))


def get_valid_item_messages(bronze: DataFrame) -> DataFrame:
    """Return the item messages that have a parseable payload with an order ID and a line number."""
    return usable(parse_items(bronze))


def get_latest_orders(messages: DataFrame) -> DataFrame:
    """Deduplicate valid messages to the latest silver row per order, with its Kafka ``partition`` and ``offset``.

    Invalid messages are filtered out beforehand, so that an invalid latest message cannot mask an order.
    Timestamps are parsed after deduplication, once per order instead of once per message.
    """
    latest = greatest_per_key(
        messages.select(*_ORDER_STATE_COLUMNS), ["order_id"], RECENCY_COLUMNS
    )
    return (
        cast_order_timestamps(latest)
        .withColumn("layer", lit("silver"))
        .select(*SILVER_SCHEMA.names, "partition", "offset")
    )


def get_current_orders(bronze: DataFrame, *fields: str) -> DataFrame:
    """Derive the current silver rows from bronze, optionally selecting only ``order_id`` and the given fields.

    Spark can't prune columns when an aggregate selects a whole row, so passing ``fields`` reduces the shuffle size.
    """
    messages = get_valid_order_messages(bronze)
    if not fields:
        return get_latest_orders(messages).select(*SILVER_SCHEMA.names)
    latest = greatest_per_key(
        messages.select("order_id", *fields, *RECENCY_COLUMNS),
        ["order_id"],
        RECENCY_COLUMNS,
    )
    return cast_order_timestamps(latest).select("order_id", *fields)


def get_as_of_and_current_orders(
    bronze: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the silver rows for messages timestamped before ``cutoff`` and for all messages, scanning bronze once."""
    messages = get_valid_order_messages(bronze).select(
        *_ORDER_STATE_COLUMNS, _is_before(cutoff).alias("is_before")
    )
    candidates = materialize(
        greatest_per_key(messages, ["order_id", "is_before"], RECENCY_COLUMNS)
    )
    as_of_orders = get_latest_orders(candidates.filter("is_before"))
    current_orders = get_latest_orders(candidates)
    return as_of_orders.select(*SILVER_SCHEMA.names), current_orders.select(
        *SILVER_SCHEMA.names
    )


def newest_lines(messages: DataFrame) -> DataFrame:
    """Return the latest record per order line from valid item messages or earlier results of this function."""
    return greatest_per_key(
        messages.select(*LINE_COLUMNS, *RECENCY_COLUMNS), LINE_KEY, RECENCY_COLUMNS
    )


def filter_messages_before(bronze: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the messages sent before ``cutoff``, regardless of arrival time, or all messages if it is ``None``."""
    return bronze if cutoff is None else bronze.filter(_is_before(cutoff))


def cast_order_timestamps(orders: DataFrame) -> DataFrame:
    """Parse any order timestamp columns that are present from strings."""
    return orders.withColumns(
        {
            name: read_time(name)
            for name in ORDER_TIMESTAMP_COLUMNS
            if name in orders.columns
        }
    )


def cast_line_numeric_columns(lines: DataFrame) -> DataFrame:
    """Parse ``item_sequence``, ``price`` and ``freight_value`` from the order lines' string columns."""
    amounts = {name: read_number(name) for name in ("price", "freight_value")}
    return lines.withColumns(
        {"item_sequence": read_whole_number("order_item_id"), **amounts}
    )


def count_message_outcomes(bronze: DataFrame) -> DataFrame:
    """Count messages by outcome (unreadable, incomplete, duplicate or written) in one pass, returning a single row."""
    reason = col("reason")
    message_count = col("messages")
    is_valid = reason.isNull()
    outcomes = (
        parse_orders(bronze)
        .groupBy(reason, when(is_valid, col("order_id")))
        .agg(count("*").alias("messages"))
    )

    def sum_if(condition: Column, value: Column = message_count) -> Column:
        return zeroifnull(F.sum(when(condition, value)))

    return outcomes.agg(
        zeroifnull(F.sum(message_count)).alias("messages_read"),
        sum_if(reason.isin("empty", "malformed")).alias("unreadable"),
        sum_if(reason == "no_order_id").alias("missing_order_id"),
        sum_if(reason == "no_customer_id").alias("missing_customer_id"),
        sum_if(is_valid, message_count - 1).alias("duplicates_removed"),
        count_if(is_valid).alias("orders_written"),
    )


def _is_before(cutoff: datetime) -> Column:
    return col("kafka_timestamp") < timestamp_ntz_literal(cutoff)


def _with_payload_fields(
    bronze: DataFrame, string_fields: Sequence[str], typed_fields: Sequence[str]
) -> DataFrame:
    payload = parse_payload(col("raw_payload"), string_fields, typed_fields).alias(
        "payload"
    )
    parsed = bronze.withColumnRenamed("order_id", "message_key").select("*", payload)
    return parsed.select(
        "*", *(f"payload.{name}" for name in (*string_fields, *typed_fields))
    )


def _rejection_reason(**missing_field_conditions: Column) -> Column:
    is_empty = isnull("raw_payload") | (col("raw_payload") == "")
    return first_matching_label(
        {"empty": is_empty, "malformed": isnull("payload"), **missing_field_conditions}
    )
