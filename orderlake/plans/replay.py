"""Replay the order and item exports to their topics to simulate live events from the shop."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    from_json,
    inline,
    isnotnull,
    lit,
)

from orderlake.functions.payloads import serialize_payload
from orderlake.functions.times import iso_utc, utc_now
from orderlake.functions.values import empty_to_null, read_time
from orderlake.operators.joins import lookup
from orderlake.operators.numbering import explode_sequence, add_ordered_row_numbers
from orderlake.schemas import (
    ITEM_COLUMNS,
    ITEM_TOPIC,
    ORDER_COLUMNS,
    ORDER_TOPIC,
    REPLAY_SOURCE,
    string_schema,
)
from orderlake.session import run_concurrently
from orderlake.sources.exports import ExportReader
from orderlake.sources.scratch import read_once
from orderlake.sources.topics import Topic

log = logging.getLogger(__name__)


class InvalidPurchaseTimestampError(ValueError):
    """Raised when a strict replay finds orders whose purchase timestamp cannot be parsed."""


def replay_exports(
    read_export: ExportReader,
    order_topic: Topic,
    item_topic: Topic,
    strict: bool = False,
    source: str = REPLAY_SOURCE,
) -> int:
    """Publish to both topics and return the number of skipped order rows. If ``strict``, raise instead of skipping."""
    orders = read_export("raw_orders")
    items = read_export("raw_order_items")
    publish_tasks = [
        lambda: order_topic.publish(build_order_records(orders, source)),
        lambda: item_topic.publish(build_item_records(orders, items, source)),
    ]
    with read_once(orders):
        skipped_count = report_unreplayable_orders(orders, strict)
        run_concurrently(orders.sparkSession, publish_tasks)
    return skipped_count


def replayable_orders(orders: DataFrame) -> DataFrame:
    """Return the export rows to replay: those with a valid or null purchase timestamp."""
    return orders.filter(~_has_invalid_purchase_timestamp())


def unreplayable_orders(orders: DataFrame) -> DataFrame:
    """Return the export rows to skip: those with a non-null purchase timestamp that cannot be parsed."""
    return orders.filter(_has_invalid_purchase_timestamp())


def report_unreplayable_orders(orders: DataFrame, strict: bool = False) -> int:
    """Log and return the number of rows that a replay skips, or raise if ``strict`` and there are any."""
    invalid_count = unreplayable_orders(orders).count()
    if invalid_count and strict:
        raise InvalidPurchaseTimestampError(
            f"{invalid_count} exported orders have an unreadable purchase time"
        )
    if invalid_count:
        log.warning(
            "%d exported orders have an unreadable purchase time and are not replayed",
            invalid_count,
        )
    return invalid_count


def build_order_records(orders: DataFrame, source: str = REPLAY_SOURCE) -> DataFrame:
    """Build one record per replayable row, ordered by purchase timestamp and then by field values, nulls last."""
    timestamped_orders = replayable_orders(orders).withColumn(
        "purchased_at", read_time("order_purchase_timestamp")
    )
    return _to_topic_records(timestamped_orders, ORDER_TOPIC, ORDER_COLUMNS, source)


def build_item_records(
    orders: DataFrame, items: DataFrame, source: str = REPLAY_SOURCE
) -> DataFrame:
    """Build one record per order line for each replayable order row, ordered by purchase timestamp.

    Duplicate orders are aggregated into a count before the join, so each line matches at most one row.
    """
    order_counts = (
        replayable_orders(orders)
        .groupBy("order_id")
        .agg(
            count("*").alias("copies"),
            F.min(read_time("order_purchase_timestamp")).alias("purchased_at"),
        )
    )
    lines = explode_sequence(
        lookup(items, order_counts, "order_id", "inner"), "copies", "copy_no"
    )
    return _to_topic_records(lines, ITEM_TOPIC, ITEM_COLUMNS, source)


def decode(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Deserialize messages into ``offset``, ``topic``, ``message_key``, the given fields as strings, and ``source``."""
    payload = from_json(col("value").cast("string"), string_schema(*fields, "source"))
    key = col("key").cast("string").alias("message_key")
    return messages.select("offset", "topic", key, inline(array(payload)))


def _has_invalid_purchase_timestamp() -> Column:
    return (
        isnotnull("order_purchase_timestamp")
        & read_time("order_purchase_timestamp").isNull()
    )


def _to_topic_records(
    df: DataFrame, topic: str, fields: Sequence[str], source: str
) -> DataFrame:
    columns = ("purchased_at", *fields)
    numbered_df = add_ordered_row_numbers(
        df.select(*columns), [asc_nulls_last(name) for name in columns], "position"
    )
    producer_metadata = iso_utc(utc_now()).alias("ingestion_timestamp"), lit(
        source
    ).alias("source")
    return numbered_df.select(
        lit(topic).alias("topic"),
        empty_to_null("order_id").cast("binary").alias("key"),
        serialize_payload(*fields, *producer_metadata).alias("value"),
        "position",
    )
