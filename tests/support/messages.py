"""Factories for test messages and export tables. All ids and texts are synthetic."""

import json
from datetime import datetime, timedelta

from orderlake.plans.bronze import to_bronze_rows
from orderlake.plans.gold import StarSchema
from orderlake.plans.silver import get_current_orders
from orderlake.schemas import ENVELOPE_SCHEMA, ORDER_TOPIC, export_schema
from tests.support.frames import create_df

START = datetime(2025, 1, 1)
RECORDS_SCHEMA = "topic string, key binary, value binary, position bigint"


def day(offset_days):
    return START + timedelta(days=offset_days)


def order(order_id, status="created", at=0, **fields):
    """Build an order message timestamped ``at`` days after ``START``."""
    defaults = {
        "customer_id": "c1",
        "order_status": status,
        "order_purchase_timestamp": "2025-01-01 08:00:00",
    }
    return message(
        json.dumps({"order_id": order_id, **defaults, **fields}), at, key=order_id
    )


def item_message(order_id, line=1, price=10.0, at=0, **fields):
    defaults = {
        "order_item_id": line,
        "product_id": "p1",
        "seller_id": "s1",
        "price": price,
        "freight_value": 1.0,
    }
    return message(
        json.dumps({"order_id": order_id, **defaults, **fields}), at, key=order_id
    )


def message(payload, at=0, key=None):
    key, value = (None if text is None else text.encode() for text in (key, payload))
    return {
        "key": key,
        "value": value,
        "topic": ORDER_TOPIC,
        "partition": 0,
        "timestamp": day(at),
    }


def envelopes(spark, messages, first_offset=0):
    """Create a DataFrame of messages, assigning sequential offsets in input order."""
    return create_df(
        spark,
        ENVELOPE_SCHEMA,
        [
            {"offset": offset, **msg}
            for offset, msg in enumerate(messages, first_offset)
        ],
    )


def bronze(spark, messages, first_offset=0):
    return to_bronze_rows(envelopes(spark, messages, first_offset))


def exports(spark, **tables):
    """Return a reader for the given export tables. Omitted tables are read as empty."""
    return lambda name: create_df(spark, export_schema(name), tables.get(name, []))


def star(spark, messages, **tables):
    return StarSchema(
        get_current_orders(bronze(spark, messages)), exports(spark, **tables)
    )


class FileTopicProducer:
    """Producer that appends one file to a topic per call, with offsets continuing across calls."""

    def __init__(self, topic):
        self.topic = topic
        self._sent = 0

    def __call__(self, *messages):
        self.topic.append(envelopes(self.topic.spark, messages, self._sent).coalesce(1))
        self._sent += len(messages)
