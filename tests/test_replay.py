"""Test replaying the raw exports as topic messages."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark import StorageLevel

from orderlake.plans.replay import InvalidPurchaseTimestampError, replay_exports
from orderlake.schemas import ITEM_TOPIC, ORDER_COLUMNS, ORDER_TOPIC, PRODUCER_FIELDS
from orderlake.sources.files import HadoopPath
from tests.support.frames import collect_sorted_rows
from tests.support.messages import exports

PURCHASES = [
    ("late", "2025-01-03"),
    ("undated", None),
    ("twice", "2025-01-02T00:00:00"),
    ("unreadable", "yesterday"),
    (None, "2025-01-01 12:00:00"),
    ("twice", "2025-01-02 00:00:00"),
    ("early", " 2025-01-01 "),
]


@pytest.fixture
def export(spark):
    orders = [
        {"order_id": order_id, "order_purchase_timestamp": timestamp}
        for order_id, timestamp in PURCHASES
    ]
    items = [
        {"order_id": order_id, "price": "1.50"}
        for order_id in ("twice", "early", "unreadable", "unknown", None)
    ]
    return exports(spark, raw_orders=orders, raw_order_items=items)


def test_replay_publishes_orders_by_purchase_time_and_items_once_per_order_row(
    export, lake
):
    order_topic = lake.topic(ORDER_TOPIC)
    item_topic = lake.topic(ITEM_TOPIC)
    assert replay_exports(export, order_topic, item_topic, source="drill") == 1

    order_messages = collect_sorted_rows(order_topic.read(), "offset", "key", "value")
    assert [key for _, key, _ in order_messages] == [
        b"early",
        None,
        b"twice",
        b"twice",
        b"late",
        b"undated",
    ]
    payload = json.loads(order_messages[0][2])
    assert list(payload) == [*ORDER_COLUMNS, *PRODUCER_FIELDS]
    assert (
        payload["order_purchase_timestamp"],
        payload["customer_id"],
        payload["source"],
    ) == (" 2025-01-01 ", None, "drill")
    assert datetime.fromisoformat(
        payload["ingestion_timestamp"]
    ).utcoffset() == timedelta(0)

    item_messages = collect_sorted_rows(item_topic.read(), "offset", "key", "value")
    assert [(key, json.loads(value)["price"]) for _, key, value in item_messages] == [
        (b"early", "1.50"),
        (b"twice", "1.50"),
        (b"twice", "1.50"),
    ]


def test_strict_replay_fails_before_publishing(spark, export, lake):
    with pytest.raises(InvalidPurchaseTimestampError):
        replay_exports(
            export, lake.topic(ORDER_TOPIC), lake.topic(ITEM_TOPIC), strict=True
        )
    assert not HadoopPath(spark, lake.root).exists()


@pytest.mark.parametrize("cached", [False, True])
def test_failed_replay_preserves_orders_cache_state(export, lake, cached):
    orders = export("raw_orders").cache() if cached else export("raw_orders")
    tables = {"raw_orders": orders, "raw_order_items": export("raw_order_items")}
    with pytest.raises(InvalidPurchaseTimestampError):
        replay_exports(
            tables.get, lake.topic(ORDER_TOPIC), lake.topic(ITEM_TOPIC), strict=True
        )
    assert (orders.storageLevel != StorageLevel.NONE) == cached
    orders.unpersist()
