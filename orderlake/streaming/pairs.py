"""Interval join between order creation messages and item messages."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from orderlake.functions.times import period_number
from orderlake.operators.joins import lookup
from orderlake.plans import silver
from orderlake.plans.bronze import to_bronze_rows
from orderlake.sources.tables import Table, UpsertTable, keep_all
from orderlake.sources.topics import Topic
from orderlake.streaming.job import (
    StreamJob,
    batch_label,
    collect_distinct_periods,
    reused,
)

PAIRING_WINDOW = timedelta(hours=1)
PERIOD = timedelta(hours=8)

# Wider time slots replicate fewer items across two slots, but produce more non-matching candidate pairs per order.
_WINDOWS_PER_SLOT = 8
_ORDER_MESSAGES_PER_TILE = 1_000
_PAIRS_SCHEMA = (
    "order_partition int, order_offset bigint, item_partition int, item_offset bigint, "
    "order_id string, customer_id string, item_sequence int, product_id string, price double"
)


class OrderItemPairs(StreamJob):
    """Maintain ``<folder>/pairs``, a left join of order creation messages to their item messages.

    A stream-stream outer join requires a watermark, which would drop late data, and cannot retract rows. Instead, both
    sides are appended to a log sorted by ``period``, and each batch recomputes the join for only the affected periods.
    Commits are atomic, so the table always holds the exact result. Set ``period`` to span a few batches.
    """

    def __init__(
        self,
        orders: Topic,
        items: Topic,
        folder: str,
        join_window: timedelta = PAIRING_WINDOW,
        period: timedelta = PERIOD,
    ) -> None:
        super().__init__(orders.spark, f"{folder}/progress")
        self._orders = orders
        self._items = items
        self._within = join_window
        self._period = period
        self._log = UpsertTable(
            self.spark, f"{folder}/messages", keep_all, sort_by="period"
        )
        self._pairs = Table(self.spark, f"{folder}/pairs")

    def writer(self) -> DataStreamWriter:
        self._pairs.create(StructType.fromDDL(_PAIRS_SCHEMA))
        orders = self._new_orders().withColumn(
            "period", _time_bucket(col("order_sent"), self._period)
        )
        items = self._lines().withColumn("period", self._numbers_in_reach(self._period))
        return orders.unionByName(
            items, allowMissingColumns=True
        ).writeStream.foreachBatch(self._apply)

    def result(self) -> DataFrame:
        return self._pairs.read()

    def _apply(self, messages: DataFrame, batch_id: int) -> None:
        with reused(messages):
            self._log.upsert(messages, batch_label(batch_id))
            periods = collect_distinct_periods(messages, col("period"))
        pairs = self._paired(self._log.read().filter(col("period").isin(periods)))
        self._pairs.replace_parts(pairs, "period", periods, batch_label(batch_id))

    def _paired(self, messages: DataFrame) -> DataFrame:
        """Join orders to items, handling skew by salting hot order keys and replicating their items to every salt."""
        join_keys = ["order_id", "period", "slot"]
        slot_size = _WINDOWS_PER_SLOT * self._within
        orders = messages.dropna(subset="order_sent").withColumn(
            "slot", _time_bucket(col("order_sent"), slot_size)
        )
        items = messages.dropna(subset="item_sent").withColumn(
            "slot", self._numbers_in_reach(slot_size)
        )
        salt_counts = orders.groupBy(*join_keys).agg(
            ceil(count("*") / _ORDER_MESSAGES_PER_TILE).alias("tiles")
        )
        hot_keys = salt_counts.filter(col("tiles") > 1)
        num_salts = coalesce("tiles", lit(1))

        order_salt = pmod(xxhash64("order_partition", "order_offset"), num_salts).alias(
            "tile"
        )
        item_salts = explode(sequence(lit(0), num_salts - 1)).alias("tile")
        orders = lookup(orders, hot_keys, join_keys).select("*", order_salt).alias("o")
        items = lookup(items, hot_keys, join_keys).select("*", item_salts).alias("i")
        is_within_window = (
            F.abs(col("i.item_sent") - col("o.order_sent")) <= self._within
        )
        key_conditions = [
            col(f"o.{name}") == col(f"i.{name}") for name in (*join_keys, "tile")
        ]
        return orders.join(items, [*key_conditions, is_within_window], "left").select(
            *(
                f"o.{name}"
                for name in (
                    "order_partition",
                    "order_offset",
                    "order_id",
                    "customer_id",
                    "period",
                )
            ),
            *(
                f"i.{name}"
                for name in (
                    "item_partition",
                    "item_offset",
                    "item_sequence",
                    "product_id",
                    "price",
                )
            ),
        )

    def _new_orders(self) -> DataFrame:
        # Most messages have another status, so filter before parsing. Keep Unicode escapes, which may encode "created".
        is_candidate = col("raw_payload").contains("created") | col(
            "raw_payload"
        ).contains("\\u")
        messages = silver.get_valid_order_messages(
            to_bronze_rows(self._orders.stream()).filter(is_candidate)
        )
        return messages.filter(col("order_status") == "created").select(
            col("partition").alias("order_partition"),
            col("offset").alias("order_offset"),
            col("kafka_timestamp").alias("order_sent"),
            "order_id",
            "customer_id",
        )

    def _lines(self) -> DataFrame:
        return silver.get_valid_item_messages(
            to_bronze_rows(self._items.stream())
        ).select(
            col("partition").alias("item_partition"),
            col("offset").alias("item_offset"),
            col("kafka_timestamp").alias("item_sent"),
            "order_id",
            "item_sequence",
            "product_id",
            "price",
        )

    def _numbers_in_reach(self, bucket_size: timedelta) -> Column:
        """Return an expression that explodes an item into every time bucket overlapping its join window."""
        sent_at = col("item_sent")
        return explode(
            sequence(
                _time_bucket(sent_at - self._within, bucket_size),
                _time_bucket(sent_at + self._within, bucket_size),
            )
        )


def _time_bucket(timestamp: Column, bucket_size: timedelta) -> Column:
    return period_number(
        timestamp, seconds=max(1, math.ceil(bucket_size.total_seconds()))
    )
