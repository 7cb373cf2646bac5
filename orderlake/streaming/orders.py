"""Streaming job that maintains the current state of each order directly from the order topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from orderlake.operators.dedup import greatest_per_key
from orderlake.plans.bronze import to_bronze_rows
from orderlake.plans.silver import get_valid_order_messages, cast_order_timestamps
from orderlake.schemas import ORDER_TIMESTAMP_COLUMNS, RECENCY_COLUMNS
from orderlake.sources.tables import UpsertTable
from orderlake.sources.topics import Topic
from orderlake.streaming.job import StreamJob, create_upsert_writer


class OrdersStream(StreamJob):
    """Keep silver orders up to date between daily rebuilds, with each order's first-seen time and message count.

    The state store holds each order's latest message, so a late message is counted but never overwrites newer data.
    Each batch upserts only the orders it updated.
    """

    def __init__(self, topic: Topic, folder: str) -> None:
        super().__init__(topic.spark, f"{folder}/progress")
        self._topic = topic
        self._orders = UpsertTable(self.spark, f"{folder}/orders", self._most_informed)

    def writer(self) -> DataStreamWriter:
        messages = get_valid_order_messages(to_bronze_rows(self._topic.stream()))
        state = struct(
            "customer_id", "order_status", *ORDER_TIMESTAMP_COLUMNS, "kafka_timestamp"
        )
        order_states = messages.groupBy("order_id").agg(
            max_by(state, struct(*RECENCY_COLUMNS)).alias("newest"),
            F.min("kafka_timestamp").alias("first_seen"),
            count("*").alias("messages"),
        )
        updates = cast_order_timestamps(
            order_states.select("order_id", "newest.*", "first_seen", "messages")
        )
        return create_upsert_writer(updates, self._orders)

    def result(self) -> DataFrame:
        return self._orders.read()

    @staticmethod
    def _most_informed(df: DataFrame) -> DataFrame:
        return greatest_per_key(df, ["order_id"], ["messages"])
