"""Streaming jobs that compute volume and data quality metrics for the order topic."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from orderlake.functions.logic import any_of
from orderlake.functions.times import date_of, hour_of
from orderlake.functions.values import read_time
from orderlake.operators.dedup import greatest_per_key
from orderlake.plans.bronze import to_bronze_rows
from orderlake.plans.silver import parse_orders, get_valid_order_messages
from orderlake.quality.gate import KNOWN_STATUS_CHECK
from orderlake.sources.tables import UpsertTable
from orderlake.sources.topics import Topic
from orderlake.streaming.job import StreamJob, create_upsert_writer

ALARM_RATE_THRESHOLD = Decimal("0.05")


class HourlyStatusCounts(StreamJob):
    """Compute message counts and exact distinct order counts per clock hour and status.

    Streaming aggregations don't support exact distinct counts, so the state has one group per hour, status and order,
    plus a group with a null order ID that counts all messages for the hour and status. All rows in a batch share an
    ingestion timestamp, so an updated group with equal min and max ingestion timestamps is new and adds one order.
    """

    def __init__(self, topic: Topic, folder: str) -> None:
        super().__init__(topic.spark, f"{folder}/progress")
        self._topic = topic
        self._counts = UpsertTable(self.spark, f"{folder}/counts", self._combined)

    def writer(self) -> DataStreamWriter:
        messages = get_valid_order_messages(
            to_bronze_rows(self._topic.stream())
        ).select(
            hour_of("kafka_timestamp").alias("hour_start"),
            "order_status",
            explode(array("order_id", lit(None))).alias("order_id"),
            "ingestion_timestamp",
        )
        is_new = F.min("ingestion_timestamp") == F.max("ingestion_timestamp")
        counts = messages.groupBy("hour_start", "order_status", "order_id").agg(
            when(isnull("order_id"), count("*")).alias("messages"),
            (isnotnull("order_id") & is_new).cast("bigint").alias("orders"),
        )
        return create_upsert_writer(counts, self._counts, prepare=self._combined)

    def result(self) -> DataFrame:
        return self._counts.read()

    @staticmethod
    def _combined(df: DataFrame) -> DataFrame:
        """Merge counts per hour and status. ``messages`` is cumulative, while ``orders`` is a per-batch delta."""
        grouped = df.groupBy("hour_start", "order_status")
        return grouped.agg(
            F.max("messages").alias("messages"), F.sum("orders").alias("orders")
        )


class QualityMonitor(StreamJob):
    """Count messages that fail quality checks per day, and flag days whose failure rate exceeds the threshold."""

    def __init__(
        self, topic: Topic, folder: str, alarm_threshold: Decimal = ALARM_RATE_THRESHOLD
    ) -> None:
        super().__init__(topic.spark, f"{folder}/progress")
        self._topic = topic
        self._alarm_share = alarm_threshold
        self._days = UpsertTable(self.spark, f"{folder}/days", self._most_informed)

    def writer(self) -> DataStreamWriter:
        is_valid = isnull("reason")
        failure_flags = {
            "unusable": ~is_valid,
            "bad_status": is_valid & KNOWN_STATUS_CHECK.is_broken(),
            "no_purchase_time": is_valid
            & read_time("order_purchase_timestamp").isNull(),
            "key_mismatch": is_valid & ~col("message_key").eqNullSafe(col("order_id")),
        }
        daily_counts = (
            parse_orders(to_bronze_rows(self._topic.stream()))
            .withColumns(failure_flags)
            .groupBy(date_of("kafka_timestamp").alias("message_date"))
            .agg(
                count("*").alias("messages"),
                *(count_if(name).alias(name) for name in failure_flags),
                count_if(any_of(map(col, failure_flags))).alias("faulty"),
            )
        )
        return create_upsert_writer(
            daily_counts.withColumn(
                "alarm", col("faulty") > col("messages") * self._alarm_share
            ),
            self._days,
        )

    def result(self) -> DataFrame:
        return self._days.read()

    @staticmethod
    def _most_informed(df: DataFrame) -> DataFrame:
        return greatest_per_key(df, ["message_date"], ["messages"])
