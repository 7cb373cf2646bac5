"""Streaming jobs that maintain current order lines and live revenue from the item topic."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from orderlake.functions.money import money_sum_or_zero
from orderlake.functions.times import date_of
from orderlake.operators.dedup import greatest_per_key
from orderlake.operators.joins import lookup
from orderlake.plans import silver
from orderlake.plans.bronze import to_bronze_rows
from orderlake.schemas import RECENCY_COLUMNS
from orderlake.sources.tables import UpsertTable, keep_all
from orderlake.sources.topics import Topic
from orderlake.streaming.job import (
    StreamJob,
    batch_label,
    collect_distinct_periods,
    with_batch_id,
    reused,
)

_TOTALS_SCHEMA = "message_date date, category string, line_count bigint, revenue double, freight double, batch_id bigint"


class OrderLinesStream(StreamJob):
    """Maintain the latest state of each order line and quarantine invalid messages.

    The table's merge keeps the latest message, so the query is stateless and handles late data correctly.
    """

    def __init__(self, topic: Topic, folder: str) -> None:
        super().__init__(topic.spark, f"{folder}/progress")
        self._topic = topic
        self.lines = UpsertTable(self.spark, f"{folder}/lines", silver.newest_lines)
        self.quarantine = UpsertTable(self.spark, f"{folder}/quarantine", keep_all)

    def writer(self) -> DataStreamWriter:
        parsed = silver.parse_items(to_bronze_rows(self._topic.stream()))
        self.lines.create(silver.newest_lines(parsed).schema)
        self.quarantine.create(silver.get_rejected_messages(parsed).schema)
        rejected_payload = when(isnotnull("reason"), col("raw_payload"))
        return parsed.withColumn(
            "raw_payload", rejected_payload
        ).writeStream.foreachBatch(self._apply)

    def result(self) -> DataFrame:
        return self.lines.read().drop("partition", "offset")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with reused(batch_df):
            self.quarantine.upsert(
                silver.get_rejected_messages(batch_df), batch_label(batch_id)
            )
            self.lines.upsert(
                silver.newest_lines(silver.usable(batch_df)), batch_label(batch_id)
            )


class CategoryRevenueStream(StreamJob):
    """Maintain revenue and freight per day and category, counting each order line once using its latest message.

    The state store tracks each line's latest message and the dates of all its messages. Each batch records its lines
    under the latest date and writes tombstones for the other dates, then recomputes those dates from the line
    entries, which are sorted by date. Totals are never carried forward, so a correction fully replaces a wrong price.

    ``dim_product`` is called once per batch and should return a materialized table. A line keeps its category until
    its next message.
    """

    def __init__(
        self, topic: Topic, folder: str, dim_product: Callable[[], DataFrame]
    ) -> None:
        super().__init__(topic.spark, f"{folder}/progress")
        self._topic = topic
        self._dim_product = dim_product
        self._booked = UpsertTable(
            self.spark,
            f"{folder}/booked_lines",
            _get_latest_line_entries,
            sort_by="message_date",
        )
        self._totals = UpsertTable(
            self.spark, f"{folder}/totals", _get_latest_daily_totals
        )

    def writer(self) -> DataStreamWriter:
        self._totals.create(StructType.fromDDL(_TOTALS_SCHEMA))
        messages = silver.get_valid_item_messages(to_bronze_rows(self._topic.stream()))
        lines = messages.groupBy(*silver.LINE_KEY).agg(
            F.max(
                struct(*RECENCY_COLUMNS, "product_id", "price", "freight_value")
            ).alias("newest"),
            collect_set(date_of("kafka_timestamp")).alias("days"),
        )
        lines_by_date = lines.select(
            *silver.LINE_KEY, "newest.*", explode("days").alias("message_date")
        )
        return lines_by_date.writeStream.outputMode("update").foreachBatch(self._apply)

    def result(self) -> DataFrame:
        return self._totals.read().filter(col("line_count") > 0).drop("batch_id")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        categories = self._dim_product().select(
            "product_id", col("product_category_name_english").alias("category")
        )
        is_latest_date = date_of("kafka_timestamp") == col("message_date")
        entry = when(
            is_latest_date, struct("category", "price", "freight_value")
        ).alias("entry")
        with reused(batch_df):
            line_entries = lookup(batch_df, categories, "product_id").select(
                *silver.LINE_KEY, "message_date", entry
            )
            self._booked.upsert(
                with_batch_id(line_entries, batch_id), batch_label(batch_id)
            )
            is_affected_date = col("message_date").isin(
                collect_distinct_periods(batch_df, col("message_date"))
            )

        affected_entries = self._booked.read(
            narrow=lambda df: df.filter(is_affected_date)
        )
        totals = affected_entries.groupBy("message_date", "entry.category").agg(
            count("entry").alias("line_count"),
            money_sum_or_zero("entry.price").alias("revenue"),
            money_sum_or_zero("entry.freight_value").alias("freight"),
        )
        self._totals.upsert(with_batch_id(totals, batch_id), batch_label(batch_id))


def _get_latest_line_entries(bookings: DataFrame) -> DataFrame:
    return greatest_per_key(bookings, [*silver.LINE_KEY, "message_date"], ["batch_id"])


def _get_latest_daily_totals(totals: DataFrame) -> DataFrame:
    """Return each date's totals from its latest batch. A date with only tombstones has one row with zero lines."""
    is_latest = col("batch_id") == F.max("batch_id").over(
        Window.partitionBy("message_date")
    )
    return (
        totals.withColumn("is_latest", is_latest).filter("is_latest").drop("is_latest")
    )
