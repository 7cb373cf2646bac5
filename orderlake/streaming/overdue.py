"""Alerts for orders that have no closed status in the topic by their SLA deadline.

Deadlines are evaluated in event time, defined as the maximum message timestamp seen so far. Inactive orders
therefore become overdue as other orders advance event time, and a replay produces the same alerts.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnotnull,
    isnull,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from orderlake.functions.times import date_of, timestamp_ntz_literal
from orderlake.operators.dedup import greatest_per_key
from orderlake.operators.joins import lookup
from orderlake.plans.bronze import to_bronze_rows
from orderlake.plans.silver import get_valid_order_messages
from orderlake.schemas import CLOSED_STATUSES, RECENCY_COLUMNS
from orderlake.sources.tables import UpsertTable, keep_all
from orderlake.sources.topics import Topic
from orderlake.streaming.job import (
    StreamJob,
    batch_label,
    collect_distinct_periods,
    with_batch_id,
    reused,
)

COMPLETION_SLA = timedelta(days=21)

_SUMMARY_COLUMNS = ("order_id", "first_seen", "deadline", "closed_at")
_OFFSETS_PER_SLICE = 1_000


class OverdueOrders(StreamJob):
    """Maintain a table of overdue order alerts, which late messages can update or retract.

    The state store tracks when each order was first seen and when it was closed. Each batch evaluates orders whose
    deadline has just passed and orders updated after their deadline. The former come from a watch list sorted by
    deadline. Statuses come from a log sorted by date and filtered to the relevant dates.
    The log excludes closed statuses, because an order closed at or before its deadline is not overdue.
    """

    def __init__(
        self, topic: Topic, folder: str, time_to_finish: timedelta = COMPLETION_SLA
    ) -> None:
        super().__init__(topic.spark, f"{folder}/progress")
        self._topic = topic
        self._time_to_finish = time_to_finish
        self._log = UpsertTable(
            self.spark, f"{folder}/status_log", keep_all, sort_by="day"
        )
        self._clock = UpsertTable(self.spark, f"{folder}/clock", keep_all)
        self._watch_list = UpsertTable(
            self.spark,
            f"{folder}/watch_list",
            _get_latest_order_states,
            sort_by="deadline",
        )
        self._judged = UpsertTable(
            self.spark, f"{folder}/alerts", _get_latest_order_states
        )

    def writer(self) -> DataStreamWriter:
        statuses = get_valid_order_messages(
            to_bronze_rows(self._topic.stream())
        ).select("order_id", "order_status", *RECENCY_COLUMNS)
        # Both sides of the union reuse this shuffle, so the topic is read and parsed once. Small offset ranges
        # colocate adjacent messages for partial aggregation while spreading a hot order ID across tasks.
        statuses = statuses.repartition(
            "partition", floor(col("offset") / _OFFSETS_PER_SLICE)
        )
        first_seen = F.min("kafka_timestamp")
        summaries = statuses.groupBy("order_id").agg(
            first_seen.alias("first_seen"),
            (first_seen + self._time_to_finish).alias("deadline"),
            F.min(when(_has_closed_status(), col("kafka_timestamp"))).alias(
                "closed_at"
            ),
        )
        self._judged.create(
            with_batch_id(summaries, 0).schema.add("status_at_deadline", "string")
        )
        combined = summaries.unionByName(statuses, allowMissingColumns=True)
        return combined.writeStream.outputMode("update").foreachBatch(self._apply)

    def result(self) -> DataFrame:
        alerts = self._judged.read().filter(_is_open_at_deadline())
        return alerts.select(
            "order_id", "first_seen", "deadline", "status_at_deadline", "closed_at"
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        with reused(batch_df):
            statuses = batch_df.filter(isnull("deadline")).select(
                "order_id", "order_status", *RECENCY_COLUMNS
            )
            self._log.upsert(
                statuses.filter(~_has_closed_status()).withColumn(
                    "day", date_of("kafka_timestamp")
                ),
                label,
            )
            self._clock.upsert(
                with_batch_id(
                    statuses.agg(F.max("kafka_timestamp").alias("time")), batch_id
                ),
                label,
            )

            prev_event_time, event_time = self._clock_around(batch_id)
            is_expired = col("deadline") < event_time
            updates = with_batch_id(
                batch_df.dropna(subset="deadline").select(*_SUMMARY_COLUMNS), batch_id
            )
            self._watch_list.upsert(updates.filter(~is_expired), label)
            # This may include a stale entry for an order, but the newer entry's result supersedes it on merge.
            expired = self._watch_list.read(
                lambda df: df.filter(is_expired & (col("deadline") >= prev_event_time))
            )
            with reused(
                _get_latest_order_states(
                    expired.unionByName(updates.filter(is_expired))
                )
            ) as due_orders:
                self._judged.upsert(
                    due_orders.join(
                        self._statuses(due_orders.filter(_is_open_at_deadline())),
                        "order_id",
                        "left",
                    ),
                    label,
                )

    def _clock_around(self, batch_id: int) -> list[Column]:
        event_times = self._clock.read().agg(
            F.max(when(col("batch_id") < batch_id, col("time"))), F.max("time")
        )
        return [
            timestamp_ntz_literal(event_time or datetime.min)
            for event_time in event_times.first()
        ]

    def _statuses(self, orders: DataFrame) -> DataFrame:
        dates = collect_distinct_periods(
            orders, explode(sequence(date_of("first_seen"), date_of("deadline")))
        )
        history = lookup(
            self._log.read().filter(col("day").isin(dates)), orders, "order_id", "inner"
        )
        latest_status = F.max(struct(*RECENCY_COLUMNS, "order_status"))[
            "order_status"
        ].alias("status_at_deadline")
        return (
            history.filter(col("kafka_timestamp") <= col("deadline"))
            .groupBy("order_id")
            .agg(latest_status)
        )


def _has_closed_status() -> Column:
    return isnotnull("order_status") & col("order_status").isin(*CLOSED_STATUSES)


def _is_open_at_deadline() -> Column:
    return isnull("closed_at") | (col("closed_at") > col("deadline"))


def _get_latest_order_states(orders: DataFrame) -> DataFrame:
    return greatest_per_key(orders, ["order_id"], ["batch_id"])
