"""Queries that run each streaming job on a snapshot's topics until all available messages are processed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderlake.lake import Lake
from orderlake.plans.bronze import summarise_growth_by_run, split_by_arrival
from orderlake.plans.gold import dim_product
from orderlake.schemas import REPLAY_SOURCE
from orderlake.snapshot import FIRST_LOAD_END, ITEM_MESSAGES, ORDER_MESSAGES, Snapshot
from orderlake.sources.scratch import materialize, scratch_path
from orderlake.sources.topics import MAX_MESSAGES_PER_BATCH, FileTopic
from orderlake.streaming.ingest import BronzeIngest, DeduplicatingIngest
from orderlake.streaming.items import CategoryRevenueStream, OrderLinesStream
from orderlake.streaming.monitors import HourlyStatusCounts, QualityMonitor
from orderlake.streaming.orders import OrdersStream
from orderlake.streaming.overdue import OverdueOrders
from orderlake.streaming.pairs import OrderItemPairs

# A snapshot contains the entire topic. Split it into at least this many micro-batches, each capped by ``intake``.
MIN_BATCHES = 3
FILES_PER_BATCH = 1_000

# When backfilling years of messages, each micro-batch spans weeks rather than minutes.
CATCH_UP_PERIOD = timedelta(days=30)


def bronze_ingest(
    spark: SparkSession, data_dir: str, source_system: str = REPLAY_SOURCE
) -> DataFrame:
    """Ingest the entire order topic and return the bronze table without ``ingestion_timestamp``."""
    lake = Lake.scratch(spark)
    job = BronzeIngest(
        Snapshot(spark, data_dir).topic(),
        lake.bronze_path,
        lake.bronze_progress_path,
        source_system,
    )
    return job.catch_up().drop("ingestion_timestamp")


def bronze_restart(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = FIRST_LOAD_END,
    batch_limit: int = FILES_PER_BATCH,
) -> DataFrame:
    """Simulate restarts and summarise bronze per partition after each of three runs that share a checkpoint.

    The first run reads the topic as of ``stop_at``, the second reads the rest, and the third finds no new messages.
    """
    lake = Lake.scratch(spark)
    messages = Snapshot(spark, data_dir).topic().read()
    topic = FileTopic(spark, scratch_path(spark, "topic"), batch_limit)
    job = BronzeIngest(topic, lake.bronze_path, lake.bronze_progress_path)
    run_results = []
    for new_messages in split_by_arrival(messages, stop_at):
        topic.append(new_messages)
        run_results.append(job.catch_up())
    run_results.append(job.catch_up())
    return summarise_growth_by_run(run_results)


def stream_drop_resends(
    spark: SparkSession, data_dir: str, intake: int = MAX_MESSAGES_PER_BATCH
) -> DataFrame:
    """Return the deduplicated, non-empty payloads of the order topic."""
    lake = Lake.scratch(spark)
    topic = _rate_limited_topic(spark, data_dir, intake)
    return (
        DeduplicatingIngest(topic, lake.bronze_path, lake.bronze_progress_path)
        .catch_up()
        .select("raw_payload")
    )


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, intake: int = MAX_MESSAGES_PER_BATCH
) -> DataFrame:
    """Upsert each micro-batch and return the current state of every order."""
    return OrdersStream(
        _rate_limited_topic(spark, data_dir, intake), scratch_path(spark, "orders")
    ).catch_up()


def stream_overdue_orders(
    spark: SparkSession, data_dir: str, intake: int = MAX_MESSAGES_PER_BATCH
) -> DataFrame:
    """Return alerts for orders that were not finished within 21 days of their first message."""
    return OverdueOrders(
        _rate_limited_topic(spark, data_dir, intake), scratch_path(spark, "overdue")
    ).catch_up()


def stream_hourly_status_counts(
    spark: SparkSession, data_dir: str, intake: int = MAX_MESSAGES_PER_BATCH
) -> DataFrame:
    """Count messages and distinct orders per hour and status."""
    return HourlyStatusCounts(
        _rate_limited_topic(spark, data_dir, intake), scratch_path(spark, "hourly")
    ).catch_up()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, intake: int = MAX_MESSAGES_PER_BATCH
) -> DataFrame:
    """Count invalid order messages per day and flag days with an error rate above 5%."""
    return QualityMonitor(
        _rate_limited_topic(spark, data_dir, intake), scratch_path(spark, "monitor")
    ).catch_up()


def stream_item_ingest(
    spark: SparkSession, data_dir: str, intake: int = MAX_MESSAGES_PER_BATCH
) -> DataFrame:
    """Return the current order lines from the item topic, with corrections applied."""
    return OrderLinesStream(
        _rate_limited_topic(spark, data_dir, intake, ITEM_MESSAGES),
        scratch_path(spark, "lines"),
    ).catch_up()


def stream_category_revenue(
    spark: SparkSession, data_dir: str, intake: int = MAX_MESSAGES_PER_BATCH
) -> DataFrame:
    """Aggregate revenue and freight from the item topic by message date and product category."""
    snapshot = Snapshot(spark, data_dir)
    products = materialize(
        dim_product(snapshot.export("raw_products"), snapshot.export("raw_categories"))
    )
    topic = _rate_limited_topic(spark, data_dir, intake, ITEM_MESSAGES)
    return CategoryRevenueStream(
        topic, scratch_path(spark, "revenue"), lambda: products
    ).catch_up()


def stream_order_item_join(
    spark: SparkSession,
    data_dir: str,
    intake: int = MAX_MESSAGES_PER_BATCH,
    period: timedelta = CATCH_UP_PERIOD,
) -> DataFrame:
    """Left join each order creation message to the item messages sent within an hour of it."""
    orders, items = (
        _rate_limited_topic(spark, data_dir, intake, name)
        for name in (ORDER_MESSAGES, ITEM_MESSAGES)
    )
    return OrderItemPairs(
        orders, items, scratch_path(spark, "pairs"), period=period
    ).catch_up()


def _rate_limited_topic(
    spark: SparkSession, data_dir: str, intake: int, name: str = ORDER_MESSAGES
) -> FileTopic:
    return Snapshot(spark, data_dir).topic(name).in_batches(MIN_BATCHES, intake)
