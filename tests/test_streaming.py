"""Tests that streaming jobs produce the same results regardless of batching, restarts or failures."""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderlake.snapshot import Snapshot
from orderlake.sources.tables import Table
from orderlake.sources.topics import FileTopic
from orderlake.streaming import overdue, pairs
from orderlake.streaming.ingest import BronzeIngest, DeduplicatingIngest
from orderlake.streaming.items import CategoryRevenueStream, OrderLinesStream
from orderlake.streaming.monitors import HourlyStatusCounts, QualityMonitor
from orderlake.streaming.orders import OrdersStream
from orderlake.streaming.overdue import OverdueOrders
from orderlake.streaming.pairs import OrderItemPairs
from orderlake.streaming.queries import CATCH_UP_PERIOD
from tests.support.frames import assert_same_rows, create_df, collect_sorted_rows
from tests.support.messages import FileTopicProducer, day, item_message, order
from tests.support.snapshots import sql_result

# Maps the name of each job's reference SQL query to a factory that takes both topics, the product dimension and a directory.
JOBS = {
    "bronze_ingest": lambda orders, folder, **_: BronzeIngest(
        orders, f"{folder}/rows", f"{folder}/progress"
    ),
    "stream_drop_resends": lambda orders, folder, **_: DeduplicatingIngest(
        orders, f"{folder}/rows", f"{folder}/progress"
    ),
    "stream_silver_upsert": lambda orders, folder, **_: OrdersStream(orders, folder),
    "stream_overdue_orders": lambda orders, folder, **_: OverdueOrders(orders, folder),
    "stream_hourly_status_counts": lambda orders, folder, **_: HourlyStatusCounts(
        orders, folder
    ),
    "stream_quality_monitor": lambda orders, folder, **_: QualityMonitor(
        orders, folder
    ),
    "stream_item_ingest": lambda items, folder, **_: OrderLinesStream(items, folder),
    "stream_category_revenue": lambda items, folder, products, **_: CategoryRevenueStream(
        items, folder, products
    ),
    "stream_order_item_join": lambda orders, items, folder, **_: OrderItemPairs(
        orders, items, folder, period=CATCH_UP_PERIOD
    ),
}
NUM_MESSAGE_BATCHES = 3


def write_message_batch(snapshot_path, topic_name, topic_dir, batch_index):
    """Write a random third of a topic's messages to a directory to simulate late-arriving data."""
    messages = pq.read_table(f"{snapshot_path}/{topic_name}.parquet")
    shuffled_indices = random.Random(5).sample(range(len(messages)), len(messages))
    topic_dir.mkdir(exist_ok=True)
    pq.write_table(
        messages.take(shuffled_indices[batch_index::NUM_MESSAGE_BATCHES]),
        topic_dir / f"{batch_index}.parquet",
    )


def delete_checkpoint_commit(job, batch_id):
    """Delete a batch's checkpoint commit files to simulate a crash just before it commits."""
    for file in Path(job.progress_path, "commits").glob(f"*{batch_id}*"):
        file.unlink()


@pytest.fixture
def send(lake):
    return FileTopicProducer(lake.topic("topic"))


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_late_messages_restarts_and_batch_replay(
    spread_spark, odd_snapshot, tmp_path, name
):
    def create_job():
        return JOBS[name](
            orders=FileTopic(spread_spark, str(tmp_path / "order_messages")),
            items=FileTopic(spread_spark, str(tmp_path / "item_messages")),
            products=lambda: Snapshot(spread_spark, odd_snapshot).star().dim_product,
            folder=str(tmp_path / "job"),
        )

    for batch_index in range(NUM_MESSAGE_BATCHES):
        for topic in ("order_messages", "item_messages"):
            write_message_batch(odd_snapshot, topic, tmp_path / topic, batch_index)
        result_df = create_job().catch_up()
        if batch_index == 1:
            delete_checkpoint_commit(create_job(), batch_id=1)
    columns, expected = sql_result(name, odd_snapshot)
    assert_same_rows(result_df.select(*columns).collect(), expected)


def test_correction_reassigns_revenue_after_failure_between_writes(
    spark, send, lake, monkeypatch
):
    def create_job(category):
        products_df = create_df(
            spark,
            "product_id string, product_category_name_english string",
            [("p1", category)],
        )
        return CategoryRevenueStream(send.topic, lake.root, lambda: products_df)

    original_commit = Table._commit

    def fail_on_totals_commit(table, *args):
        if table.path.endswith("totals"):
            raise ConnectionError
        original_commit(table, *args)

    send(item_message("a", price=10.0))
    assert collect_sorted_rows(create_job("toys").catch_up()) == [
        (date(2025, 1, 1), "toys", 1, 10.0, 1.0)
    ]
    send(item_message("a", price=12.5, at=1))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "_commit", fail_on_totals_commit)
        create_job("games").catch_up()
    assert collect_sorted_rows(create_job("games").catch_up()) == [
        (date(2025, 1, 2), "games", 1, 12.5, 1.0)
    ]


def test_outlier_price_correction_restores_exact_revenue_and_rewrites_only_affected_day(
    spark, send, lake
):
    products_df = create_df(
        spark, "product_id string, product_category_name_english string", []
    )
    job = CategoryRevenueStream(send.topic, lake.root, lambda: products_df)
    send(
        item_message("a", price=10.0),
        item_message("b", price=1e20),
        item_message("c", at=9),
    )
    initial_files = set(job.catch_up().inputFiles())
    send(item_message("b", price=5.0))
    corrected_df = job.catch_up()
    assert collect_sorted_rows(corrected_df, "message_date", "revenue") == [
        (day(0).date(), 15.0),
        (day(9).date(), 10.0),
    ]
    assert (
        spark.read.parquet(*set(corrected_df.inputFiles()) - initial_files).count() == 1
    )


def test_invalid_item_messages_are_quarantined(send, lake):
    send(item_message("a"), item_message("a", line="first"), item_message(None))
    job = OrderLinesStream(send.topic, lake.root)
    assert job.catch_up().count() == 1
    assert collect_sorted_rows(job.quarantine.read(), "offset", "reason") == [
        (1, "no_line_number"),
        (2, "no_order_id"),
    ]


def test_overdue_alert_is_raised_then_updated_and_retracted_by_late_messages(
    send, lake
):
    def send_and_collect_alerts(*messages):
        send(*messages)
        job = OverdueOrders(send.topic, lake.root, time_to_finish=timedelta(days=10))
        return collect_sorted_rows(
            job.catch_up(), "order_id", "deadline", "status_at_deadline"
        )

    assert (
        send_and_collect_alerts(
            order("a", "approved", at=5),
            order("a", "invoiced", at=8),
            order("a", "shipped", at=14),
        )
        == []
    )
    assert send_and_collect_alerts(order("other", at=16)) == [("a", day(15), "shipped")]
    assert send_and_collect_alerts(order("a", "created", at=0)) == [
        ("a", day(10), "invoiced")
    ]
    assert send_and_collect_alerts(order("a", "canceled", at=10)) == []


def test_stale_deadline_raises_no_alert_when_event_time_passes_it(send, lake):
    job = OverdueOrders(send.topic, lake.root, time_to_finish=timedelta(days=10))
    for message in (
        order("a", at=20),
        order("a", "delivered", at=0),
        order("other", at=31),
    ):
        send(message)
        assert job.catch_up().collect() == []


def test_overdue_job_reads_each_message_once_and_stores_only_required_state(send, lake):
    send(
        order("done"),
        order("done", "delivered", at=1),
        order("silent"),
        order("new", at=30),
    )
    query = OverdueOrders(send.topic, lake.root).start()
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 4
    assert collect_sorted_rows(lake.table("watch_list").read(), "order_id") == [
        ("new",)
    ]
    assert (
        collect_sorted_rows(lake.table("status_log").read(), "order_status")
        == [("created",)] * 3
    )


def test_overdue_job_handles_missing_statuses_duplicates_and_fully_invalid_batches(
    send, lake
):
    def send_and_collect_alerts(*messages):
        send(*messages)
        return collect_sorted_rows(
            OverdueOrders(send.topic, lake.root).catch_up(),
            "order_id",
            "status_at_deadline",
            "closed_at",
        )

    assert (
        send_and_collect_alerts(order(None), order("no customer", customer_id=None))
        == []
    )
    assert (
        send_and_collect_alerts(
            order("a"),
            order("a", None, at=1),
            order("b", ""),
            order("c"),
            order("c", at=21),
        )
        == []
    )
    assert send_and_collect_alerts(order("c"), order("c", "delivered", at=22)) == [
        ("a", None, None),
        ("b", None, None),
        ("c", "created", day(22)),
    ]


def test_status_log_splits_skewed_order_across_tasks(send, lake, monkeypatch):
    monkeypatch.setattr(overdue, "_OFFSETS_PER_SLICE", 10)
    send(*[order("busy")] * 200, order("busy", "shipped"), order("other", at=22))
    alerts_df = OverdueOrders(send.topic, lake.root).catch_up()
    assert collect_sorted_rows(alerts_df, "order_id", "status_at_deadline") == [
        ("busy", "shipped")
    ]
    rows_per_file_df = (
        lake.table("status_log").read().groupBy("_metadata.file_path").count()
    )
    assert max(count for _, count in rows_per_file_df.collect()) < 100


def test_late_item_replaces_unmatched_order_row(send, lake):
    def run_join():
        OrderItemPairs(send.topic, send_item.topic, lake.root).catch_up()
        return lake.table("pairs").read()

    send_item = FileTopicProducer(lake.topic("items"))
    send(order("a"), order("much later", at=400), order("not new", "shipped"))
    send_item(item_message("a", line=1, at=1.01 / 24))
    before_df = run_join()
    assert collect_sorted_rows(before_df, "order_id", "item_sequence") == [
        ("a", None),
        ("much later", None),
    ]
    send_item(
        item_message("a", line=2, at=-1 / 24), item_message("a", line=3, at=1 / 24)
    )
    after_df = run_join()
    assert collect_sorted_rows(after_df, "order_id", "item_sequence") == [
        ("a", 2),
        ("a", 3),
        ("much later", None),
    ]
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 1


def test_order_item_join_splits_skewed_order_across_tasks(
    spread_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(pairs, "_ORDER_MESSAGES_PER_TILE", 10)
    send_order, send_item = (
        FileTopicProducer(FileTopic(spread_spark, str(tmp_path / name)))
        for name in ("orders", "items")
    )
    send_order(*[order("a")] * 200)
    send_item(item_message("a", line=1), item_message("a", line=2))
    result_df = OrderItemPairs(
        send_order.topic, send_item.topic, str(tmp_path)
    ).catch_up()
    assert collect_sorted_rows(result_df, "order_offset", "item_sequence") == [
        (n, line) for n in range(200) for line in (1, 2)
    ]
    assert len(result_df.inputFiles()) == 3
