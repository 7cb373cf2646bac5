"""Test the daily pipeline and the backfill jobs."""

import re
from types import SimpleNamespace

import pytest
from pyspark import StorageLevel
from pyspark.sql import DataFrameWriter

from orderlake.plans import runs
from orderlake.plans.silver import get_current_orders
from orderlake.quality.checks import RowCount
from orderlake.schemas import EXPORT_SCHEMAS
from tests.support.frames import collect_sorted_rows
from tests.support.messages import FileTopicProducer, bronze, exports, order
from tests.support.snapshots import sql_rows

NON_EMPTY_CHECK = RowCount(at_least=1)


def inputs(spark, *messages, state="AA"):
    customers = [
        {"customer_id": "c1", "customer_state": "AA"},
        {"customer_id": "c2", "customer_state": state},
    ]
    items = [
        {"order_id": message["key"].decode(), "price": "5"} for message in messages
    ]
    export = exports(spark, raw_customers=customers, raw_order_items=items)
    return SimpleNamespace(bronze=lambda: bronze(spark, messages), export=export)


def get_task_outcomes(tasks):
    return [
        (task.name, task.state, task.attempts, task.rows_written, task.failed_checks)
        for task in tasks
    ]


@pytest.fixture
def waits(monkeypatch):
    """Stub out sleep and record the requested delays in seconds."""
    delays = []
    monkeypatch.setattr(runs, "time", SimpleNamespace(sleep=delays.append))
    return delays


def test_gold_is_published_only_when_quality_checks_pass(spark, lake, waits):
    successful_run = runs.DailyRun(
        inputs(spark, order("a")), lake, size=NON_EMPTY_CHECK
    ).run()
    assert get_task_outcomes(successful_run) == [
        ("silver", "succeeded", 1, 1, None),
        ("quality", "succeeded", 1, None, 0),
        ("gold", "succeeded", 1, 5, None),
    ]
    published = collect_sorted_rows(lake.warehouse.read("fact_orders"))

    failed_run = runs.DailyRun(
        inputs(spark, order("a", "shipped"), order("b", "lost")),
        lake,
        size=NON_EMPTY_CHECK,
    ).run()
    assert get_task_outcomes(failed_run)[1:] == [
        ("quality", "failed", 2, None, 1),
        ("gold", "skipped", 0, None, None),
    ]
    assert waits == [300]
    assert collect_sorted_rows(lake.warehouse.read("fact_orders")) == published
    assert collect_sorted_rows(
        lake.check_report.read().filter("NOT success"), "check_name"
    ) == [("in_set",)]


def test_task_is_retried_after_transient_failure(spark, lake, waits):
    flaky_source = inputs(spark, order("a"))
    errors = [ConnectionError()]
    read_bronze = flaky_source.bronze

    def fail_once():
        if errors:
            raise errors.pop()
        return read_bronze()

    flaky_source.bronze = fail_once
    tasks = runs.DailyRun(flaky_source, lake, size=NON_EMPTY_CHECK).run(retry_wait=7)
    assert [(task.state, task.attempts) for task in tasks] == [
        ("succeeded", 2),
        ("succeeded", 1),
        ("succeeded", 1),
    ]
    assert waits == [7]


def test_invalid_orders_and_their_items_are_quarantined_idempotently(spark, lake):
    invalid_orders = [
        order("status", "lost"),
        order("time", order_purchase_timestamp=""),
        order("state", customer_id="c2"),
    ]
    source = inputs(spark, order("good"), *invalid_orders, state=None)
    for _ in range(2):
        tasks = runs.DailyRun(source, lake, size=NON_EMPTY_CHECK, set_aside=True).run(
            retry_wait=0
        )
        assert {task.state for task in tasks} == {"succeeded"}
        assert collect_sorted_rows(
            lake.warehouse.read("fact_order_items"), "order_id"
        ) == [("good",)]
        assert collect_sorted_rows(
            lake.quarantine("fact_orders").read(), "order_id", "reason"
        ) == [
            ("state", "no_customer"),
            ("status", "bad_status"),
            ("time", "no_purchase_time"),
        ]
        assert (
            collect_sorted_rows(lake.quarantine("fact_order_items").read(), "reason")
            == [("no_order",)] * 3
        )


def test_backfill_parses_orders_and_items_once_and_keeps_edge_case_rows(
    spark, lake, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_parquet(writer, path)

    purchases = [
        ("twice", "2025-01-02"),
        ("twice", "2025-01-02"),
        ("undated", None),
        ("odd", "soon"),
        (None, None),
    ]
    orders = [
        {
            "order_id": order_id,
            "customer_id": "c1",
            "order_purchase_timestamp": timestamp,
        }
        for order_id, timestamp in purchases
    ]
    items = [
        {"order_id": order_id, "price": "5"}
        for order_id in ("twice", "twice", "odd", None)
    ]
    export = exports(
        spark,
        raw_orders=orders,
        raw_order_items=items,
        raw_customers=[{"customer_id": "c1"}],
    )
    lake.exports.land_all(export, EXPORT_SCHEMAS)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    row_counts = runs.backfill(lake)

    assert (
        row_counts["fact_orders"],
        row_counts["fact_order_items"],
        row_counts["dim_seller"],
    ) == (2, 3, 0)
    assert collect_sorted_rows(
        lake.warehouse.read("fact_orders"), "order_id", "total_items"
    ) == [("twice", 2), ("undated", None)]
    first_columns_of_csv_scans = set(
        re.findall(r" Relation \[(\w+)#.* csv", "".join(plans))
    )
    assert first_columns_of_csv_scans == {
        "customer_id",
        "product_id",
        "product_category_name",
        "seller_id",
    }
    assert all(
        lake.export(name).storageLevel == StorageLevel.NONE for name in EXPORT_SCHEMAS
    )


def test_backfill_republishes_only_missing_orders_and_is_idempotent(spark, lake):
    producer = FileTopicProducer(lake.topic("orders"))
    producer(order("stored", "shipped"))
    rows = [
        {"order_id": order_id, "customer_id": "c1", "order_status": "created"}
        for order_id in ("stored", "lost", "lost")
    ]
    raw_orders = exports(spark, raw_orders=[*rows, {"order_id": "no customer"}])(
        "raw_orders"
    )
    assert [
        runs.backfill_missing_orders(lake, producer.topic, raw_orders).count()
        for _ in range(2)
    ] == [2, 0]
    assert collect_sorted_rows(lake.silver(), "order_id", "order_status") == [
        ("lost", "created"),
        ("stored", "shipped"),
    ]
    assert collect_sorted_rows(
        get_current_orders(lake.bronze())
    ) == collect_sorted_rows(lake.silver())
