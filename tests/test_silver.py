"""Tests for the silver transformations and the stored silver table. Invalid messages are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest

from orderlake.plans import silver, silver_store
from orderlake.plans.silver_store import (
    RefreshCounts,
    SilverCounts,
    build_silver,
    merge_into_silver,
    read_silver,
)
from orderlake.reports.progress import open_orders
from orderlake.streaming.ingest import BronzeIngest
from tests.support.frames import sort_rows, collect_sorted_rows
from tests.support.messages import (
    FileTopicProducer,
    bronze,
    day,
    item_message,
    message,
    order,
)
from tests.support.snapshots import NAN, STATUSES


def folders(lake):
    files = Path(lake.silver_path).glob("order_status=*/*/*.parquet")
    return sorted({file.parts[-3].removeprefix("order_status=") for file in files})


def get_order_statuses(orders_df):
    return collect_sorted_rows(orders_df, "order_id", "order_status")


def test_selects_latest_message_by_timestamp_then_partition_then_offset(spark):
    messages = [
        *(order("time", "shipped", at=2), order("time", "created", at=1)),
        *(
            {**order("partition", "approved"), "partition": 1},
            order("partition", "created"),
        ),
        *(order("offset", "shipped"), order("offset", "canceled")),
    ]
    expected = [("offset", "canceled"), ("partition", "approved"), ("time", "shipped")]
    assert (
        get_order_statuses(silver.get_current_orders(bronze(spark, messages)))
        == expected
    )


def test_falls_back_to_latest_valid_message(spark):
    messages = [
        order("a", "shipped"),
        order("a", "delivered", at=1, customer_id=NAN),
        message("{", at=2, key="a"),
    ]
    assert get_order_statuses(silver.get_current_orders(bronze(spark, messages))) == [
        ("a", "shipped")
    ]


def test_reads_ingestion_timestamp_from_envelope_and_order_id_from_payload(spark):
    order_message = {
        **order("in payload", ingestion_timestamp="2001-01-01T00:00:00"),
        "key": b"in key",
    }
    (row,) = silver.get_current_orders(bronze(spark, [order_message])).collect()
    assert row.order_id == "in payload" and row.ingestion_timestamp > datetime(
        2020, 1, 1
    )


def test_reports_rejection_reasons_and_outcome_counts(spark):
    invalid_messages = [
        message(None),
        message(""),
        message("[]"),
        message("{}"),
        order("a", customer_id=None),
    ]
    bronze_df = bronze(spark, [*invalid_messages, order(""), order("a"), order("a")])
    reasons = ["empty", "empty", "malformed", "no_order_id", "no_customer_id"]
    assert collect_sorted_rows(
        silver.get_rejected_messages(silver.parse_orders(bronze_df)), "offset", "reason"
    ) == list(enumerate(reasons))
    assert collect_sorted_rows(silver.count_message_outcomes(bronze_df)) == [
        (8, 3, 1, 1, 1, 2)
    ]


def test_item_requires_integer_line_number_but_allows_null_price(spark):
    parsed_df = silver.parse_items(
        bronze(
            spark,
            [
                item_message("a", 1.0),
                item_message("a", " 2 ", "12,50"),
                item_message("a", 3, "4.5"),
            ],
        )
    )
    assert collect_sorted_rows(silver.usable(parsed_df), "item_sequence", "price") == [
        (2, None),
        (3, 4.5),
    ]
    assert collect_sorted_rows(silver.get_rejected_messages(parsed_df), "reason") == [
        ("no_line_number",)
    ]


def test_rebuild_removes_stale_rows_and_partitions(spark, lake):
    bronze_df = bronze(
        spark,
        [
            order("a", "created"),
            order("a", "shipped", at=2),
            order("b", "approved", at=3),
        ],
    )
    assert build_silver(bronze_df, lake.silver_path) == SilverCounts(
        usable_messages=3, orders=2
    )
    assert folders(lake) == ["approved", "shipped"]
    build_silver(bronze_df, lake.silver_path, as_of=day(2))
    assert (folders(lake), get_order_statuses(lake.silver())) == (
        ["created"],
        [("a", "created")],
    )


def test_status_values_round_trip_through_partition_paths(spark, lake):
    build_silver(
        bronze(spark, [order(f"o{n}", status) for n, status in enumerate(STATUSES)]),
        lake.silver_path,
    )
    assert get_order_statuses(lake.silver()) == sort_rows(
        (f"o{n}", status or None) for n, status in enumerate(STATUSES)
    )
    assert collect_sorted_rows(
        read_silver(spark, lake.silver_path, STATUSES[-1:]), "order_status"
    ) == [(STATUSES[-1],)]


def test_build_refuses_to_overwrite_non_silver_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="Refusing"):
        build_silver(bronze(spark, [order("a")]), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_open_orders_prunes_closed_status_partitions(spark, lake):
    estimated_delivery = {"order_estimated_delivery_date": "2025-01-05"}
    build_silver(
        bronze(
            spark,
            [
                order("open", "shipped", **estimated_delivery),
                order("done", "delivered"),
            ],
        ),
        lake.silver_path,
    )
    for file in Path(lake.silver_path, "order_status=delivered").rglob("*.parquet"):
        file.write_bytes(b"no longer Parquet")
    open_orders_df = open_orders(spark, lake.silver_path, date(2025, 1, 11))
    assert collect_sorted_rows(open_orders_df, "order_id", "age_days", "overdue") == [
        ("open", 10, True)
    ]


@pytest.mark.parametrize("old_status", ["created", None])
@pytest.mark.parametrize("folder_stays", [True, False])
def test_merge_moves_orders_between_partitions_and_ignores_stale_messages(
    spark, lake, old_status, folder_stays
):
    remaining_orders = [order("stays", old_status)] if folder_stays else []
    first_batch = [
        order("moves", old_status),
        order("kept", "shipped", at=5),
        *remaining_orders,
    ]
    second_batch = [
        order("moves", "delivered", at=6),
        order("kept", "approved", at=1),
        order("new", "invoiced", at=6),
    ]
    build_silver(bronze(spark, first_batch), lake.silver_path)

    actions_df = merge_into_silver(
        bronze(spark, second_batch, len(first_batch)), lake.silver_path
    )
    assert collect_sorted_rows(actions_df) == [
        ("moves", "updated"),
        ("new", "inserted"),
    ]
    assert get_order_statuses(lake.silver()) == get_order_statuses(
        silver.get_current_orders(bronze(spark, first_batch + second_batch))
    )
    assert len(folders(lake)) == 3 + folder_stays
    assert merge_into_silver(
        bronze(spark, second_batch, len(first_batch)), lake.silver_path
    ).isEmpty()


@pytest.fixture
def land(lake):
    """Return a function that ingests messages into bronze as a single batch."""
    producer = FileTopicProducer(lake.topic("orders"))

    def ingest_batch(*messages):
        producer(*messages)
        return BronzeIngest(
            producer.topic, lake.bronze_path, lake.bronze_progress_path
        ).catch_up()

    return ingest_batch


def run_silver_refresh(lake):
    return silver_store.refresh_silver(lake.spark, lake.bronze_path, lake.silver_path)


def test_refresh_reads_only_new_bronze_files_and_preserves_unaffected_partitions(
    lake, land
):
    build_silver(
        land(order("january", "delivered"), order("lost", "canceled")),
        lake.silver_path,
        whole=True,
    )
    initial_silver_files = set(lake.silver().inputFiles())
    processed_bronze_files = list(Path(lake.bronze_path).glob("*.parquet"))
    land(
        order("new"),
        order("march", "delivered", order_purchase_timestamp="2025-03-01"),
        order("january", at=-1),
    )
    for file in processed_bronze_files:
        file.write_bytes(b"no longer Parquet")
    assert run_silver_refresh(lake) == RefreshCounts(messages=3, inserted=2, updated=0)
    assert initial_silver_files < set(lake.silver().inputFiles())
    assert run_silver_refresh(lake) == RefreshCounts()


def test_refresh_rejects_point_in_time_table(lake, land):
    bronze_df = land(order("a"), order("a", "delivered", at=5))
    run_silver_refresh(lake)
    build_silver(bronze_df, lake.silver_path, as_of=day(1), whole=True)
    with pytest.raises(silver_store.MissingCheckpointError):
        run_silver_refresh(lake)


@pytest.mark.parametrize(
    "step", ["_write_journal", "_overwrite", "_overwrite_without_rows"]
)
def test_failed_refresh_keeps_silver_consistent_and_retry_loses_no_messages(
    spark, lake, land, monkeypatch, step
):
    land(order("moves", "a/b=c"), order("stays", "shipped"))
    run_silver_refresh(lake)
    land(order("moves", "delivered", at=1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(silver_store, step, lambda *_: 1 / 0)
        run_silver_refresh(lake)
    assert get_order_statuses(lake.silver()) == [
        ("moves", "a/b=c" if "journal" in step else "delivered"),
        ("stays", "shipped"),
    ]

    bronze_df = land(order("later", "shipped"))
    run_silver_refresh(lake)
    assert collect_sorted_rows(lake.silver()) == collect_sorted_rows(
        silver.get_current_orders(bronze_df)
    )
    assert get_order_statuses(
        spark.read.parquet(lake.silver_path)
    ) == get_order_statuses(lake.silver())
