"""Tests for message and file ingestion and for bronze compaction. The malformed input is synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import isnull

from orderlake.plans import landing
from orderlake.plans.bronze import (
    CompactionMismatch,
    compact_bronze,
    validate_same_rows,
    split_by_arrival,
)
from orderlake.schemas import BRONZE_SCHEMA
from orderlake.sources.topics import FileTopic
from orderlake.streaming.ingest import BronzeIngest
from tests.support.frames import collect_sorted_rows
from tests.support.messages import (
    FileTopicProducer,
    bronze,
    day,
    envelopes,
    message,
    order,
)


@pytest.fixture
def send(spark, tmp_path):
    return FileTopicProducer(FileTopic(spark, str(tmp_path / "topic"), batch_limit=1))


def make_bronze_ingest(producer, lake):
    return BronzeIngest(
        producer.topic,
        lake.bronze_path,
        lake.bronze_progress_path,
        source_system="test",
    )


def get_file_mtimes(path):
    return {file: file.stat().st_mtime_ns for file in Path(path).glob("*.parquet")}


def test_ingests_every_message_unchanged(send, lake):
    send(
        message(None),
        message("", key=""),
        message("{broken", key="k"),
        message("{broken", key="k"),
    )
    bronze_df = make_bronze_ingest(send, lake).catch_up()
    assert collect_sorted_rows(
        bronze_df, "offset", "order_id", "raw_payload", "source_system"
    ) == [
        (0, None, None, "test"),
        (1, "", "", "test"),
        (2, "k", "{broken", "test"),
        (3, "k", "{broken", "test"),
    ]
    assert bronze_df.filter(isnull("ingestion_timestamp")).isEmpty()


def test_restart_ingests_only_new_messages_within_batch_limit(send, lake):
    send(order("a"))
    make_bronze_ingest(send, lake).catch_up()
    initial_mtimes = get_file_mtimes(lake.bronze_path)
    send(order("b"))
    send(order("c"), order("d"))
    second_run = make_bronze_ingest(send, lake).start()
    second_run.awaitTermination()
    assert sorted(batch.numInputRows for batch in second_run.recentProgress) == [1, 2]
    assert collect_sorted_rows(
        make_bronze_ingest(send, lake).catch_up(), "order_id"
    ) == [("a",), ("b",), ("c",), ("d",)]
    assert initial_mtimes.items() <= get_file_mtimes(lake.bronze_path).items()


def test_running_stream_ingests_new_messages(send, lake):
    send(order("a"))
    query = make_bronze_ingest(send, lake).start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        send(order("b"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(lake.bronze(), "order_id") == [("a",), ("b",)]


def test_readers_ignore_uncommitted_batch_files(spark, send, lake):
    send(order("a"))
    make_bronze_ingest(send, lake).catch_up()
    bronze(spark, [order("half written")]).write.mode("append").parquet(
        lake.bronze_path
    )
    assert collect_sorted_rows(lake.bronze(), "order_id") == [("a",)]


def test_late_message_is_assigned_to_load_by_arrival_order(spark):
    messages = [
        order("old", at=1),
        order("new", at=9),
        order("late", at=2),
        {**order("quiet", at=3), "partition": 1},
    ]
    first_load_df, second_load_df = split_by_arrival(envelopes(spark, messages), day(5))
    assert (
        collect_sorted_rows(first_load_df, "key"),
        collect_sorted_rows(second_load_df, "key"),
    ) == ([(b"old",), (b"quiet",)], [(b"late",), (b"new",)])


def test_compaction_preserves_rows_and_partitions_by_month(send, lake):
    for offset_days in range(4):
        send(order("a", at=offset_days), message(None, at=40 + offset_days))
    original_df = make_bronze_ingest(send, lake).catch_up()
    compacted_table = lake.table("compacted")
    file_counts = compact_bronze(lake.bronze_path, compacted_table)
    assert (file_counts.before, file_counts.after) == (4, 2)
    partition_dirs = {
        Path(file).parent.name for file in compacted_table.read().inputFiles()
    }
    assert partition_dirs == {"month=2025-01-01", "month=2025-02-01"}
    assert collect_sorted_rows(
        compacted_table.read(), *BRONZE_SCHEMA.names
    ) == collect_sorted_rows(original_df)
    assert (
        compact_bronze(lake.bronze_path, compacted_table, target_file_bytes=2_000).after
        > 2
    )


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.filter("offset > 0"),
        lambda df: df.union(df),
        lambda df: df.fillna({"raw_payload": ""}),
    ],
    ids=["lost", "repeated", "changed"],
)
def test_validation_detects_row_mismatches(spark, damage):
    original_df = bronze(spark, [order("a"), message(None)])
    with pytest.raises(CompactionMismatch):
        validate_same_rows(original_df, damage(original_df))


def test_landed_files_are_parsed_with_per_file_headers(spark, lake, tmp_path):
    (tmp_path / "a.csv").write_text(
        '\ufeffcustomer_city,customer_id\n"x, ""y""",c1\n\n"open,c2\n', encoding="utf-8"
    )
    (tmp_path / "b.csv").write_text("customer_id,note\nc3,\nc4,one,too many\n")
    quarantine = lake.quarantine("lines")
    customers_df = landing.read_landed(
        landing.read_lines(spark, f"{tmp_path}/*.csv"), quarantine
    )
    assert collect_sorted_rows(
        customers_df.filter("NOT malformed"), "customer_id", "customer_city"
    ) == [("c1", 'x, "y"'), ("c3", None)]
    assert collect_sorted_rows(quarantine.read(), "line_no", "line_text") == [
        (3, "c4,one,too many"),
        (4, '"open,c2'),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "long.csv").write_text(
        "".join(f"line {number}\n" for number in range(1, 501))
    )
    lines_df = landing.read_lines(session, str(tmp_path))
    assert collect_sorted_rows(lines_df, "line_no", "line_text") == [
        (number, f"line {number}") for number in range(1, 501)
    ]
