"""Tests for how KafkaTopic uses Spark's Kafka connector, with a fake data source that mimics its schema."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)
from pyspark.sql.datasource import SimpleDataSourceStreamReader as StreamReader

from orderlake.schemas import ENVELOPE_SCHEMA
from orderlake.sources import topics
from orderlake.streaming.ingest import BronzeIngest
from tests.support.frames import create_df
from tests.support.messages import RECORDS_SCHEMA

# The broker address and password are dummy test values.
BOOTSTRAP_SERVERS = "broker.invalid:9092"
OPTIONS = {"kafka.ssl.key.password": "made-up"}


def make_fake_kafka_source(output_path):
    """Return a data source class that emits its options as one JSON message and appends writes to ``output_path``."""

    def make_records(options):
        timestamp = datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc)
        return [(b"k", json.dumps(dict(options)).encode(), "t", 0, 5, timestamp, 0)]

    class Connector(DataSource, DataSourceReader, DataSourceWriter):
        def schema(self):
            return "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, kind int"

        def reader(self, schema):
            return self

        def writer(self, schema, overwrite):
            return self

        def simpleStreamReader(self, schema):
            return Stream(self.options)

        def read(self, partition):
            return iter(make_records(self.options))

        def write(self, rows):
            with open(output_path, "a") as file:
                file.writelines(
                    f"{self.options['topic']} {row.value.decode()}\n" for row in rows
                )
            return WriterCommitMessage()

    class Stream(StreamReader):
        def __init__(self, options):
            self.options = options

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter(make_records(self.options)[start["next"] :]), {"next": 1}

    return Connector


@pytest.fixture
def topic(spark, tmp_path, monkeypatch):
    connector = make_fake_kafka_source(str(tmp_path / "outbox"))
    spark.dataSource.register(connector)
    monkeypatch.setattr(topics, "KAFKA_FORMAT", connector.name())
    return topics.KafkaTopic(
        spark, BOOTSTRAP_SERVERS, "shop.orders", batch_limit=100, options=OPTIONS
    )


def test_bronze_subscribes_from_earliest_offset_and_stores_utc(topic, lake):
    (bronze_row,) = (
        BronzeIngest(topic, lake.bronze_path, lake.bronze_progress_path)
        .catch_up()
        .collect()
    )
    assert bronze_row.kafka_timestamp == datetime(2025, 3, 9, 2, 30)
    assert json.loads(bronze_row.raw_payload) == {
        "kafka.bootstrap.servers": BOOTSTRAP_SERVERS,
        "subscribe": "shop.orders",
        "startingoffsets": "earliest",
        "maxoffsetspertrigger": "100",
        **OPTIONS,
    }


def test_batch_read_matches_envelope_schema(topic):
    assert topic.read().schema.simpleString() == ENVELOPE_SCHEMA.simpleString()
    assert "made-up" not in repr(topic)


def test_publish_orders_messages_by_position_within_key(spark, topic, tmp_path):
    topic.publish(
        create_df(
            spark,
            RECORDS_SCHEMA,
            [("other", b"k", b"second", 2), ("other", b"k", b"first", 1)],
        )
    )
    assert (
        tmp_path / "outbox"
    ).read_text() == "shop.orders first\nshop.orders second\n"


def test_sort_for_publishing_partitions_by_key_and_distributes_null_keys(spread_spark):
    keys = [b"a", b"b", b"c", None]
    records_df = create_df(
        spread_spark,
        RECORDS_SCHEMA,
        [("t", keys[n % 4], bytes([n]), n) for n in range(80)],
    )
    key_partitions = (
        topics.sort_for_publishing(records_df)
        .select("key", spark_partition_id())
        .collect()
    )
    assert [
        len(
            {
                partition_id
                for record_key, partition_id in key_partitions
                if record_key == key
            }
        )
        for key in keys
    ] == [1, 1, 1, 3]
