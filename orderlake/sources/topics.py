"""Kafka and Parquet-backed message topics that share the same six-column envelope."""

import math
import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from orderlake.functions.times import utc_now, to_utc_ntz
from orderlake.schemas import ENVELOPE_SCHEMA
from orderlake.sources.files import HadoopPath
from orderlake.sources.scratch import scratch_path

KAFKA_FORMAT = "kafka"
MAX_MESSAGES_PER_BATCH = 100_000_000

_MESSAGES_PER_SEGMENT = 500_000


class Topic(Protocol):
    """The interface that jobs use to read from and publish to a topic."""

    spark: SparkSession

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def stream(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message unless the query has a checkpoint."""

    def publish(self, records: DataFrame) -> None:
        """Publish rows of ``topic``, ``key``, ``value`` and a unique ``position`` that orders messages per key."""


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a Parquet file or directory. ``batch_limit`` caps the number of files per micro-batch."""

    spark: SparkSession
    path: str
    batch_limit: int | None = None
    partitions: int = 8

    def read(self) -> DataFrame:
        return self.spark.read.schema(ENVELOPE_SCHEMA).parquet(self.path)

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(ENVELOPE_SCHEMA)
        if self.batch_limit:
            reader = reader.option("maxFilesPerTrigger", self.batch_limit)
        if HadoopPath(self.spark, self.path).is_file():
            # The streaming file source requires a directory or glob, so use a glob that matches only this file.
            parent_dir, filename = posixpath.split(self.path)
            return reader.parquet(posixpath.join(parent_dir, f"{{{filename}}}"))
        return reader.parquet(self.path)

    def publish(self, records: DataFrame) -> None:
        """Emulate a broker: hash-partition records by key and assign offsets from the topic's end offset."""
        partition = pmod(xxhash64("key"), lit(self.partitions)).cast("int")
        offset = col("position") + self._next_offset()
        self.append(
            records.withColumns(
                {"partition": partition, "offset": offset, "timestamp": utc_now()}
            )
        )

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have the envelope columns, such as those read from another topic."""
        messages.select(*ENVELOPE_SCHEMA.names).write.mode("append").parquet(self.path)

    def in_batches(
        self, target_batches: int, max_batch_size: int = MAX_MESSAGES_PER_BATCH
    ) -> "FileTopic":
        """Return a copy that streams in about ``target_batches`` micro-batches, or more to respect ``max_batch_size``.

        Micro-batches consist of whole files, and the source files can be any size. The messages are therefore
        first copied, without a shuffle, into size-limited segments in scratch storage.
        """
        messages = self.read()
        path = scratch_path(self.spark, "topic")
        segment_size = max(
            1,
            min(
                _MESSAGES_PER_SEGMENT,
                max_batch_size,
                math.ceil(messages.count() / target_batches),
            ),
        )
        messages.write.option("maxRecordsPerFile", segment_size).parquet(path)
        num_segments = len(replace(self, path=path).read().inputFiles())
        return replace(
            self,
            path=path,
            batch_limit=min(
                max_batch_size // segment_size, math.ceil(num_segments / target_batches)
            ),
        )

    def _next_offset(self) -> int:
        if not HadoopPath(self.spark, self.path).exists():
            return 0
        return self.read().agg(coalesce(F.max("offset") + 1, lit(0))).first()[0]


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. ``batch_limit`` caps the number of messages per micro-batch.

    Requires Spark's Kafka connector on the classpath. ``options`` are passed to the connector unchanged.
    """

    spark: SparkSession
    servers: str
    name: str
    batch_limit: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        return self._envelope(
            self.spark.read.format(KAFKA_FORMAT).options(**self._subscription()).load()
        )

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format(KAFKA_FORMAT).options(
            **self._subscription()
        )
        if self.batch_limit:
            reader = reader.option("maxOffsetsPerTrigger", self.batch_limit)
        return self._envelope(reader.load())

    def publish(self, records: DataFrame) -> None:
        writer = sort_for_publishing(records).write.format(KAFKA_FORMAT).mode("append")
        writer.options(**self._connection(), topic=self.name).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _subscription(self) -> dict[str, str]:
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self._connection(),
        }

    @staticmethod
    def _envelope(messages: DataFrame) -> DataFrame:
        return messages.withColumn("timestamp", to_utc_ntz("timestamp")).select(
            *ENVELOPE_SCHEMA.names
        )


def sort_for_publishing(records: DataFrame) -> DataFrame:
    """Return ``key`` and ``value``, partitioned and sorted so that each key is published in ``position`` order.

    Kafka only preserves order per producer, so all messages for a key must be sent from one task. The sort can
    spill to disk. Messages with a null key need no ordering and are distributed across all tasks.
    """
    partition_key = coalesce("key", col("position").cast("string").cast("binary"))
    return (
        records.repartition(partition_key)
        .sortWithinPartitions("position")
        .select("key", "value")
    )
