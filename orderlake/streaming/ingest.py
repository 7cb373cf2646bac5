"""Streaming jobs that ingest raw messages without parsing their payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, sha2, struct, unhex
from pyspark.sql.streaming import DataStreamWriter

from orderlake.plans.bronze import to_bronze_rows, read_bronze
from orderlake.schemas import BRONZE_SCHEMA, REPLAY_SOURCE
from orderlake.sources.topics import Topic
from orderlake.streaming.job import StreamJob

_NUM_BUCKETS = 256


class BronzeIngest(StreamJob):
    """Append every message in a topic to a bronze table, unchanged and exactly once.

    Spark's file sink commits a batch only after all of its files are written, so readers never see a partial batch.
    """

    def __init__(
        self,
        topic: Topic,
        path: str,
        checkpoint_path: str,
        source_system: str = REPLAY_SOURCE,
    ) -> None:
        super().__init__(topic.spark, checkpoint_path)
        self._topic = topic
        self._path = path
        self._source_system = source_system

    def rows(self) -> DataFrame:
        """Return the streaming DataFrame to append."""
        return to_bronze_rows(self._topic.stream(), self._source_system)

    def writer(self) -> DataStreamWriter:
        return self.rows().writeStream.format("parquet").option("path", self._path)

    def result(self) -> DataFrame:
        return read_bronze(self.spark, self._path)


class DeduplicatingIngest(BronzeIngest):
    """Ingest to bronze, dropping empty messages and deduplicating by payload to remove producer retries.

    The state store holds SHA-256 digests, not payloads. Streaming deduplication sends all duplicates of a key to one
    task. To limit skew, rows are first deduplicated within salt buckets, so at most one duplicate per bucket
    reaches the final stage.
    """

    def rows(self) -> DataFrame:
        dedup_cols = {
            "digest": unhex(sha2("raw_payload", 256)),
            "lane": pmod(F.hash("partition", "offset"), _NUM_BUCKETS),
        }
        messages = (
            super().rows().filter(col("raw_payload") != "").withColumns(dedup_cols)
        )
        # Combining digest and salt in one struct stops Spark from using a single shuffle on digest for both stages.
        partially_deduped = messages.withColumn(
            "copy", struct("digest", "lane")
        ).dropDuplicates(["copy"])
        return partially_deduped.dropDuplicates(["digest"]).select(*BRONZE_SCHEMA.names)
