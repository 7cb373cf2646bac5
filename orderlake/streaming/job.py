"""Shared checkpoint, trigger and state store handling for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlake.session import default_settings
from orderlake.sources.tables import UpsertTable

# Jobs never drop late data, so they have no watermark and state grows with the number of keys.
# RocksDB keeps state off-heap, and changelog checkpointing keeps checkpoints proportional to batch size.
# Row count tracking is disabled because it adds a read before every write.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query checkpointed at ``checkpoint_path``, so that it restarts without data loss or duplicates."""

    def __init__(self, spark: SparkSession, checkpoint_path: str) -> None:
        self.spark = spark
        self.progress_path = checkpoint_path

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Create any missing output tables and return the stream writer."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output of all batches committed so far."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"30 seconds"``, or else process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.writer()
            .option("checkpointLocation", self.progress_path)
            .trigger(**trigger)
        )
        with default_settings(self.spark, _STATE_STORE_CONF):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available messages and return the result."""
        self.start().awaitTermination()
        return self.result()


def batch_label(batch_id: int) -> str:
    """Return the commit label that lets a table detect a batch replayed after a failure."""
    return f"batch-{batch_id}"


def with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column, used to order versions of the same record."""
    return rows.withColumn("batch_id", lit(batch_id).cast("bigint"))


def collect_distinct_periods(rows: DataFrame, period_col: Column) -> list:
    """Collect distinct dates or periods to the driver. The result is bounded by the time range, not the row count."""
    return [value for (value,) in rows.select(period_col).distinct().collect()]


def create_upsert_writer(
    aggregates: DataFrame,
    table: UpsertTable,
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataStreamWriter:
    """Create a writer that applies ``prepare`` to each batch's updated aggregates and upserts them into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_written_as(batch_label(batch_id)):
            # This batch was committed before a failure, but it must still be consumed for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(prepare(batch_df), batch_label(batch_id))

    table.create(prepare(aggregates).schema)
    return aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)


@contextmanager
def reused(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch for reuse across several writes. Cached blocks are recomputed if an executor is lost.

    The batch is materialized eagerly because the state store only advances once the rows are consumed, which must
    happen even if every write is skipped as a replay.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
