"""Bronze layer: every raw message of a topic, stored unmodified so that all downstream layers can be rebuilt.

The table is populated by the stream in :mod:`orderlake.streaming.ingest`.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    isnull,
    lag,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from orderlake.functions.logic import any_of
from orderlake.functions.times import month_of, utc_now, timestamp_ntz_literal
from orderlake.operators.frames import create_literal_df, union_all
from orderlake.operators.joins import lookup
from orderlake.schemas import BRONZE_SCHEMA, RECENCY_COLUMNS, REPLAY_SOURCE
from orderlake.sources.files import HadoopPath
from orderlake.sources.scratch import materialize
from orderlake.sources.tables import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 2**20


class CompactionMismatch(RuntimeError):
    """Raised when the rows of the compacted table do not match the original."""


@dataclass(frozen=True)
class FileCounts:
    """The number of data files in a table before and after compaction."""

    before: int
    after: int


def to_bronze_rows(
    messages: DataFrame, source_system: str = REPLAY_SOURCE
) -> DataFrame:
    """Convert batch or streaming messages to bronze rows, with key and value as strings and an ingestion timestamp."""
    return messages.select(
        col("key").cast("string").alias("order_id"),
        col("value").cast("string").alias("raw_payload"),
        "topic",
        "partition",
        "offset",
        col("timestamp").alias("kafka_timestamp"),
        utc_now().alias("ingestion_timestamp"),
        lit(source_system).alias("source_system"),
    )


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read the bronze table. Only batches committed by the stream are visible."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(path)


def split_by_arrival(
    messages: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split messages into those that precede their partition's first timestamp at or after ``cutoff``, and the rest.

    This matches a broker's seek by timestamp. Late-arriving messages with earlier timestamps are in the second part.
    """
    from_cutoff = messages.filter(col("timestamp") >= timestamp_ntz_literal(cutoff))
    cutoff_offsets = materialize(
        from_cutoff.groupBy("partition").agg(F.min("offset").alias("cut"))
    )
    with_cutoff = lookup(messages, cutoff_offsets, "partition")
    has_arrived = isnull("cut") | (col("offset") < col("cut"))
    return with_cutoff.filter(has_arrived).drop("cut"), with_cutoff.filter(
        ~has_arrived
    ).drop("cut")


def summarise_growth_by_run(snapshots: Sequence[DataFrame]) -> DataFrame:
    """Summarise the rows added and stored per run and partition, given a bronze snapshot after each run.

    More rows than distinct offsets indicates that a message was ingested twice.
    """
    runs = union_all(
        df.select(lit(run_no).alias("run_no"), "partition", "offset")
        for run_no, df in enumerate(snapshots, 1)
    )
    run_numbers = explode(sequence(lit(1), lit(len(snapshots)))).alias("run_no")
    spine = (
        snapshots[-1].select("partition").distinct().select(run_numbers, "partition")
    )
    grouped = runs.unionByName(spine, allowMissingColumns=True).groupBy(
        "run_no", "partition"
    )
    stats = grouped.agg(
        F.count("offset").alias("rows_stored"),
        count_distinct("offset").alias("distinct_offsets"),
        F.max("offset").alias("last_offset"),
    )
    added = col("rows_stored") - lag("rows_stored", 1, 0).over(
        Window.partitionBy("partition").orderBy("run_no")
    )
    return stats.select(
        "run_no",
        "partition",
        added.alias("rows_added"),
        "rows_stored",
        "distinct_offsets",
        "last_offset",
    )


def compact_bronze(
    bronze_path: str, target: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> FileCounts:
    """Compact bronze's small files into ``target``, partitioned by month, with files of about ``target_file_bytes``.

    The new files become visible to readers of ``target`` only after validation. The source table is not modified.
    """
    original = read_bronze(target.spark, bronze_path)
    with_month = original.withColumn("month", month_of("kafka_timestamp"))
    target.overwrite(
        _repartition_by_output_file(
            with_month,
            full_files=HadoopPath(target.spark, bronze_path).size() / target_file_bytes,
        ),
        partition_by=["month"],
        verify=lambda compacted: validate_same_rows(original, compacted),
    )
    counts = FileCounts(len(original.inputFiles()), len(target.read().inputFiles()))
    log.info("Compacted bronze from %d files into %d", counts.before, counts.after)
    return counts


def validate_same_rows(original: DataFrame, compacted: DataFrame) -> None:
    """Raise unless both tables have the same row count and sum of 64-bit row hashes in every month."""

    def to_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        row_hash = xxhash64(
            *BRONZE_SCHEMA.names, *map(isnull, BRONZE_SCHEMA.names)
        ).cast("decimal(20,0)")
        month = month_of("kafka_timestamp").alias("month")
        return df.select(
            month, lit(sign).alias("rows"), (row_hash * sign).alias("hashes")
        )

    by_month = (
        to_signed_hashes(original, 1)
        .union(to_signed_hashes(compacted, -1))
        .groupBy("month")
    )
    mismatches = by_month.agg(
        any_of(F.sum(name) != 0 for name in ("rows", "hashes")).alias("differs")
    ).filter("differs")
    if num_months := mismatches.count():
        raise CompactionMismatch(
            f"The rewritten bronze table differs from the original in {num_months} months"
        )


def monthly_summary(compacted: DataFrame) -> DataFrame:
    """Return summary statistics for each month partition of the compacted bronze table."""
    return compacted.groupBy("month").agg(
        F.count("*").alias("row_count"),
        count_distinct("order_id").alias("distinct_keys"),
        zeroifnull(F.sum(octet_length("raw_payload"))).alias("payload_bytes"),
        F.min("kafka_timestamp").alias("first_timestamp"),
        F.max("kafka_timestamp").alias("last_timestamp"),
    )


def _repartition_by_output_file(df: DataFrame, full_files: float) -> DataFrame:
    """Allocate files to months by row count (at least one each), hash rows across them, and sort each by time."""
    month_counts = df.groupBy("month").count().collect()
    total_rows = sum(count for _, count in month_counts)
    allocations = []
    total_files = 0
    for month, count in month_counts:
        num_files = math.ceil(full_files * count / total_rows)
        allocations.append((month, total_files, num_files))
        total_files += num_files
    file_ranges = create_literal_df(
        df.sparkSession, allocations, "month date, first_file int, own_files int"
    )
    file_no = col("first_file") + pmod(F.hash("partition", "offset"), col("own_files"))
    partitioned = lookup(df, file_ranges, "month").repartitionById(
        max(1, total_files), file_no
    )
    return partitioned.sortWithinPartitions("month", *RECENCY_COLUMNS).select(
        *df.columns
    )
