"""Silver table storage: plain Parquet partitioned by order status, readable by any tool.

The ``delivered`` status is subpartitioned by purchase month, because it holds most orders and only its recent
months still change. A rebuild overwrites the table in place. A merge overwrites only the affected partitions, and
first stages their new rows in a write-ahead journal. Until the merge completes, :func:`read_silver` reads those
partitions from the journal. If the merge fails, the next one completes it.
"""

import logging
import posixpath
import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, sha2, struct, when
from pyspark.sql.types import StructType

from orderlake.functions.times import month_of
from orderlake.operators.frames import RowCounter, explode_rows
from orderlake.operators.joins import broadcast_if_small
from orderlake.plans.bronze import read_bronze
from orderlake.plans.silver import (
    get_latest_orders,
    filter_messages_before,
    get_valid_order_messages,
)
from orderlake.schemas import (
    BRONZE_SCHEMA,
    RECENCY_COLUMNS,
    SILVER_SCHEMA,
    string_schema,
)
from orderlake.sources.files import HadoopPath, MetadataLog
from orderlake.sources.scratch import materialize

log = logging.getLogger(__name__)

# In addition to the silver columns, the files store each row's lineage (source message and refresh number) and the
# original text of any status that is not a safe partition value.
_STORAGE_SCHEMA = StructType(
    [
        *SILVER_SCHEMA,
        BRONZE_SCHEMA["partition"],
        BRONZE_SCHEMA["offset"],
        *string_schema("status_text", "purchase_month"),
    ]
)
_STORAGE_SCHEMA.add("refresh_no", "integer")
_PARTITION_COLUMNS = ("order_status", "purchase_month")
_SAFE_PARTITION_VALUE_PATTERN = r"\A(?!__HIVE_DEFAULT_PARTITION__)[ -~]{1,64}\z"
_MANAGED_ENTRY_PREFIXES = (
    "order_status=",
    "_SUCCESS",
    "_temporary",
    ".spark",
    "_progress",
    "_journal",
)


class MissingCheckpointError(RuntimeError):
    """Raised when a silver table cannot be refreshed because it has no checkpoint of processed bronze files."""


@dataclass(frozen=True)
class SilverCounts:
    """Row counts of a silver run before and after deduplication."""

    usable_messages: int
    orders: int


@dataclass(frozen=True)
class RefreshCounts:
    """Counts of messages read and of orders inserted and updated by a refresh."""

    messages: int = 0
    inserted: int = 0
    updated: int = 0


def build_silver(
    bronze: DataFrame, path: str, as_of: datetime | None = None, whole: bool = False
) -> SilverCounts:
    """Overwrite the silver table with the orders in ``bronze``, in their current state or as of a past timestamp.

    Bronze is scanned once: row counts before and after deduplication are collected during the write. If ``bronze`` is
    a complete stored table (``whole``) and ``as_of`` is not set, a checkpoint is saved for :func:`refresh_silver`.
    """
    valid_counter = RowCounter()
    written_counter = RowCounter()
    messages = valid_counter.attach(
        get_valid_order_messages(filter_messages_before(bronze, as_of))
    )
    _overwrite(
        written_counter.attach(
            _rebalance_by_partition(_with_storage_columns(get_latest_orders(messages)))
        ),
        path,
        "static",
    )
    if whole and as_of is None:
        _progress(bronze.sparkSession, path).add({"files": _names(bronze.inputFiles())})
    log.info(
        "Silver: %d usable messages gave %d orders",
        valid_counter.rows,
        written_counter.rows,
    )
    return SilverCounts(valid_counter.rows, written_counter.rows)


def read_silver(
    spark: SparkSession,
    path: str,
    statuses: Collection[str] | None = None,
    with_refresh_no: bool = False,
) -> DataFrame:
    """Read the silver table. If ``statuses`` is given, only the matching partitions are scanned."""
    stored = _read_stored(spark, path)
    if statuses is not None:
        stored = stored.filter(
            col("order_status").isin(
                [_status_partition_value(lit(status)) for status in statuses]
            )
        )
    columns = (
        [*SILVER_SCHEMA.names, "refresh_no"] if with_refresh_no else SILVER_SCHEMA.names
    )
    return stored.withColumn(
        "order_status", coalesce("status_text", "order_status")
    ).select(*columns)


def refresh_silver(spark: SparkSession, bronze_path: str, path: str) -> RefreshCounts:
    """Merge unprocessed bronze files into silver, which may not exist yet. Processed files are not reopened.

    Bronze is append-only, so checkpointing by file name is unaffected by late, early or out-of-order messages.
    """
    checkpoint_log = _progress(spark, path)
    if not HadoopPath(spark, path).names():
        checkpoint_log.add({"files": []})
    entries = [entry for entry in checkpoint_log.entries() if "files" in entry]
    if not entries:
        raise MissingCheckpointError(
            f"{path} was built from a part of bronze or as of a past moment; rebuild it"
        )
    processed_files = {name for entry in entries for name in entry["files"]}
    new_files = [
        file
        for file in read_bronze(spark, bronze_path).inputFiles()
        if posixpath.basename(file) not in processed_files
    ]

    counts = RefreshCounts()
    if new_files:
        new_bronze = spark.read.schema(BRONZE_SCHEMA).parquet(*map(unquote, new_files))
        action_counts = (
            merge_into_silver(new_bronze, path, refresh_no=len(entries))
            .groupBy("merge_action")
            .count()
        )
        counts = RefreshCounts(new_bronze.count(), **dict(action_counts.collect()))
    checkpoint_log.add({"files": _names(new_files)})
    log.info("Silver refresh %d: %s", len(entries), counts)
    return counts


def merge_into_silver(
    new_bronze: DataFrame, path: str, refresh_no: int | None = None
) -> DataFrame:
    """Upsert newly ingested bronze messages into the silver table.

    An order is updated only by a newer message, so stale and repeated loads have no effect. Only the affected
    partitions are rewritten. Returns ``order_id`` and ``merge_action`` for the changed orders.
    """
    spark = new_bronze.sparkSession
    _apply_journal(spark, path)
    stored = _read_stored(spark, path)
    existing = stored.select(
        "order_id",
        struct(*RECENCY_COLUMNS).alias("old_recency"),
        struct(*_PARTITION_COLUMNS).alias("old_folder"),
    )
    is_new = isnull("old_recency")
    changes = materialize(
        _with_storage_columns(
            get_latest_orders(get_valid_order_messages(new_bronze)), refresh_no
        )
        .join(existing, "order_id", "left")
        .filter(is_new | (struct(*RECENCY_COLUMNS) > col("old_recency")))
    )
    if not changes.isEmpty():
        _write_journal(stored, changes, path)
        _apply_journal(spark, path)
    return changes.select(
        "order_id", when(is_new, "inserted").otherwise("updated").alias("merge_action")
    )


def _write_journal(stored: DataFrame, changes: DataFrame, path: str) -> None:
    """Record the changed orders' old and new partitions in a journal, along with their full post-merge contents."""
    spark = stored.sparkSession
    journal_name = f"_journal-{uuid.uuid4().hex}"
    HadoopPath(spark, f"{path}/{journal_name}").make_own_folder()
    affected_partitions = changes.select(
        explode_rows(
            {"folder": struct(*_PARTITION_COLUMNS)}, {"folder": col("old_folder")}
        )
    )
    affected_partitions.dropna().distinct().write.parquet(
        f"{path}/{journal_name}/folders"
    )

    partitions = _read_journal_partitions(spark, f"{path}/{journal_name}")
    months = [
        month
        for (month,) in partitions.select("folder.purchase_month").distinct().collect()
    ]
    existing_rows = stored.filter(col("purchase_month").isin(months)).join(
        partitions, _is_in_partition(), "left_semi"
    )
    merged = existing_rows.join(changes, "order_id", "left_anti").unionByName(
        changes.select(*_STORAGE_SCHEMA.names)
    )
    merged.write.parquet(f"{path}/{journal_name}/rows")
    _progress(spark, path).add({"journal": journal_name})


def _apply_journal(spark: SparkSession, path: str) -> None:
    """Overwrite the partitions in the pending journal, if any, with their staged rows. This is idempotent."""
    journal = _find_pending_journal(spark, path)
    if journal is None:
        return
    staged_rows = spark.read.schema(_STORAGE_SCHEMA).parquet(f"{journal}/rows")
    _overwrite(_rebalance_by_partition(staged_rows), path, "dynamic")
    non_empty_partitions = staged_rows.select(*_PARTITION_COLUMNS).distinct()
    for row in (
        _read_journal_partitions(spark, journal)
        .join(non_empty_partitions, _is_in_partition(), "left_anti")
        .toLocalIterator()
    ):
        _overwrite_without_rows(spark, path, *row.folder)
    _progress(spark, path).add({})
    HadoopPath(spark, journal).remove_if_own()


def _find_pending_journal(spark: SparkSession, path: str) -> str | None:
    journal_name = _progress(spark, path).latest().get("journal")
    return journal_name and f"{path}/{journal_name}"


def _read_journal_partitions(spark: SparkSession, journal: str) -> DataFrame:
    schema = StructType().add("folder", string_schema(*_PARTITION_COLUMNS))
    return broadcast_if_small(spark.read.schema(schema).parquet(f"{journal}/folders"))


def _is_in_partition() -> Column:
    return struct(*_PARTITION_COLUMNS) == col("folder")


def _read_stored(spark: SparkSession, path: str) -> DataFrame:
    stored = spark.read.schema(_STORAGE_SCHEMA).parquet(path)
    if journal := _find_pending_journal(spark, path):
        unaffected_rows = stored.join(
            _read_journal_partitions(spark, journal), _is_in_partition(), "left_anti"
        )
        return unaffected_rows.unionByName(
            spark.read.schema(_STORAGE_SCHEMA).parquet(f"{journal}/rows")
        )
    return stored


def _progress(spark: SparkSession, path: str) -> MetadataLog:
    return MetadataLog(spark, f"{path}/_progress")


def _names(files: Iterable[str]) -> list[str]:
    return sorted(map(posixpath.basename, files))


def _status_partition_value(status: Column) -> Column:
    return when(status.rlike(_SAFE_PARTITION_VALUE_PATTERN), status).otherwise(
        concat(lit("sha256-"), sha2(status, 256))
    )


def _with_storage_columns(
    orders: DataFrame, refresh_no: int | None = None
) -> DataFrame:
    status = col("order_status")
    partition_value = _status_partition_value(status)
    month = coalesce(
        month_of("order_purchase_timestamp").cast("string"), lit("unknown")
    )
    return orders.withColumns(
        {
            "status_text": when(partition_value != status, status),
            "order_status": partition_value,
            "purchase_month": when(status == "delivered", month).otherwise("all"),
            "refresh_no": lit(refresh_no).cast("int"),
        }
    )


def _rebalance_by_partition(df: DataFrame) -> DataFrame:
    """Add a rebalance hint to split skewed partitions across tasks and coalesce small ones."""
    return df.hint("rebalance", *_PARTITION_COLUMNS)


def _overwrite(df: DataFrame, path: str, overwrite_mode: str) -> None:
    """Write ``df`` with the given partition overwrite mode. Raise if ``path`` holds anything but a silver table."""
    for name in HadoopPath(df.sparkSession, path).names():
        if not name.startswith(_MANAGED_ENTRY_PREFIXES):
            raise ValueError(
                f"Refusing to overwrite {path}: it holds {name!r}, which is no part of a silver table"
            )
    df.write.partitionBy(*_PARTITION_COLUMNS).mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    ).parquet(path)


def _overwrite_without_rows(
    spark: SparkSession, path: str, status: str | None, month: str
) -> None:
    """Truncate a partition explicitly, because a dynamic overwrite skips partitions that receive no rows."""
    table = (
        spark.read.schema(_STORAGE_SCHEMA)
        .option("partitionOverwriteMode", "static")
        .parquet(path)
    )
    spark.sql(
        "INSERT OVERWRITE {table} PARTITION (order_status = :status, purchase_month = :month) SELECT * FROM {nothing}",
        args={"status": status, "month": month},
        table=table,
        nothing=spark.range(0).select(
            *(
                lit(None).cast(dtype)
                for name, dtype in table.dtypes
                if name not in _PARTITION_COLUMNS
            )
        ),
    )
