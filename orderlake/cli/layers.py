"""Commands that load the landing, bronze and silver layers or run multi-stage pipelines."""

from argparse import Namespace

from pyspark.sql import SparkSession

from orderlake.cli import options
from orderlake.lake import Lake
from orderlake.plans import landing, runs, silver_store
from orderlake.plans.bronze import compact_bronze, read_bronze
from orderlake.plans.replay import replay_exports
from orderlake.plans.silver import parse_orders, get_rejected_messages
from orderlake.quality.checks import RowCount
from orderlake.schemas import EXPORT_SCHEMAS, EXTRACT_SCHEMAS
from orderlake.snapshot import Snapshot
from orderlake.sources.tables import Table
from orderlake.streaming.ingest import BronzeIngest, DeduplicatingIngest


def land(spark: SparkSession, args: Namespace) -> int:
    """Load delivered CSV exports into the landing zone, overwriting earlier ones. Exit with 1 if none are found."""
    lake = Lake(spark, args.lake)
    return int(
        not lake.exports.land_delivery(
            options.exports(spark, args), lake.quarantine_path
        )
    )


def land_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Write a snapshot's exports and extracts to a lake's landing zone as CSV."""
    Lake(spark, args.lake).exports.land_all(
        Snapshot(spark, args.snapshot).export, EXPORT_SCHEMAS | EXTRACT_SCHEMAS
    )


def read_customer_files(spark: SparkSession, args: Namespace) -> None:
    """Parse customer files with varying schemas using each file's header, and quarantine malformed lines."""
    customers = landing.read_landed(
        landing.read_lines(spark, args.files), Table(spark, args.quarantine)
    )
    customers.filter("NOT malformed").drop("malformed").write.parquet(args.output)


def replay(spark: SparkSession, args: Namespace) -> None:
    """Publish the order and item exports to their topics."""
    order_topic = options.topic(spark, args, args.topic)
    item_topic = options.topic(spark, args, args.item_topic)
    replay_exports(
        options.exports(spark, args).read,
        order_topic,
        item_topic,
        args.strict,
        args.source_system,
    )


def bronze(spark: SparkSession, args: Namespace) -> None:
    """Ingest a topic into a bronze table."""
    ingest_cls = DeduplicatingIngest if args.drop_resends else BronzeIngest
    job = ingest_cls(
        options.topic(spark, args, args.topic),
        args.bronze,
        args.progress,
        args.source_system,
    )
    job.start(args.every).awaitTermination()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact bronze into large files, partitioned by month."""
    compact_bronze(args.bronze, Table(spark, args.output), args.file_bytes)


def silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the silver table from bronze."""
    silver_store.build_silver(
        read_bronze(spark, args.bronze), args.silver, args.as_of, whole=True
    )


def silver_refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally merge into silver the bronze records ingested since its last write."""
    silver_store.refresh_silver(spark, args.bronze, args.silver)


def silver_rejects(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the messages that silver rejects, with their rejection reasons."""
    Table(spark, args.quarantine).overwrite(
        get_rejected_messages(parse_orders(read_bronze(spark, args.bronze)))
    )


def daily(spark: SparkSession, args: Namespace) -> int:
    """Run the silver, quality check and gold tasks, each with one retry. Exit with 1 unless all succeed."""
    lake = Lake(spark, args.lake)
    count_check = RowCount(args.min_rows, args.max_rows)
    daily_run = runs.DailyRun(
        lake, lake, options.resolve_warehouse(lake, args), count_check, args.set_aside
    )
    return int(
        any(
            task.state != "succeeded"
            for task in daily_run.run(retry_wait=args.retry_wait)
        )
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the warehouse by replaying the lake's landed exports through the topics, bronze and silver."""
    lake = Lake(spark, args.lake)
    runs.backfill(lake, options.resolve_warehouse(lake, args), args.strict)


def recover_orders(spark: SparkSession, args: Namespace) -> None:
    """Backfill exported orders missing from silver by replaying them through the topic and bronze."""
    lake = Lake(spark, args.lake)
    runs.backfill_missing_orders(
        lake, options.topic(spark, args, args.topic), lake.export("raw_orders")
    )


COMMANDS = {
    land: (*options.CSV, "--lake"),
    land_snapshot: ("--snapshot", "--lake"),
    read_customer_files: ("--files", "--output", "--quarantine"),
    replay: (
        *options.CSV,
        "--topic",
        "--item-topic",
        "--kafka",
        "--strict",
        "--source-system",
    ),
    bronze: (
        "--topic",
        "--bronze",
        "--progress",
        *options.STREAMING,
        "--source-system",
        "--drop-resends",
    ),
    compact: ("--bronze", "--output", "--file-bytes"),
    silver: ("--bronze", "--silver", "--as-of"),
    silver_refresh: ("--bronze", "--silver"),
    silver_rejects: ("--bronze", "--quarantine"),
    daily: (
        "--lake",
        "--database",
        "--namespace",
        *options.ROW_BOUNDS,
        "--set-aside",
        "--retry-wait",
    ),
    backfill: ("--lake", "--database", "--namespace", "--strict"),
    recover_orders: ("--lake", "--topic", "--kafka"),
}
