"""Shared CLI options and helpers that build objects from them."""

from argparse import Namespace
from datetime import date, datetime

from pyspark.sql import SparkSession

from orderlake.catalog import QUERIES
from orderlake.cli.choices import AUDITS, REPORTS, STREAMS
from orderlake.lake import Lake
from orderlake.plans.bronze import TARGET_FILE_BYTES
from orderlake.plans.runs import RETRY_WAIT_SECONDS
from orderlake.quality.gate import DEFAULT_ROW_COUNT_CHECK
from orderlake.schemas import REPLAY_SOURCE
from orderlake.sources.database import SETTINGS_PREFIX, Database
from orderlake.sources.exports import CsvExports
from orderlake.sources.topics import FileTopic, KafkaTopic, Topic
from orderlake.warehouse.targets import DatabaseWarehouse, LakeWarehouse, Warehouse

_TOPIC = "a folder of Parquet messages, or with --kafka a topic name"

OPTIONS: dict[str, dict] = {
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "report": {"choices": REPORTS, "metavar": "REPORT", "help": "one of: %(choices)s"},
    "audit": {"choices": AUDITS, "metavar": "AUDIT", "help": "one of: %(choices)s"},
    "stream": {"choices": STREAMS},
    "kind": {"choices": ("delivery-time", "late-risk", "segments", "anomalies")},
    "statement": {"help": "such as 'SELECT count(*) AS orders FROM fact_orders'"},
    "--snapshot": {
        "required": True,
        "help": "a folder with one Parquet table per topic and export",
    },
    "--lake": {"required": True, "help": "the root folder of a lake"},
    "--exports": {"required": True, "help": "the folder of the CSV exports"},
    "--export": {
        "nargs": 2,
        "action": "append",
        "metavar": ("NAME", "PATH"),
        "help": "an export that lies elsewhere",
    },
    "--multiline": {
        "action": "store_true",
        "help": "cells may hold line breaks, so files cannot be split",
    },
    "--files": {"required": True, "help": "CSV files, each with its own header"},
    "--topic": {"required": True, "help": _TOPIC},
    "--item-topic": {"required": True, "help": _TOPIC},
    "--kafka": {"metavar": "SERVERS", "help": "Kafka bootstrap servers"},
    "--batch-limit": {
        "type": int,
        "help": "the most files, or Kafka messages, per micro-batch",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, such as '30 seconds'; by default catch up and stop",
    },
    "--bronze": {"required": True, "help": "the bronze table"},
    "--progress": {"required": True, "help": "where the stream saves its progress"},
    "--source-system": {
        "default": REPLAY_SOURCE,
        "help": "the tag for the rows (default: %(default)s)",
    },
    "--drop-resends": {
        "action": "store_true",
        "help": "land each distinct payload only once",
    },
    "--file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the file size to aim at",
    },
    "--silver": {"required": True, "help": "the silver table"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "use only the messages stamped before this UTC time",
    },
    "--warehouse": {
        "required": True,
        "help": f"a folder, or 'database' for the one in {SETTINGS_PREFIX}*",
    },
    "--database": {
        "action": "store_true",
        "help": f"publish to the database in {SETTINGS_PREFIX}*, not the lake",
    },
    "--namespace": {
        "help": "also publish the lake's gold tables under this name in the catalog"
    },
    "--quarantine": {"required": True, "help": "where refused rows are kept"},
    "--load-id": {"help": "a name for the load; giving it again resumes that load"},
    "--min-rows": {
        "type": int,
        "default": DEFAULT_ROW_COUNT_CHECK.at_least,
        "help": "default: %(default)s",
    },
    "--max-rows": {
        "type": int,
        "default": DEFAULT_ROW_COUNT_CHECK.at_most,
        "help": "default: %(default)s",
    },
    "--set-aside": {
        "action": "store_true",
        "help": "quarantine the rows that would fail a check",
    },
    "--retry-wait": {
        "type": float,
        "default": RETRY_WAIT_SECONDS,
        "help": "seconds (default: %(default)s)",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop if an order has an unreadable purchase time",
    },
    "--model": {"required": True, "help": "the folder of a saved model"},
    "--date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "the day to look back from (today)",
    },
    "--output": {"required": True, "help": "the folder to write to"},
}

CSV = ("--exports", "--export", "--multiline")
STREAMING = ("--kafka", "--batch-limit", "--every")
ROW_BOUNDS = ("--min-rows", "--max-rows")


def exports(spark: SparkSession, args: Namespace) -> CsvExports:
    """Return the exports specified by the :data:`CSV` options."""
    return CsvExports(spark, args.exports, dict(args.export or ()), args.multiline)


def topic(spark: SparkSession, args: Namespace, name: str) -> Topic:
    """Return a Kafka topic if bootstrap servers are given, otherwise a file-backed topic."""
    if args.kafka:
        return KafkaTopic(spark, args.kafka, name, args.batch_limit)
    return FileTopic(spark, name, args.batch_limit)


def warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Return the warehouse specified by ``--warehouse``."""
    return (
        database(spark)
        if args.warehouse == "database"
        else LakeWarehouse(spark, args.warehouse, args.namespace)
    )


def resolve_warehouse(lake: Lake, args: Namespace) -> Warehouse:
    """Return the database warehouse if ``--database`` is set, otherwise the lake's warehouse."""
    return (
        database(lake.spark)
        if args.database
        else LakeWarehouse(lake.spark, lake.warehouse.path, args.namespace)
    )


def database(spark: SparkSession) -> DatabaseWarehouse:
    """Return the database warehouse from the Spark config, or exit if none is configured."""
    db = Database.from_settings(spark)
    if db is None:
        raise SystemExit(f"No database is configured: set {SETTINGS_PREFIX}url.")
    return DatabaseWarehouse(db)
