"""Queries that run data quality checks and audits against a snapshot."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlake.lake import Lake
from orderlake.operators.frames import prepend_literal_columns, union_all
from orderlake.plans import gold, silver
from orderlake.plans.bronze import to_bronze_rows
from orderlake.quality import (
    checks,
    gate,
    lineage,
    plausibility,
    reconciliation,
    topics,
)
from orderlake.quality.checks import RowCount
from orderlake.quality.profile import profile_columns
from orderlake.schemas import EXPORT_SCHEMAS
from orderlake.session import run_concurrently
from orderlake.snapshot import ITEM_MESSAGES, ORDER_MESSAGES, Snapshot


def quality_suite(
    spark: SparkSession, data_dir: str, size: RowCount = gate.DEFAULT_ROW_COUNT_CHECK
) -> DataFrame:
    """Run the ten quality checks on the stored order fact and customer dimension, and return the results."""
    star = Snapshot(spark, data_dir).star()
    lake = Lake.scratch(spark)
    table_names = ("fact_orders", "dim_customer")
    run_concurrently(
        spark,
        [
            partial(lake.warehouse.table(name).overwrite, star.table(name))
            for name in table_names
        ],
    )
    gate.save_report(
        gate.run_gold_checks(*map(lake.warehouse.read, table_names), size, size),
        lake.check_report,
    )
    return lake.check_report.read()


def quality_gate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ten checks per table and overall, requiring row counts within 10% of the source-derived counts."""
    snapshot = Snapshot(spark, data_dir)
    star = snapshot.star()
    message_keys = snapshot.topic().read().select("key").dropna().distinct()
    expected_counts = run_concurrently(
        spark, [message_keys.count, snapshot.export("raw_customers").count]
    )
    return checks.summarize_checks(
        gate.run_gold_checks(
            star.fact_orders, star.dim_customer, *map(RowCount.around, expected_counts)
        )
    )


def quality_failing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values in the raw order and customer exports that fail a check, with their counts."""
    return gate.find_failing_export_values(Snapshot(spark, data_dir).export)


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the six exports."""
    snapshot = Snapshot(spark, data_dir)
    return profile_columns({name: snapshot.export(name) for name in EXPORT_SCHEMAS})


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message counts and offset gaps for each partition of the order and item topics."""
    snapshot = Snapshot(spark, data_dir)
    return union_all(
        prepend_literal_columns(
            topics.audit_offsets(to_bronze_rows(snapshot.topic(name).read())),
            table_name=name,
        )
        for name in (ORDER_MESSAGES, ITEM_MESSAGES)
    )


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily lateness metrics for out-of-order messages on the order topic."""
    return topics.measure_lateness(
        to_bronze_rows(Snapshot(spark, data_dir).topic().read())
    )


def order_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with duplicate or conflicting messages."""
    return topics.audit_duplicates(Snapshot(spark, data_dir).bronze())


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which payload fields appear in order messages each month."""
    return topics.measure_schema_drift(Snapshot(spark, data_dir).bronze())


def orders_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that differ between the order topic and the order export."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.reconcile_orders(
        snapshot.star().orders, snapshot.export("raw_orders")
    )


def items_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose lines differ between the item topic and the item export."""
    snapshot = Snapshot(spark, data_dir)
    topic_lines = silver.newest_lines(
        silver.get_valid_item_messages(snapshot.bronze(ITEM_MESSAGES))
    )
    return reconciliation.reconcile_lines(
        topic_lines, gold.fact_order_items(snapshot.export("raw_order_items"))
    )


def orders_missing_from_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders in the export or topic that would not be loaded into the warehouse, with the reason."""
    snapshot = Snapshot(spark, data_dir)
    return lineage.find_orders_missing_from_gold(snapshot.bronze(), snapshot.export)


def order_status_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders reverted to an earlier status by a replayed message."""
    return lineage.find_status_regressions(Snapshot(spark, data_dir).bronze())


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose milestone timestamps are out of sequence."""
    return plausibility.find_timeline_violations(
        Snapshot(spark, data_dir).star().orders
    )


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order counts, flagging those under half or over twice the recent average for the same weekday."""
    return plausibility.check_daily_volume(
        Snapshot(spark, data_dir).star("order_purchase_timestamp").orders
    )


def item_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines priced above four times or below a quarter of their product's median."""
    return plausibility.find_price_outliers(
        gold.fact_order_items(Snapshot(spark, data_dir).export("raw_order_items"))
    )
