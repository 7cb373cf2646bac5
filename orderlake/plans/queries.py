"""Batch-layer jobs, each run against a snapshot in a scratch lake."""

from collections.abc import Sequence
from dataclasses import astuple
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, get, lit

from orderlake.lake import Lake
from orderlake.operators.frames import (
    prepend_literal_columns,
    create_literal_df,
    union_all,
)
from orderlake.plans import bronze, gold, landing, replay, runs, silver, silver_store
from orderlake.quality.checks import RowCount
from orderlake.schemas import (
    EXPORT_SCHEMAS,
    ITEM_COLUMNS,
    ITEM_TOPIC,
    ORDER_COLUMNS,
    ORDER_TOPIC,
)
from orderlake.snapshot import FIRST_LOAD_END, ITEM_MESSAGES, Snapshot
from orderlake.sources.exports import CsvExports
from orderlake.sources.scratch import materialize, scratch_path
from orderlake.streaming.ingest import BronzeIngest

# Cutoff timestamps for the first three of the four bronze batches.
BATCH_ENDS = (FIRST_LOAD_END, datetime(2025, 9, 1), datetime(2025, 9, 30))

_TASKS_SCHEMA = "task_no int, task_name string, state string, attempts int, rows_written bigint, failed_checks int"


def replay_orders_topic(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Publish the order export to the order topic and return the decoded messages with their replay positions."""
    orders = Snapshot(spark, data_dir).export("raw_orders")
    topic = Lake.scratch(spark).topic(ORDER_TOPIC)
    replay.report_unreplayable_orders(orders, strict)
    topic.publish(replay.build_order_records(orders))
    return replay.decode(topic.read(), ORDER_COLUMNS).withColumnRenamed(
        "offset", "replay_position"
    )


def replay_items_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the exports to both topics and return the decoded item messages."""
    snapshot = Snapshot(spark, data_dir)
    lake = Lake.scratch(spark)
    item_topic = lake.topic(ITEM_TOPIC)
    replay.replay_exports(snapshot.export, lake.topic(ORDER_TOPIC), item_topic)
    return replay.decode(item_topic.read(), ITEM_COLUMNS).drop("offset")


def replay_left_out_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported order rows that a replay skips because their purchase timestamp cannot be parsed."""
    return replay.unreplayable_orders(Snapshot(spark, data_dir).export("raw_orders"))


def landing_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each landed customer file using its own header and flag malformed lines."""
    quarantine = Lake.scratch(spark).quarantine("customer_lines")
    return landing.read_landed(Snapshot(spark, data_dir).landed_lines(), quarantine)


def landing_replace_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of all landed exports after a second delivery brings new products and resends the order items."""
    snapshot = Snapshot(spark, data_dir)
    lake = Lake.scratch(spark)
    for read_export, names in (snapshot.export, EXPORT_SCHEMAS), (
        snapshot.next_export,
        ["raw_products", "raw_order_items"],
    ):
        delivery = CsvExports(spark, scratch_path(spark, "delivery"))
        delivery.land_all(read_export, names)
        lake.exports.land_delivery(delivery, lake.quarantine_path)

    def read_export_cells(name: str) -> DataFrame:
        df = lake.export(name)
        record = array(*df.columns)
        cell_columns = [
            get(record, index).alias(f"cell_{index + 1}")
            for index in range(len(ORDER_COLUMNS))
        ]
        return prepend_literal_columns(df.select(*cell_columns), export_name=name)

    return union_all(map(read_export_cells, EXPORT_SCHEMAS))


def bronze_compaction(
    spark: SparkSession,
    data_dir: str,
    appends: int = 3,
    target_file_bytes: int = bronze.TARGET_FILE_BYTES,
) -> DataFrame:
    """Ingest bronze in several appends, compact it into large files, and return a monthly summary."""
    lake = Lake.scratch(spark)
    topic = Snapshot(spark, data_dir).topic().in_batches(appends)
    BronzeIngest(topic, lake.bronze_path, lake.bronze_progress_path).catch_up()
    compacted = lake.table("bronze/by_month")
    bronze.compact_bronze(lake.bronze_path, compacted, target_file_bytes)
    return bronze.monthly_summary(compacted.read())


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table from stored bronze and return it without ``ingestion_timestamp``."""
    lake = Lake.scratch(spark)
    BronzeIngest(
        Snapshot(spark, data_dir).topic(), lake.bronze_path, lake.bronze_progress_path
    ).catch_up()
    silver_store.build_silver(lake.bronze(), lake.silver_path)
    return lake.silver().drop("ingestion_timestamp")


def silver_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of order message counts by outcome for a silver run."""
    return silver.count_message_outcomes(Snapshot(spark, data_dir).bronze())


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid order messages and return them with their rejection reasons."""
    quarantine = Lake.scratch(spark).quarantine("order_messages")
    quarantine.overwrite(
        silver.get_rejected_messages(
            silver.parse_orders(Snapshot(spark, data_dir).bronze())
        )
    )
    return quarantine.read()


def item_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid item messages with their rejection reasons."""
    return silver.get_rejected_messages(
        silver.parse_items(Snapshot(spark, data_dir).bronze(ITEM_MESSAGES))
    )


def silver_rebuild_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = FIRST_LOAD_END
) -> DataFrame:
    """Rebuild silver as of ``moment`` in a separate table and return its orders."""
    path = f"{Lake.scratch(spark).silver_path}_as_of_{moment:%Y%m%d%H%M%S}"
    silver_store.build_silver(Snapshot(spark, data_dir).bronze(), path, as_of=moment)
    return silver_store.read_silver(spark, path).select(
        *ORDER_COLUMNS, "kafka_timestamp"
    )


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, split_at: datetime = FIRST_LOAD_END
) -> DataFrame:
    """Build silver from messages received by ``split_at``, upsert the rest, and return each order with its merge action."""
    lake = Lake.scratch(spark)
    initial_batch, incremental_batch = bronze.split_by_arrival(
        Snapshot(spark, data_dir).messages(), split_at
    )
    silver_store.build_silver(bronze.to_bronze_rows(initial_batch), lake.silver_path)
    new_bronze = materialize(bronze.to_bronze_rows(incremental_batch))
    actions = silver_store.merge_into_silver(new_bronze, lake.silver_path)
    orders = lake.silver().select(*ORDER_COLUMNS, "kafka_timestamp")
    return orders.join(actions, "order_id", "left").fillna({"merge_action": "kept"})


def silver_refresh(
    spark: SparkSession, data_dir: str, batch_ends: Sequence[datetime] = BATCH_ENDS
) -> DataFrame:
    """Return silver after four bronze batches and four refreshes, with the refresh that last wrote each order.

    Silver is refreshed once after the first batch, once after the third, and twice after the last.
    """
    lake = Lake.scratch(spark)
    topic = lake.topic(ORDER_TOPIC)
    batches = [Snapshot(spark, data_dir).messages()]
    for batch_end in batch_ends:
        batches += bronze.split_by_arrival(batches.pop(), batch_end)
    for batch, refresh_count in zip(batches, (1, 0, 1, 2), strict=True):
        topic.append(batch)
        BronzeIngest(topic, lake.bronze_path, lake.bronze_progress_path).catch_up()
        for _ in range(refresh_count):
            silver_store.refresh_silver(spark, lake.bronze_path, lake.silver_path)
    orders = silver_store.read_silver(spark, lake.silver_path, with_refresh_no=True)
    return orders.select(*ORDER_COLUMNS, "kafka_timestamp", "refresh_no")


def backfill_lost_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill exported orders missing from silver and return silver with each order's republished message count."""
    snapshot = Snapshot(spark, data_dir)
    lake = Lake.scratch(spark)
    topic = lake.topic(ORDER_TOPIC)
    topic.append(snapshot.messages())
    backfilled = runs.backfill_missing_orders(
        lake, topic, snapshot.export("raw_orders")
    )
    counts = backfilled.groupBy("order_id").agg(count("*").alias("messages_backfilled"))
    return (
        lake.silver()
        .select(*ORDER_COLUMNS)
        .join(counts, "order_id", "left")
        .fillna({"messages_backfilled": 0})
    )


def gold_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, with one row per account."""
    return gold.dim_customer(Snapshot(spark, data_dir).export("raw_customers"))


def gold_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with English category labels and numeric measures."""
    snapshot = Snapshot(spark, data_dir)
    return gold.dim_product(
        snapshot.export("raw_products"), snapshot.export("raw_categories")
    )


def gold_dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller dimension, with one row per seller."""
    return gold.dim_seller(Snapshot(spark, data_dir).export("raw_sellers"))


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with one row per purchase date."""
    return Snapshot(spark, data_dir).star("order_purchase_timestamp").dim_date


def gold_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table: each current order with its item count, amount and freight."""
    return Snapshot(spark, data_dir).star().fact_orders.drop("ingestion_timestamp")


def gold_fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order line fact table: every exported line with typed columns."""
    return gold.fact_order_items(Snapshot(spark, data_dir).export("raw_order_items"))


def daily_run_gated(
    spark: SparkSession, data_dir: str, retry_wait: float = 0
) -> DataFrame:
    """Run the daily pipeline and return its task results. Gold is published only if all ten checks pass."""
    tasks = runs.DailyRun(Snapshot(spark, data_dir), Lake.scratch(spark)).run(
        retry_wait=retry_wait
    )
    return create_literal_df(spark, map(astuple, tasks), _TASKS_SCHEMA)


def daily_run_quarantine(
    spark: SparkSession, data_dir: str, retry_wait: float = 0
) -> DataFrame:
    """Run the daily pipeline with quarantine and return each order's outcome: ``published`` or its quarantine reason."""
    lake = Lake.scratch(spark)
    lake.warehouse.create_tables()
    daily_run = runs.DailyRun(
        Snapshot(spark, data_dir), lake, size=RowCount(at_least=1), set_aside=True
    )
    for task in daily_run.run(retry_wait=retry_wait):
        if task.state == "failed" and not task.failed_checks:
            raise RuntimeError(
                f"The {task.name} task of the daily run failed; its error is in the log"
            )
    published = lake.warehouse.read("fact_orders").withColumn(
        "reason", lit("published")
    )
    orders = published.unionByName(
        lake.quarantine("fact_orders").read(), allowMissingColumns=True
    )
    return orders.select(
        "order_id", "customer_id", "total_amount", col("reason").alias("outcome")
    )


def replay_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CSV exports through every layer and return the warehouse's order fact table."""
    lake = Lake.scratch(spark)
    lake.exports.land_all(Snapshot(spark, data_dir).export, EXPORT_SCHEMAS)
    runs.backfill(lake)
    return lake.warehouse.read("fact_orders").drop("ingestion_timestamp", "created_at")
