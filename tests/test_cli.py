"""End-to-end tests that run CLI commands in sequence, as a scheduler would."""

import pytest

from orderlake.cli import main
from orderlake.cli.choices import AUDITS, REPORTS
from orderlake.lake import Lake
from orderlake.schemas import EXPORT_SCHEMAS
from orderlake.sources.tables import Table
from tests.support.frames import assert_same_rows, collect_sorted_rows
from tests.support.snapshots import sql_rows

AUDIT_TIMESTAMP_COLUMNS = ("ingestion_timestamp", "created_at")


def run(*args, **options):
    """Run a CLI command, converting keyword arguments to flags (``min_rows=1`` becomes ``--min-rows=1``)."""
    return main(
        [
            *args,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.fixture(scope="module")
def snapshot(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def filled(spark, snapshot, tmp_path_factory):
    """Return a lake populated with landed exports, bronze, silver and the current customer dimension."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    run("land-snapshot", snapshot=snapshot, lake=lake.root)
    topic = f"{snapshot}/order_messages.parquet"
    run(
        "bronze",
        topic=topic,
        bronze=lake.bronze_path,
        progress=lake.bronze_progress_path,
    )
    run("silver", bronze=lake.bronze_path, silver=lake.silver_path)
    run("update-customers", lake=lake.root)
    return lake


def test_daily_run_fails_unless_invalid_rows_are_quarantined(spark, filled, tmp_path):
    assert run("daily", lake=filled.root, min_rows=1, retry_wait=0) == 1
    assert filled.warehouse.table_names() == []
    assert run("daily", "--set-aside", lake=filled.root, min_rows=1, retry_wait=0) == 0
    assert (
        run(
            "check",
            warehouse=filled.warehouse.path,
            output=tmp_path / "report",
            min_rows=1,
        )
        == 0
    )

    orphan_count_sql = "SELECT count(*) AS orders FROM fact_orders ANTI JOIN dim_customer USING (customer_id)"
    assert (
        run(
            "sql",
            orphan_count_sql,
            warehouse=filled.warehouse.path,
            output=tmp_path / "orphans",
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "orphans"))) == [(0,)]


def test_backfill_applies_status_and_price_updates_from_later_export(
    spark, lake, tmp_path
):
    def land_and_backfill(day, **records):
        (tmp_path / day).mkdir()
        for name, lines in records.items():
            (tmp_path / day / name).write_text(
                "\n".join([",".join(EXPORT_SCHEMAS[name].names), *lines])
            )
        assert run("land", exports=tmp_path / day, lake=lake.root) == 0
        assert run("backfill", lake=lake.root, namespace="daily_gold") == 0
        order_items_df = spark.sql(
            "FROM daily_gold.fact_orders JOIN daily_gold.fact_order_items USING (order_id)"
        )
        return collect_sorted_rows(
            order_items_df, "order_status", "price", "total_amount"
        )

    monday_exports = {
        "raw_orders": ["a,c1,created,,,,,"],
        "raw_order_items": ["a,1,p1,s1,590,1"],
        "raw_customers": ["c1,,,,"],
    }
    assert land_and_backfill(
        "monday", **dict.fromkeys(EXPORT_SCHEMAS, []) | monday_exports
    ) == [("created", 590.0, 590.0)]
    tuesday_exports = {
        "raw_orders": ["a,c1,shipped,,,,,"],
        "raw_order_items": ["a,1,p1,s1,5.90,1", "a,2,p1,s1,5,90,1"],
    }
    assert land_and_backfill("tuesday", **tuesday_exports) == [("shipped", 5.9, 5.9)]
    assert collect_sorted_rows(lake.quarantine("raw_order_items").read()) == [
        ("a,2,p1,s1,5,90,1",)
    ]


def test_create_tables_exits_without_database_config(spark):
    with pytest.raises(SystemExit, match="No database"):
        run("create-tables", warehouse="database")


def test_bronze_and_silver_maintenance_commands(filled, lake, snapshot):
    assert (
        run("compact", bronze=filled.bronze_path, output=lake.table("compacted").path)
        == 0
    )
    assert lake.table("compacted").read().count() == filled.bronze().count()
    assert (
        run("silver-refresh", bronze=filled.bronze_path, silver=filled.silver_path) == 0
    )
    assert_same_rows(
        filled.silver().drop(*AUDIT_TIMESTAMP_COLUMNS).collect(),
        sql_rows("silver_orders", snapshot),
    )
    assert (
        run(
            "silver-rejects",
            bronze=filled.bronze_path,
            quarantine=lake.quarantine("rejects").path,
        )
        == 0
    )
    assert_same_rows(
        lake.quarantine("rejects").read().collect(),
        sql_rows("silver_rejects", snapshot),
    )


def test_dimensions_and_orders_are_updated(spark, filled, snapshot, tmp_path):
    assert_same_rows(
        filled.customers.read().collect(), sql_rows("dim_customer_upsert", snapshot)
    )
    assert run("update-products", lake=filled.root) == 0
    assert_same_rows(
        filled.product_changes.read().collect(),
        sql_rows("dim_product_changes", snapshot),
    )
    fact_table = Table(spark, str(tmp_path))
    assert run("update-orders", lake=filled.root, output=fact_table.path) == 0
    initial_rows = collect_sorted_rows(fact_table.read())
    assert run("update-orders", lake=filled.root, output=fact_table.path) == 0
    assert initial_rows and collect_sorted_rows(fact_table.read()) == initial_rows
    assert filled.waiting_orders.read().join(fact_table.read(), "order_id").isEmpty()


def test_read_customer_files_outputs_only_valid_rows(spark, tmp_path):
    (tmp_path / "new.csv").write_text("customer_state,customer_id\nAA,c1\ncut off\n")
    run(
        "read-customer-files",
        files=tmp_path / "new.csv",
        output=tmp_path / "out",
        quarantine=tmp_path / "bad",
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "customer_id", "customer_state"
    ) == [("c1", "AA")]


def test_stream_commands_process_available_data_and_exit(filled, snapshot, tmp_path):
    order_topic, item_topic = (
        f"{snapshot}/{name}_messages.parquet" for name in ("order", "item")
    )
    assert run("stream", "live-lines", topic=item_topic, output=tmp_path / "lines") == 0
    assert (
        run(
            "stream-pairs",
            topic=order_topic,
            item_topic=item_topic,
            output=tmp_path / "pairs",
        )
        == 0
    )
    assert (
        run(
            "stream-revenue",
            item_topic=item_topic,
            exports=filled.exports.folder,
            output=tmp_path / "revenue",
        )
        == 0
    )
    assert all(list(output_dir.rglob("*.parquet")) for output_dir in tmp_path.iterdir())


@pytest.mark.parametrize("report", REPORTS)
def test_report_command_writes_output(spark, filled, tmp_path, report):
    assert (
        run(
            "report",
            report,
            lake=filled.root,
            date="2025-09-01",
            output=tmp_path / "out",
        )
        == 0
    )
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()


@pytest.mark.parametrize("audit", AUDITS)
def test_audit_command_writes_output(spark, filled, tmp_path, audit):
    assert run("audit", audit, lake=filled.root, output=tmp_path / "out") == 0
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()


@pytest.mark.parametrize(
    "kind", ["delivery-time", "late-risk", "segments", "anomalies"]
)
def test_score_command_uses_model_saved_by_train_command(spark, filled, tmp_path, kind):
    options = {"lake": filled.root, "date": "2025-06-01", "model": tmp_path / "model"}
    assert run("train", kind, **options) == 0
    assert run("score", kind, output=tmp_path / "out", **options) == 0
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()


def test_query_command_writes_output(spark, snapshot, tmp_path):
    assert (
        run("query", "gold_dim_seller", snapshot=snapshot, output=tmp_path / "out") == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).collect(),
        sql_rows("gold_dim_seller", snapshot),
    )
