"""Tests for loading the star schema into lake tables and a relational database."""

from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import isnull

from orderlake.plans.gold import StarSchema
from orderlake.schemas import EXPORT_SCHEMAS
from orderlake.sources.database import SETTINGS_PREFIX, Database, embedded_database
from orderlake.sources.scratch import materialize
from orderlake.sources.tables import Table
from orderlake.warehouse.definitions import (
    DIM_CUSTOMER,
    DIM_SELLER,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    TABLES,
)
from orderlake.warehouse.load import StarLoad
from orderlake.warehouse.targets import DatabaseWarehouse, LakeWarehouse, list_tables
from orderlake.warehouse.writes import InsertCounts
from tests.support.frames import create_df, collect_sorted_rows
from tests.support.messages import order, star

CUSTOMER_HEADER = "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state"
LONG_ID = "x" * 51
EXPECTED_ROW_COUNTS = {
    "dim_customer": 1,
    "dim_product": 1,
    "dim_seller": 1,
    "dim_date": 2,
    "fact_orders": 1,
    "fact_order_items": 3,
}


@pytest.fixture
def shop(spark):
    """Build a star schema with a valid order and its two identical items, an item with no order ID, and one order per rejection case."""
    orders = [
        order("good", order_purchase_timestamp="2025-03-09 02:30:00"),
        order("refused customer", customer_id="c2"),
        order("unknown customer", customer_id="c3"),
        order(LONG_ID),
    ]
    return star(
        spark,
        orders,
        raw_customers=[
            ("c1", "b1", "01409", "town", "AA"),
            ("c2", "b2", "01409", "town", "TOO LONG"),
        ],
        raw_products=[
            {"product_id": "p1", "product_weight_g": "2.5"},
            {"product_id": LONG_ID},
        ],
        raw_sellers=[{"seller_id": "\U0001f600" * 50}],
        raw_order_items=[
            (order_id, "1", "p9", "s9", "58.9", "1")
            for order_id in ("good", "good", None, "refused customer")
        ],
    )


@pytest.fixture
def database(spark):
    with embedded_database(spark) as empty_database:
        yield empty_database


@pytest.fixture(params=["lake", "database"])
def warehouse(request, lake):
    return (
        lake.warehouse
        if request.param == "lake"
        else DatabaseWarehouse(request.getfixturevalue("database"))
    )


def get_table_row_counts(warehouse):
    return dict(collect_sorted_rows(list_tables(warehouse), "table_name", "row_count"))


def test_only_missing_tables_are_created(warehouse):
    assert warehouse.create_tables() == list(TABLES)
    assert warehouse.create_tables() == []
    assert warehouse.table_names() == sorted(TABLES)


def test_rejections_cascade_and_are_quarantined_with_reasons(shop, warehouse, lake):
    load = StarLoad(shop, warehouse, lake.quarantine_path)
    assert load.publish() == EXPECTED_ROW_COUNTS == get_table_row_counts(warehouse)
    assert collect_sorted_rows(
        load.quarantine(DIM_CUSTOMER).read(), "customer_id", "reason"
    ) == [("c2", "too_long")]
    assert collect_sorted_rows(
        load.quarantine(FACT_ORDERS).read(), "order_id", "reason"
    ) == [
        ("refused customer", "no_customer"),
        ("unknown customer", "no_customer"),
        (LONG_ID, "too_long"),
    ]
    assert collect_sorted_rows(
        load.quarantine(FACT_ORDER_ITEMS).read(), "order_id", "reason"
    ) == [("refused customer", "no_order")]

    (order_row,) = warehouse.read("fact_orders").collect()
    assert (order_row.order_purchase_timestamp, order_row.total_amount) == (
        datetime(2025, 3, 9, 2, 30),
        117.8,
    )
    item_rows = warehouse.read("fact_order_items").collect()
    assert len({item.id for item in item_rows}) == 3 and all(
        row.created_at for row in (order_row, *item_rows)
    )


@pytest.fixture
def next_day(spark):
    """Build the next day's star schema.

    The valid order has shipped, one price is corrected and the customer's address has changed.
    All other records are deleted or new.
    """
    return star(
        spark,
        [
            order("good", "shipped", order_purchase_timestamp="2025-03-09 02:30:00"),
            order("good ", customer_id="c1 "),
        ],
        raw_customers=[
            ("c1", "b1", "01409", None, "BB"),
            ("c1 ", "b2", None, None, "CC"),
        ],
        raw_order_items=[
            ("good", "1", "p9", "s9", price, "1") for price in ("58.9", "5.89")
        ],
    )


def test_reload_with_changed_input_replaces_table_contents(
    shop, next_day, warehouse, lake
):
    StarLoad(shop, warehouse, lake.quarantine_path).publish()
    StarLoad(next_day, warehouse, lake.quarantine_path).publish()
    orders = collect_sorted_rows(
        warehouse.read("fact_orders"), "order_id", "order_status", "total_amount"
    )
    assert orders == [("good", "shipped", 64.79), ("good ", "created", None)]
    assert collect_sorted_rows(
        warehouse.read("fact_order_items"), "order_id", "price"
    ) == [("good", 5.89), ("good", 58.9)]
    assert collect_sorted_rows(
        warehouse.read("dim_customer"), "customer_city", "customer_state"
    ) == [(None, "BB"), (None, "CC")]
    assert get_table_row_counts(warehouse)["dim_seller"] == 0
    StarLoad(shop, warehouse, lake.quarantine_path).publish()
    assert get_table_row_counts(warehouse) == EXPECTED_ROW_COUNTS


def test_other_session_reads_latest_load_through_catalog(spark, shop, next_day, lake):
    warehouse = LakeWarehouse(spark, lake.warehouse.path, namespace="shop_gold")
    reader_session = spark.newSession()
    warehouse.create_tables()
    assert [reader_session.table(f"shop_gold.{name}").columns for name in TABLES] == [
        t.schema.names for t in TABLES.values()
    ]
    for star_schema, status in (shop, "created"), (next_day, "shipped"):
        StarLoad(star_schema, warehouse, lake.quarantine_path).publish()
        warehouse.remove_superseded()
        assert (
            reader_session.sql(
                "SELECT order_status FROM shop_gold.fact_orders WHERE order_id = 'good'"
            ).first()[0]
            == status
        )
    assert not any(warehouse.table(name).unused_folders() for name in TABLES)


def test_publish_reuses_validated_files(shop, lake):
    load = StarLoad(shop, lake.warehouse, lake.quarantine_path)
    validated_files = load.accepted(FACT_ORDERS).inputFiles()
    assert lake.warehouse.table_names() == []
    load.publish()
    assert lake.warehouse.read("fact_orders").inputFiles() == validated_files


def test_publishing_validated_tables_returns_row_counts_without_spark_job(
    spark, shop, lake
):
    load = StarLoad(shop, lake.warehouse, lake.quarantine_path)
    load.set_aside()
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    initial_job_count = scheduler.numTotalJobs()
    assert load.publish() == EXPECTED_ROW_COUNTS
    assert scheduler.numTotalJobs() == initial_job_count


def test_resumed_load_skips_published_tables(shop, lake, monkeypatch):
    warehouse = lake.warehouse
    original_publish = Table.publish

    def fail_on_fact_orders(table, *args):
        if table.path.endswith("fact_orders"):
            raise ConnectionError
        original_publish(table, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "publish", fail_on_fact_orders)
        StarLoad(shop, warehouse, lake.quarantine_path, "monday").publish()
    assert get_table_row_counts(warehouse) == EXPECTED_ROW_COUNTS | {
        "fact_orders": 0,
        "fact_order_items": 0,
    }
    customers = collect_sorted_rows(warehouse.read("dim_customer"))

    written_counts = StarLoad(shop, warehouse, lake.quarantine_path, "monday").publish()
    assert Counter(written_counts) == Counter(fact_orders=1, fact_order_items=3)
    assert collect_sorted_rows(warehouse.read("dim_customer")) == customers

    StarLoad(shop, warehouse, lake.quarantine_path, "tuesday").publish()
    assert get_table_row_counts(warehouse) == EXPECTED_ROW_COUNTS


@pytest.fixture
def resume(shop, lake, monkeypatch):
    """Fail a file-based load while it stages its last table.

    Return a function that reruns the load and returns the names of the tables it staged.
    """
    orders_df = materialize(shop.orders)
    original_write = Table._write
    lake.exports.land_all(
        shop.export, EXPORT_SCHEMAS.keys() - {"raw_orders", "raw_customers"}
    )
    Path(lake.exports.folder, "raw_customers").write_text(
        f"{CUSTOMER_HEADER}\nc1,,,,\nc1,,,,\n,no id,,,\n"
    )

    def run_load(load_id="monday", fail_on_table=None, rules=None):
        staged_tables = set()

        def write_and_track(table, *args):
            data_dir = original_write(table, *args)
            table_path = Path(table.path)
            if table_path.parent == Path(lake.warehouse.path):
                if table_path.name == fail_on_table:
                    raise ConnectionError
                staged_tables.add(table_path.name)
            return data_dir

        monkeypatch.setattr(Table, "_write", write_and_track)
        StarLoad(
            StarSchema(orders_df, lake.export),
            lake.warehouse,
            lake.quarantine_path,
            load_id,
            rules,
        ).publish()
        return staged_tables

    with pytest.raises(ConnectionError):
        run_load(fail_on_table="fact_order_items")
    return run_load


def test_resumed_load_stages_only_unfinished_tables(resume, lake):
    assert get_table_row_counts(lake.warehouse) == dict.fromkeys(TABLES, 0)
    assert resume() == {"fact_order_items"}
    assert get_table_row_counts(lake.warehouse) == EXPECTED_ROW_COUNTS
    assert collect_sorted_rows(lake.warehouse.read("fact_order_items"), "order_id") == [
        ("good",),
        ("good",),
        (None,),
    ]
    assert lake.quarantine("fact_orders").read().count() == 3


def test_resumed_load_rebuilds_table_and_dependents_when_source_file_changes(
    resume, lake
):
    Path(lake.exports.folder, "raw_customers").write_text(
        f"{CUSTOMER_HEADER}\nc1,,,,\nc2,,,,\n"
    )
    assert resume() == {"dim_customer", "fact_orders", "fact_order_items"}
    assert collect_sorted_rows(lake.warehouse.read("fact_orders"), "order_id") == [
        ("good",),
        ("refused customer",),
    ]


def test_staged_tables_are_rebuilt_when_deleted_or_validation_rules_change(
    resume, lake
):
    lake.warehouse.table("dim_date").remove_superseded()
    rules = {"dim_seller": {"no_city": isnull("seller_city")}}
    assert resume(rules=rules) == {"dim_date", "dim_seller", "fact_order_items"}
    assert get_table_row_counts(lake.warehouse) == EXPECTED_ROW_COUNTS | {
        "dim_seller": 0
    }
    assert resume("tuesday", rules=rules) == set(TABLES)


@pytest.mark.parametrize(
    "insert",
    [
        "dim_seller (seller_id) VALUES ('s'), ('s')",
        "dim_seller (seller_city) VALUES ('no key')",
        "dim_seller (seller_id, seller_state) VALUES ('s', 'far too long for a state')",
        "fact_orders (order_id, customer_id) VALUES ('o', 'unknown')",
        "fact_order_items (order_id) VALUES ('unknown')",
    ],
)
def test_database_enforces_declared_constraints(database, insert):
    DatabaseWarehouse(database).create_tables()
    with pytest.raises(
        Py4JJavaError, match="IntegrityConstraintViolation|SQLDataException"
    ):
        database.execute(f"INSERT INTO {insert}")


def test_append_reports_inserted_skipped_and_rejected_counts(spark, database):
    def build_dim_seller(*seller_ids):
        return star(
            spark,
            [],
            raw_sellers=[{"seller_id": seller_id} for seller_id in seller_ids],
        ).dim_seller

    warehouse = DatabaseWarehouse(database)
    warehouse.create_tables()
    assert warehouse.append(DIM_SELLER, build_dim_seller("s", LONG_ID)) == InsertCounts(
        inserted=1, skipped=0, refused=1
    )
    assert warehouse.append(
        DIM_SELLER, build_dim_seller("s", "s ", "S")
    ) == InsertCounts(inserted=2, skipped=1, refused=0)
    assert collect_sorted_rows(warehouse.read("dim_seller"), "seller_id") == [
        ("S",),
        ("s",),
        ("s ",),
    ]
    assert database.table_names() == sorted(TABLES)


def test_partitioned_jdbc_read_returns_all_rows(spark, database):
    warehouse = DatabaseWarehouse(replace(database, connections=3, rows_per_reader=10))
    warehouse.create_tables()
    seller_ids = [f"o'{number:02d}" for number in range(50)]
    warehouse.append(
        DIM_SELLER,
        create_df(
            spark,
            DIM_SELLER.schema,
            [{"seller_id": seller_id} for seller_id in seller_ids],
        ),
    )
    sellers_df = warehouse.read("dim_seller")
    assert sellers_df.rdd.getNumPartitions() == 3
    assert collect_sorted_rows(sellers_df, "seller_id") == [
        (seller_id,) for seller_id in seller_ids
    ]


def test_connection_settings_come_from_session_config_and_repr_hides_password(spark):
    session = spark.newSession()
    assert Database.from_settings(session) is None
    # The URL and credentials are dummy test values.
    settings = {
        "url": "jdbc:postgresql://db.invalid/shop",
        "user": "loader",
        "password": "made-up",
        "connections": "2",
    }
    for name, value in settings.items():
        session.conf.set(SETTINGS_PREFIX + name, value)
    database = Database.from_settings(session)
    assert (database.connections, database.properties) == (
        2,
        {"user": "loader", "password": "made-up"},
    )
    assert "made-up" not in repr(database)
