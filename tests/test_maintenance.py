"""Tests for incremental updates to fact and dimension tables."""

from datetime import date

import pytest

from orderlake.plans.gold import dim_customer, dim_product
from orderlake.snapshot import Snapshot
from orderlake.warehouse import dimensions, late_customers, queries, writes
from orderlake.warehouse.definitions import FACT_ORDERS
from tests.support.frames import assert_same_rows, collect_sorted_rows
from tests.support.messages import exports, order, star
from tests.support.snapshots import sql_rows

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 1, day) for day in (6, 7, 8))


@pytest.fixture
def facts(lake):
    return lake.warehouse.table("fact_orders")


def customers(spark, *rows):
    """Build a ``raw_customers`` DataFrame from (customer_id, city) tuples."""
    return exports(
        spark,
        raw_customers=[
            (customer_id, "b", None, city, "AA") for customer_id, city in rows
        ],
    )("raw_customers")


def make_extracts(spark, *rows):
    """Build a ``raw_customer_deltas`` DataFrame from (customer_id, city, extract_date) tuples."""
    delta_rows = [
        (customer_id, "b", None, city, "AA", extract_date)
        for customer_id, city, extract_date in rows
    ]
    return exports(spark, raw_customer_deltas=delta_rows)("raw_customer_deltas")


def test_rerun_inserts_only_new_orders_without_rewriting_files(spark, facts):
    assert writes.insert_new(
        facts, FACT_ORDERS, star(spark, [order("a")]).fact_orders
    ) == writes.InsertCounts(1, 0)
    initial_files = set(facts.read().inputFiles())
    incoming_df = star(spark, [order("a", "shipped"), order("b")]).fact_orders
    assert writes.insert_new(facts, FACT_ORDERS, incoming_df) == writes.InsertCounts(
        1, 1
    )
    assert writes.insert_new(facts, FACT_ORDERS, incoming_df) == writes.InsertCounts(
        0, 2
    )
    assert collect_sorted_rows(facts.read(), "order_id", "order_status") == [
        ("a", "created"),
        ("b", "created"),
    ]
    assert initial_files <= set(facts.read().inputFiles())


def test_upsert_updates_values_and_preserves_created_at(spark, facts):
    writes.replace(
        facts,
        FACT_ORDERS,
        star(spark, [order("moves"), order("same"), order("gone")]).fact_orders,
    )
    created_at_before = dict(
        collect_sorted_rows(facts.read(), "order_id", "created_at")
    )
    incoming_df = star(
        spark, [order("moves", None), order("same"), order("new")]
    ).fact_orders

    actions_df = writes.upsert(
        facts, FACT_ORDERS, incoming_df, ignore=["ingestion_timestamp"]
    )
    assert collect_sorted_rows(actions_df) == [
        ("moves", "updated"),
        ("new", "inserted"),
    ]
    assert collect_sorted_rows(
        facts.read().filter("order_status IS NULL"), "order_id"
    ) == [("moves",)]
    created_at_after = dict(collect_sorted_rows(facts.read(), "order_id", "created_at"))
    assert (
        created_at_before.items() < created_at_after.items()
        and created_at_after["new"] > created_at_before["moves"]
    )
    assert writes.upsert(
        facts, FACT_ORDERS, incoming_df, ignore=["ingestion_timestamp"]
    ).isEmpty()


def test_serial_ids_are_contiguous_across_loads(spread_spark, odd_snapshot):
    stored_rows = collect_sorted_rows(
        queries.warehouse_serial_append(spread_spark, odd_snapshot)
    )
    assert [row[0] for row in stored_rows] == list(range(1, len(stored_rows) + 1))
    load_numbers = [row[1] for row in stored_rows]
    assert load_numbers == sorted(load_numbers) and set(load_numbers) == {1, 2}
    assert_same_rows(
        [row[1:] for row in stored_rows], sql_rows("lines_by_load", odd_snapshot)
    )


def test_each_order_is_either_loaded_or_held(spark, lake, facts):
    def get_order_ids_by_table():
        return [
            [order_id for (order_id,) in collect_sorted_rows(table.read(), "order_id")]
            for table in (facts, holding_table)
        ]

    holding_table = lake.waiting_orders
    orders_df = star(
        spark, [order(name, customer_id=name) for name in ("known", "late", "never")]
    ).fact_orders
    customers_df = customers(spark, ("known", "x"), ("known", "y"))
    late_customers.load_or_hold(orders_df, customers_df, facts, holding_table)
    assert get_order_ids_by_table() == [["known"], ["late", "never"]]

    report_df = late_customers.release_held_orders(
        make_extracts(spark, ("late", "x", TUESDAY), ("late", "x", MONDAY)),
        facts,
        holding_table,
    )
    assert collect_sorted_rows(report_df, "outcome", "days_waited") == [
        ("released", 5),
        ("waiting", None),
    ]
    assert get_order_ids_by_table() == [["known", "late"], ["never"]]

    late_customers.load_or_hold(orders_df, customers_df, facts, holding_table)
    assert get_order_ids_by_table() == [["known", "late"], ["never"]]


@pytest.mark.parametrize(
    "loads",
    [[[0, 1, 2, 3]], [[0], [1, 2], [3]], [[3, 2], [1], [0], [2]]],
    ids=["at once", "day by day", "backwards and twice"],
)
def test_customer_dimension_is_independent_of_extract_load_order(spark, lake, loads):
    rows = [
        ("c1", "first", MONDAY),
        ("c1", "tied", TUESDAY),
        ("c1", None, TUESDAY),
        ("c3", None, WEDNESDAY),
    ]
    dimensions.initialize_customer_dimension(
        lake.customers, dim_customer(customers(spark, ("c1", "home"), ("c2", "home")))
    )
    for row_indices in loads:
        dimensions.apply_customer_extracts(
            lake.customers,
            make_extracts(spark, *(rows[index] for index in row_indices)),
        )
    stored_rows = collect_sorted_rows(
        lake.customers.read(), "customer_id", "customer_city", "last_extract_date"
    )
    assert stored_rows == [
        ("c1", "tied", TUESDAY),
        ("c2", "home", None),
        ("c3", None, WEDNESDAY),
    ]


def test_scd2_history_adds_versions_only_for_changes_including_reverts(spark):
    extracts_df = make_extracts(
        spark, ("c1", "home", MONDAY), ("c1", None, TUESDAY), ("c1", "home", WEDNESDAY)
    )
    history_df = dimensions.customer_history(
        customers(spark, ("c1", "home")), extracts_df
    )
    assert collect_sorted_rows(
        history_df,
        "version_no",
        "customer_city",
        "valid_from",
        "valid_to",
        "is_current",
    ) == [
        (1, "home", None, TUESDAY, False),
        (2, None, TUESDAY, WEDNESDAY, False),
        (3, "home", WEDNESDAY, None, True),
    ]


def test_apply_product_export_syncs_dimension_idempotently(spark, lake, odd_snapshot):
    read_export = Snapshot(spark, odd_snapshot).export
    old_df, new_df = (
        dim_product(read_export(name), read_export("raw_categories"))
        for name in ("raw_products", "raw_products_next")
    )
    lake.products.overwrite(old_df)
    dimensions.apply_product_export(lake.products, new_df, lake.product_changes)
    assert collect_sorted_rows(lake.products.read()) == collect_sorted_rows(new_df)
    dimensions.apply_product_export(lake.products, new_df, lake.product_changes)
    assert lake.product_changes.read().isEmpty()
