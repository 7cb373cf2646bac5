"""Tests for reports and audits on small synthetic datasets with manually computed expected results."""

from datetime import date, datetime

import pytest

from orderlake.catalog import QUERIES
from tests.support import snapshots
from tests.support.frames import assert_same_rows
from tests.support.messages import day, item_message, message, order

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
PURCHASE_TIMESTAMP = "2025-01-01 08:00:00"
MILESTONE_COLUMNS = {
    "bought": "order_purchase_timestamp",
    "approved": "order_approved_at",
    "handed": "order_delivered_carrier_date",
    "arrived": "order_delivered_customer_date",
    "promised": "order_estimated_delivery_date",
}


def make_order_message(order_id, status="created", customer="c1", **timestamps):
    return order(
        order_id,
        status,
        customer_id=customer,
        **{
            MILESTONE_COLUMNS[milestone]: timestamp
            for milestone, timestamp in timestamps.items()
        },
    )


def line(order_id, product="p1", seller="s1", price="10", freight="1", number="1"):
    return order_id, number, product, seller, price, freight


def customer(customer_id, state="AA", buyer=None):
    return customer_id, buyer, None, None, state


def product(product_id, category=None, grams=None):
    return product_id, category, grams, None, None, None


def make_export_row(order_id, status="created", bought=PURCHASE_TIMESTAMP):
    return order_id, "c1", status, bought, None, None, None, None


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables, filters by ``where`` and asserts the expected rows."""

    def assert_query_result(query_name, expected, where="true", **tables):
        for topic in tables.keys() & {"order_messages", "item_messages"}:
            tables[topic] = [
                {"offset": offset, **record}
                for offset, record in enumerate(tables[topic])
            ]
        assert_same_rows(
            QUERIES[query_name](spark, snapshots.write(tmp_path, tables))
            .filter(where)
            .collect(),
            expected,
        )

    return assert_query_result


def test_primary_keys(check):
    check(
        "constraint_primary_keys",
        raw_customers=[
            *map(customer, ["c1", "c1", "C1", "", None]),
            customer("c1", "BB"),
        ],
        raw_order_items=[
            line("a"),
            line("a", number="01"),
            line("a", number=None),
            line("b"),
            line("b"),
        ],
        expected=[
            ("raw_customers", "c1", None, "repeated_key", 3, 2),
            ("raw_customers", None, None, "null_key", 2, 1),
            ("raw_order_items", "a", None, "null_key", 1, 1),
            ("raw_order_items", "b", "1", "repeated_key", 2, 1),
        ],
    )


def test_foreign_keys(check):
    check(
        "constraint_foreign_keys",
        order_messages=[
            make_order_message("a"),
            make_order_message("b", customer="c1 "),
        ],
        raw_customers=[customer("c1")],
        raw_products=[product("p1")],
        raw_order_items=[
            line("a", seller=None),
            line("A", "p2"),
            line("A", "p2"),
            line(None, None, None),
        ],
        expected=[
            ("fact_orders", "customer_id", "c1 ", 1, True),
            ("fact_order_items", "order_id", "A", 2, True),
            ("fact_order_items", "product_id", "p2", 2, False),
            ("fact_order_items", "seller_id", "s1", 2, False),
        ],
    )


def test_text_lengths(check):
    accented = "e\u0301" * 3
    check(
        "constraint_text_lengths",
        order_messages=[
            make_order_message("x" * 50, "s" * 20),
            make_order_message("b", "s" * 21),
        ],
        raw_customers=[
            customer("c1", "\U0001f600" * 5),
            customer("c2", accented),
            customer("c3", accented),
        ],
        raw_order_items=[line("a", "p" * 50 + " ")] * 2,
        expected=[
            ("fact_orders", "order_status", "s" * 21, 20, 21, 1),
            ("dim_customer", "customer_state", accented, 5, 6, 2),
            ("fact_order_items", "product_id", "p" * 50 + " ", 50, 51, 2),
        ],
    )


def test_type_conversion(check):
    check(
        "constraint_type_conversion",
        raw_orders=[
            make_export_row("a", bought=" 2024-02-29 "),
            make_export_row("b", bought="2025-02-29"),
            make_export_row("c", bought=""),
        ],
        raw_order_items=[
            line("a", price="NaN", number="2147483647"),
            line("a", price="NaN", number="2147483648"),
        ],
        raw_products=[product("p1", grams=" 1e3"), product("p2", grams=" 12,5")],
        expected=[
            ("raw_orders", "order_purchase_timestamp", "2025-02-29", "timestamp", 1),
            ("raw_order_items", "price", "NaN", "double", 2),
            ("raw_order_items", "order_item_id", "2147483648", "int", 1),
            ("raw_products", "product_weight_g", " 12,5", "double", 1),
        ],
    )


def test_seller_scorecard(check):
    check(
        "seller_scorecard",
        order_messages=[
            make_order_message(
                "on the day",
                handed="2025-01-01 09:30:00",
                arrived="2025-01-05 23:59:59",
                promised="2025-01-05",
            ),
            make_order_message(
                "late",
                handed="2025-01-01 12:30:00",
                arrived="2025-01-06",
                promised="2025-01-05",
            ),
            make_order_message("backwards", "canceled", handed="2025-01-01 07:00:00"),
        ],
        raw_order_items=[
            *map(line, ["on the day", "on the day", "backwards", "unsent"]),
            line("late", price="n/a"),
        ],
        raw_sellers=[("s1", None, None, "AA"), ("idle", None, None, None)],
        expected=[
            ("s1", "AA", 4, 30.0, 3, 1, 2, 1, 3.0),
            ("idle", None, 0, 0.0, 0, 0, 0, 0, None),
        ],
    )


def test_delivery_performance(check):
    delivered_orders = [
        make_order_message(
            f"o{n}", arrived=f"2025-01-{n + 1:02d} 08:00:00", promised="2025-01-09"
        )
        for n in range(1, 11)
    ]
    check(
        "delivery_performance",
        order_messages=[
            *delivered_orders,
            make_order_message("at once", customer="c9", arrived=PURCHASE_TIMESTAMP),
            make_order_message("early", arrived="2025-01-01"),
        ],
        raw_customers=[customer("c1")],
        expected=[
            (JANUARY, "AA", 10, 2, 5.5, 5.0, 9.0),
            (JANUARY, None, 1, 0, 0.0, 0.0, 0.0),
        ],
    )


def test_freight_lanes(check):
    check(
        "freight_lanes",
        order_messages=[make_order_message("a"), make_order_message("b")],
        raw_order_items=[
            *(
                line("a", freight="3"),
                line("a", freight="5"),
                line("b", "weightless", freight="4"),
            ),
            *(
                line("b", freight=None),
                line("unsent"),
                line("b", "unknown", "s9", freight="2"),
            ),
        ],
        raw_customers=[customer("c1")],
        raw_sellers=[("s1", None, None, "BB")],
        raw_products=[product("p1", grams="250"), product("weightless", grams="0")],
        expected=[
            ("BB", "AA", 3, 2, 12.0, 0.5, 16.0),
            (None, "AA", 1, 1, 2.0, None, None),
        ],
    )


def test_revenue_by_state_and_category(check):
    check(
        "revenue_by_state_and_category",
        order_messages=[
            make_order_message("a"),
            make_order_message("b", "canceled", "c9"),
        ],
        raw_order_items=[
            line("a"),
            line("a"),
            line("a", "p9", price=None),
            line("b", price="2.5"),
            line("unsent"),
        ],
        raw_customers=[customer("c1")],
        raw_products=[product("p1", "livros")],
        raw_categories=[("livros", "books")],
        expected=[
            ("state_category", "AA", "books", 2, 1, 20.0),
            ("state_category", "AA", None, 1, 1, 0.0),
            ("state_category", None, "books", 1, 1, 2.5),
            *[("state", "AA", None, 3, 1, 20.0), ("state", None, None, 1, 1, 2.5)],
            *[
                ("category", None, "books", 3, 2, 22.5),
                ("category", None, None, 1, 1, 0.0),
            ],
            ("total", None, None, 4, 2, 22.5),
        ],
    )


def test_top_products_per_category(check):
    tied_ids = [f"p{number:02d}" for number in range(11)]
    check(
        "top_products_per_category",
        order_messages=[make_order_message("a")],
        raw_order_items=[
            *(line("a", product_id) for product_id in tied_ids),
            line("a", "p10", price=".005"),
            line("a", "x", price=""),
        ],
        raw_products=[
            *(product(product_id, "toys") for product_id in tied_ids),
            product("x"),
            product("unsold"),
        ],
        expected=[
            ("toys", 1, "p10", 2, 10.01),
            *(
                ("toys", rank, product_id, 1, 10.0)
                for rank, product_id in enumerate(tied_ids[:9], start=2)
            ),
            (None, 1, "x", 1, 0.0),
        ],
    )


def test_order_funnel(check):
    check(
        "order_funnel",
        order_messages=[
            *(
                make_order_message("a", "canceled", arrived=PURCHASE_TIMESTAMP),
                make_order_message("b", handed=PURCHASE_TIMESTAMP),
                make_order_message("c", approved=PURCHASE_TIMESTAMP),
            ),
            *(
                make_order_message("d", "delivered", bought="2025-01-31 23:59:59"),
                make_order_message("e", "unavailable", bought="soon"),
            ),
        ],
        expected=[(JANUARY, 4, 3, 2, 1, 1, 0.25), (None, 1, 0, 0, 0, 1, 0.0)],
    )


def test_buyer_cohort_retention(check):
    purchases = [
        ("c1", PURCHASE_TIMESTAMP),
        ("c1", PURCHASE_TIMESTAMP),
        ("c2", "2026-02-01"),
        ("c3", "2025-01-31"),
        ("c4", PURCHASE_TIMESTAMP),
        ("c3", ""),
    ]
    check(
        "buyer_cohort_retention",
        order_messages=[
            make_order_message(f"o{n}", customer=customer_id, bought=timestamp)
            for n, (customer_id, timestamp) in enumerate(purchases)
        ],
        raw_customers=[
            *(customer(f"c{n}", buyer=buyer) for n, buyer in enumerate("aab", start=1)),
            customer("c4"),
        ],
        expected=[(JANUARY, 0, 2, 2, 3, 1.0), (JANUARY, 13, 2, 1, 1, 0.5)],
    )


def test_order_duplicate_audit(check):
    check(
        "order_duplicate_audit",
        order_messages=[
            *(order("resent"), order("resent", at=1), order("resent", at=2)),
            *(
                order("torn", "shipped", customer_id="C1"),
                {**order("torn", "canceled"), "partition": 1},
            ),
            *(
                order("blank", ""),
                order("blank", None),
                order("fine"),
                order("fine", "shipped", at=1),
            ),
        ],
        expected=[("resent", 3, 2, 1, 1, 1), ("torn", 2, 0, 2, 2, 2)],
    )


def test_payload_field_drift(check):
    january_payloads = [
        '{"order_id": null}',
        '{"order_id": NaN, "Source": {"inner": 1}}',
        "{}",
        "{}",
        "[]",
        '{"a": Infinity}',
    ]
    check(
        "payload_field_drift",
        order_messages=[
            *map(message, january_payloads),
            message('{"source": "x"}', at=31),
        ],
        expected=[
            (JANUARY, "order_id", 2, 0.5, True),
            (JANUARY, "Source", 1, 0.25, False),
            (FEBRUARY, "source", 1, 1.0, True),
        ],
    )


def test_orders_reconciliation(check):
    check(
        "orders_reconciliation",
        order_messages=[
            order("agrees"),
            order("differs", "shipped"),
            order("streamed", ""),
        ],
        raw_orders=[
            *(
                make_export_row("agrees", "shipped"),
                make_export_row("agrees", bought=" 2025-01-01T08:00:00.0"),
            ),
            *(
                make_export_row("differs"),
                make_export_row("differs"),
                make_export_row("exported"),
                make_export_row(""),
            ),
        ],
        expected=[
            ("differs", "differs", 2, "shipped"),
            ("streamed", "stream_only", 0, None),
            ("exported", "export_only", 1, None),
        ],
    )


def test_items_reconciliation(check):
    topic_prices = {"close": 10.004, "dear": 10.006, "doubled": 10, "streamed": None}
    check(
        "items_reconciliation",
        item_messages=[
            item_message("fixed", price=9),
            item_message("fixed", at=1),
            *(
                item_message(order_id, price=topic_prices[order_id])
                for order_id in topic_prices
            ),
        ],
        raw_order_items=list(
            map(
                line, ["fixed", "close", "dear", "doubled", "doubled", "exported", None]
            )
        ),
        expected=[
            ("dear", "amount", 1, 1, 10.0, 10.006),
            ("doubled", "line_count", 2, 1, 20.0, 10.0),
            ("exported", "export_only", 1, 0, 10.0, 0.0),
            ("streamed", "topic_only", 0, 1, 0.0, 0.0),
        ],
    )


def test_order_timeline_violations(check):
    purchased_at, approved_at, delivered_at = (
        datetime(2025, 1, 1, hour) for hour in (8, 9, 0)
    )
    check(
        "order_timeline_violations",
        order_messages=[
            make_order_message("a", approved=str(approved_at), arrived="2025-01-01"),
            make_order_message("b", approved=PURCHASE_TIMESTAMP),
        ],
        expected=[
            ("a", "purchase", "delivery", purchased_at, delivered_at),
            ("a", "approval", "delivery", approved_at, delivered_at),
        ],
    )


def test_item_price_outliers(check):
    prices = {
        "p1": ["2.49", "2.5", "10", "11", "40", "40.01", "0", "-5"],
        "too few": ["1", "1", "1", "900", "n/a"],
    }
    check(
        "item_price_outliers",
        raw_order_items=[
            line("a", product_id, price=price)
            for product_id in prices
            for price in prices[product_id]
        ],
        expected=[
            ("a", 1, "p1", 2.49, 10.0, "low"),
            ("a", 1, "p1", 40.01, 10.0, "high"),
        ],
    )


def test_export_column_profile(check):
    names = ["\U0001f600", "\U0001f600", "\uff21", "\uff21", " a ", ""]
    check(
        "export_column_profile",
        where="table_name = 'raw_categories' OR column_name = 'seller_city'",
        raw_categories=[(name, None) for name in names],
        expected=[
            ("raw_categories", "product_category_name", 6, 1, 3, 1, 3, "\uff21", 2),
            (
                "raw_categories",
                "product_category_name_english",
                6,
                6,
                0,
                None,
                None,
                None,
                0,
            ),
            ("raw_sellers", "seller_city", 0, 0, 0, None, None, None, 0),
        ],
    )


def test_orders_missing_from_gold(check):
    check(
        "orders_missing_from_gold",
        order_messages=[
            *(
                make_order_message("fine"),
                make_order_message("alien", customer="c9"),
                make_order_message("odd", "s" * 21),
            ),
            message("{", key="cut"),
        ],
        raw_orders=[
            make_export_row("fine"),
            make_export_row("unsent"),
            make_export_row("unsent"),
            make_export_row("cut"),
        ],
        raw_customers=[customer("c1")],
        expected=[
            ("unsent", None, None, 2, 0, "never_sent"),
            ("cut", None, None, 1, 1, "no_usable_message"),
            ("alien", "c9", "created", 0, 1, "no_customer"),
            ("odd", "c1", "s" * 21, 0, 1, "too_long"),
        ],
    )


def test_order_status_regressions(check):
    histories = {
        "back": ["delivered", "approved"],
        "ended": ["delivered", "canceled"],
        "odd": ["shipped", "lost"],
    }
    check(
        "order_status_regressions",
        order_messages=[
            order(order_id, status, day_offset)
            for order_id in histories
            for day_offset, status in enumerate(histories[order_id])
        ],
        expected=[("back", "approved", day(1), "delivered", day(0))],
    )
