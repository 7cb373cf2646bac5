"""Tests for building the gold dimension and fact tables."""

from datetime import date

from tests.support.frames import collect_sorted_rows
from tests.support.messages import order, star


def test_customer_deduplication_keeps_one_source_row_regardless_of_order(spark):
    customers = [
        ("c", "b", "02", "x", "AA"),
        ("c", "b", "01", None, "BB"),
        ("c", None, "00", "a", "AA"),
        (None,) * 5,
    ]
    for rows in (customers, customers[::-1] * 2):
        assert collect_sorted_rows(
            star(spark, [], raw_customers=rows).dim_customer
        ) == [("c", "b", "01", None, "BB")]


def test_seller_ids_are_case_and_whitespace_sensitive(spark):
    sellers = [{"seller_id": seller_id} for seller_id in ("s", "S", "s ", "s")]
    assert collect_sorted_rows(
        star(spark, [], raw_sellers=sellers).dim_seller, "seller_id"
    ) == [("S",), ("s",), ("s ",)]


def test_category_translation_join_does_not_duplicate_or_drop_products(spark):
    products = [
        ("p1", "toys", "100", "1", "1", "1"),
        ("p1", "toys", "20.0", "12,5", "NaN", " 3 "),
        ("p2", "TOYS", None, None, None, None),
        ("p3", None, None, None, None, None),
    ]
    categories = [
        ("toys", "second"),
        ("toys", "first"),
        ("toys", None),
        (None, "nameless"),
    ]
    assert collect_sorted_rows(
        star(spark, [], raw_products=products, raw_categories=categories).dim_product
    ) == [
        ("p1", "toys", "first", 20.0, None, None, 3.0),
        ("p2", "TOYS", None, None, None, None, None),
        ("p3", None, None, None, None, None, None),
    ]


def test_dim_date_contains_only_purchase_dates(spark):
    purchase_timestamps = [
        "2017-09-30 23:59:59",
        "2017-10-01",
        "2017-10-01 23:00:00",
        "2017-10-06 00:00:00",
        "never",
    ]
    messages = [
        order(f"o{n}", order_purchase_timestamp=timestamp)
        for n, timestamp in enumerate(purchase_timestamps)
    ]
    assert collect_sorted_rows(star(spark, messages).dim_date) == [
        (date(2017, 9, 30), 2017, 9, 30, 3, 7, True),
        (date(2017, 10, 1), 2017, 10, 1, 4, 1, True),
        (date(2017, 10, 6), 2017, 10, 6, 4, 6, False),
    ]


def test_order_totals_skip_invalid_amounts_and_are_null_without_items(spark):
    prices = [
        ("sums", "0.1"),
        ("sums", "0.1"),
        ("sums", "0.1"),
        ("sums", "$9"),
        ("unpriced", "NaN"),
        ("unknown", "5"),
    ]
    order_items = [
        {"order_id": order_id, "price": price, "freight_value": "1"}
        for order_id, price in prices
    ]
    star_schema = star(
        spark,
        [order("sums"), order("unpriced"), order("bare")],
        raw_order_items=order_items,
    )
    assert collect_sorted_rows(
        star_schema.fact_orders,
        "order_id",
        "total_items",
        "total_amount",
        "total_freight",
    ) == [
        ("bare", None, None, None),
        ("sums", 4, 0.3, 4.0),
        ("unpriced", 1, None, 1.0),
    ]
    assert star_schema.fact_order_items.count() == len(order_items)
