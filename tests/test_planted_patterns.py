"""Test that each model recovers a known pattern from a small synthetic dataset with a few edge-case rows."""

from datetime import date, timedelta

import pytest

from orderlake.models import categories, delivery, forecast
from orderlake.models.delivery_features import order_facts
from orderlake.models.recommendations import Recommender
from tests.support.frames import create_df, collect_sorted_rows
from tests.support.messages import day, order, star

CUTOFF = 100


def shipped(order_id, purchase_day, handling_days, promised_days=7):
    """Build an order message with a fixed two-day transit time."""
    return order(
        order_id,
        order_purchase_timestamp=str(day(purchase_day)),
        order_delivered_carrier_date=str(day(purchase_day + handling_days)),
        order_delivered_customer_date=str(day(purchase_day + handling_days + 2)),
        order_estimated_delivery_date=str(day(purchase_day + promised_days)),
    )


@pytest.fixture(scope="module")
def two_sellers(spark):
    """Return order facts for two sellers with handling times of one day and ten days."""
    orders = [
        order("bare", order_purchase_timestamp=str(day(CUTOFF))),
        shipped("backwards", 50, handling_days=-9),
    ]
    items = []
    for seller, handling_days in (("quick", 1), ("slow", 10)):
        for purchase_day in [*range(60), CUTOFF]:
            order_id = seller if purchase_day == CUTOFF else f"{seller}{purchase_day}"
            orders.append(shipped(order_id, purchase_day, handling_days))
            items.append({"order_id": order_id, "seller_id": seller})
    return order_facts(star(spark, orders, raw_order_items=items), day(CUTOFF).date())


def test_predicts_longer_delivery_for_slow_seller(two_sellers, tmp_path):
    delivery.train_delivery_time(two_sellers, str(tmp_path))
    predicted_days = dict(
        collect_sorted_rows(
            delivery.predict_delivery_time(two_sellers, str(tmp_path)),
            "order_id",
            "predicted_days",
        )
    )
    assert predicted_days == pytest.approx(
        {"quick": 3, "slow": 12, "bare": 6.2}, abs=0.3
    )


def test_predicts_high_late_risk_for_slow_seller(two_sellers, tmp_path):
    delivery.train_late_risk(two_sellers, str(tmp_path))
    risks = dict(
        collect_sorted_rows(
            delivery.predict_late_risk(two_sellers, str(tmp_path)),
            "order_id",
            "late_probability",
        )
    )
    assert risks["quick"] < 0.05 < risks["bare"] < 0.95 < risks["slow"]


def test_delivery_model_uses_all_items_without_clipping_weight_or_promised_days(
    spark, tmp_path
):
    baskets = {
        "light": ["pen", "pen"],
        "heavy": ["pen", "bed"],
        "heavier": ["pen", "safe"],
    }
    orders, items = [], []
    for weight_class, handling_days in (
        ("light", 30),
        ("heavy", 135),
        ("heavier", 400),
    ):
        for purchase_day in [*range(-500, -470), CUTOFF]:
            order_id = (
                weight_class
                if purchase_day == CUTOFF
                else f"{weight_class}{purchase_day}"
            )
            orders.append(
                shipped(order_id, purchase_day, handling_days, promised_days=137)
            )
            items += [
                {"order_id": order_id, "product_id": product_id}
                for product_id in baskets[weight_class]
            ]
    weights = {"pen": "100", "bed": "30000", "safe": "300000"}
    products = [
        {"product_id": product_id, "product_weight_g": weight_g}
        for product_id, weight_g in weights.items()
    ]
    facts = order_facts(
        star(spark, orders, raw_order_items=items, raw_products=products),
        day(CUTOFF).date(),
    )
    assert collect_sorted_rows(
        facts.filter("order_id = 'heavy'"), "promised_days", "kilograms"
    ) == [(137.0, 30.1)]
    delivery.train_delivery_time(facts, str(tmp_path))
    predicted_days = dict(
        collect_sorted_rows(
            delivery.predict_delivery_time(facts, str(tmp_path)),
            "order_id",
            "predicted_days",
        )
    )
    assert predicted_days == pytest.approx(
        {"light": 32, "heavy": 137, "heavier": 402}, rel=0.1
    )


def test_forecast_fits_weekly_seasonality_and_trend_despite_spike_and_missing_day(
    spark,
):
    def expected_orders(offset):
        return round((1_000 + 3 * offset) * (0.5 if offset % 7 in (5, 6) else 1))

    start = day(CUTOFF).date()
    orders = {
        offset: expected_orders(offset) for offset in range(-140, 28) if offset != -3
    } | {-5: 20_000}
    rows = [
        ("AA", start + timedelta(days=offset), count)
        for offset, count in orders.items()
    ]
    counts = create_df(
        spark,
        "customer_state string, day date, orders bigint",
        [*rows, ("gone", day(-2_000).date(), 1)],
    )
    result = forecast.forecast_orders(counts, start).collect()
    assert len(result) == 2 * 28
    assert all(
        row.forecast_orders == pytest.approx(row.actual_orders, rel=0.02, abs=1e-6)
        for row in result
    )


def test_forecast_has_no_lookback_limit(spark):
    start = day(CUTOFF).date()
    rows = [("AA", start - timedelta(days=age), 10) for age in range(400, 730)] + [
        ("AA", date(1970, 1, 1), 1)
    ]
    result = forecast.forecast_orders(
        create_df(spark, "customer_state string, day date, orders bigint", rows), start
    )
    assert [row.forecast_orders for row in result.collect()] == pytest.approx(
        [10] * 28, rel=0.15
    )


def test_recommender_ranks_preferred_category_above_best_seller(spark):
    history = {f"reader{n}": ["book1"] for n in range(6)} | {
        f"player{n}": ["toy1", "toy2"] for n in range(3)
    }
    history["new player"] = ["toy1", "toy1", None]
    star_schema = star(
        spark,
        [order(buyer, customer_id=buyer) for buyer in history],
        raw_customers=[
            {"customer_id": buyer, "customer_unique_id": buyer} for buyer in history
        ],
        raw_order_items=[
            {"order_id": buyer, "product_id": product_id}
            for buyer in history
            for product_id in history[buyer]
        ],
        raw_products=[
            {"product_id": product_id, "product_category_name": product_id[:-1]}
            for product_id in ("book1", "toy1", "toy2")
        ],
    )
    recommendations = (
        Recommender(star_schema, day(CUTOFF).date())
        .recommend()
        .filter("customer_unique_id = 'new player'")
    )
    assert collect_sorted_rows(recommendations, "slot", "product_id") == [
        (1, "toy2"),
        (2, "book1"),
    ]


def test_suggests_categories_for_mislabelled_and_unlabelled_products(spark):
    def make_product(product_id, label, weight_g):
        return product_id, label, str(weight_g), str(weight_g / 10), None, "0"

    weights = {"pen": 30, "bed": 900}
    products = [
        make_product(f"{label}{n}", label, weights[label] + n)
        for label in weights
        for n in range(20)
    ]
    products += [
        make_product("mislabelled", "pen", 910),
        make_product("unlabelled", None, 35),
    ]
    star_schema = star(
        spark,
        [],
        raw_products=products,
        raw_categories=[("pen", "pens"), ("bed", "beds")],
    )
    suggestions = categories.suggest_categories(star_schema.dim_product).filter(
        "NOT known_category <=> suggested_category"
    )
    assert collect_sorted_rows(suggestions) == [
        ("mislabelled", "pens", "beds"),
        ("unlabelled", None, "pens"),
    ]
