"""Test reports and audits against hand-computed results, and approximate queries against their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest

from orderlake.quality import plausibility, topics
from orderlake.reports import buyers, progress, queries, revenue
from tests.support.frames import collect_sorted_rows
from tests.support.messages import bronze, day, exports, order, star
from tests.support.snapshots import sql_rows


def make_dated_order(order_id, purchase_day, **fields):
    return order(order_id, order_purchase_timestamp=str(day(purchase_day)), **fields)


@pytest.fixture(params=["sample", "odd"])
def snapshot(request, data_dir, odd_snapshot):
    return str(data_dir / "sf0.1") if request.param == "sample" else odd_snapshot


def test_rolling_7d_revenue_uses_calendar_days(spark):
    items = [
        {"order_id": order_id, "price": price}
        for order_id, price in (("a", "1"), ("b", "10"), ("c", "100"))
    ]
    star_schema = star(
        spark,
        [
            make_dated_order("a", 0),
            make_dated_order("b", 6),
            make_dated_order("c", 7),
            make_dated_order("bare", 7),
        ],
        raw_order_items=items,
    )
    report = collect_sorted_rows(
        revenue.daily_revenue(star_schema),
        "date_id",
        "orders",
        "mean_order_value",
        "revenue_7d",
    )
    assert [row[1:] for row in report] == [
        (1, 1.0, 1.0),
        (1, 10.0, 11.0),
        (2, 100.0, 110.0),
    ]


def test_backlog_tracks_orders_from_purchase_to_delivery(spark):
    late_fields = {
        "order_estimated_delivery_date": str(day(1)),
        "order_delivered_customer_date": str(day(3)),
    }
    star_schema = star(
        spark,
        [
            make_dated_order("late", 0, **late_fields),
            make_dated_order("lost", 1, status="canceled"),
            make_dated_order("open", 4),
        ],
    )
    report = collect_sorted_rows(progress.open_order_backlog(star_schema))
    assert [row[1:] for row in report] == [
        (1, 0, 1, 0),
        (1, 1, 1, 0),
        (0, 0, 1, 1),
        (0, 1, 0, 0),
        (1, 0, 1, 0),
    ]


@pytest.mark.parametrize("stuck_from", [100, 1_000])
def test_status_history_merges_hot_key_periods_across_partitions(
    spread_spark, monkeypatch, stuck_from
):
    monkeypatch.setattr(progress, "_MESSAGES_PER_WINDOW", stuck_from)
    statuses = ["created"] + ["processing"] * 200 + [None, ""] + ["processing"]
    history = progress.status_history(
        bronze(
            spread_spark,
            [order("a", s, event_day) for event_day, s in enumerate(statuses)],
        )
    )
    assert collect_sorted_rows(
        history, "period_no", "order_status", "ended_at", "next_status", "messages"
    ) == [
        (1, "created", day(1), "processing", 1),
        (2, "processing", day(201), None, 200),
        (3, None, day(203), "processing", 2),
        (4, "processing", None, None, 1),
    ]


def test_detects_gaps_and_lateness_across_offset_buckets(spark):
    day_by_offset = {3: 5, 65_535: 9, 65_536: 7, 2**40: 8.5, 2**40 + 1: 10}
    messages = bronze(
        spark,
        [
            {**order("a", at=event_day), "offset": offset}
            for offset, event_day in day_by_offset.items()
        ],
    )
    assert collect_sorted_rows(
        topics.audit_offsets(messages), "gaps", "largest_gap"
    ) == [(2, 2**40 - 65_537)]
    lateness = collect_sorted_rows(
        topics.measure_lateness(messages).filter("late_messages > 0"),
        "message_date",
        "max_late_seconds",
    )
    assert lateness == [(day(7).date(), 2 * 86_400), (day(8).date(), 43_200)]


def test_volume_check_flags_empty_day_after_four_weeks_of_history(spark):
    orders = star(
        spark, [make_dated_order(f"o{n}", n) for n in range(30) if n != 28]
    ).orders
    verdicts = [
        verdict
        for _, verdict in collect_sorted_rows(
            plausibility.check_daily_volume(orders), "purchase_date", "verdict"
        )
    ]
    assert verdicts == ["unknown"] * 28 + ["low", "ok"]


def test_identity_groups_resolve_transitive_merges(spark):
    registered = [
        {"customer_id": f"c{n:02d}", "customer_unique_id": f"b{n}"} for n in range(40)
    ]
    merged = [
        {"customer_id": f"c{n:02d}", "customer_unique_id": f"b{n + 1}"}
        for n in range(40)
    ]
    unrelated = [
        {"customer_id": "b1"},
        {"customer_id": "solo", "customer_unique_id": "c01"},
    ]
    export = exports(
        spark, raw_customers=registered + unrelated, raw_customer_deltas=merged
    )
    groups = collect_sorted_rows(
        buyers.identity_groups(export("raw_customers"), export("raw_customer_deltas"))
    )
    assert groups == [
        ("b1", "b1", 1, 0),
        *((f"c{n:02d}", "c00", 40, 41) for n in range(40)),
        ("solo", "solo", 1, 1),
    ]


def test_tied_buyers_get_equal_rfm_scores(spark):
    last_purchase_days = [0, 0, 0, 1, 2]
    accounts = [
        {"customer_id": f"c{n}", "customer_unique_id": f"b{n}"} for n in range(5)
    ]
    orders = [
        make_dated_order(f"o{n}", purchase_day, customer_id=f"c{n}")
        for n, purchase_day in enumerate(last_purchase_days)
    ]
    scores = buyers.rfm_scores(
        star(spark, orders, raw_customers=accounts), date(2025, 2, 1)
    )
    assert collect_sorted_rows(
        scores, "recency_score", "frequency_score", "spend_score"
    ) == [(s, 1, 1) for s in (1, 1, 1, 4, 5)]


def test_approx_distinct_buyers_error_is_within_five_percent(spark, snapshot):
    estimated = {
        tuple(row[:3]): row[3:]
        for row in queries.approx_distinct_buyers(spark, snapshot).collect()
    }
    exact = {row[:3]: row[3:] for row in sql_rows("exact_distinct_buyers", snapshot)}
    assert estimated.keys() == exact.keys()
    for group, (orders, distinct_buyers) in exact.items():
        assert estimated[group] == (
            orders,
            pytest.approx(distinct_buyers, rel=0.05, abs=2),
        )


def test_approx_quantiles_rank_error_is_within_half_a_percent(spark, snapshot):
    amounts = defaultdict(list)
    for fact in sql_rows("gold_fact_orders", snapshot):
        if fact.order_purchase_timestamp and fact.total_amount is not None:
            for month in (None, fact.order_purchase_timestamp.date().replace(day=1)):
                amounts[month].append(fact.total_amount)
    estimates = queries.approx_order_value_quantiles(spark, snapshot).collect()
    assert len(estimates) == 5 * len(amounts)
    for month, percentile, count, estimate in estimates:
        values = sorted(amounts[month])
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.005 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
