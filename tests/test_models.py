"""Test that each model beats its baseline on held-out data, handles edge cases, and avoids data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, desc, lit, when

from orderlake.functions.times import timestamp_ntz_literal
from orderlake.models import (
    anomalies,
    categories,
    delivery,
    forecast,
    queries,
    segments,
)
from orderlake.models.delivery_features import order_facts
from orderlake.models.recommendations import Recommender
from orderlake.plans.gold import StarSchema
from orderlake.snapshot import Snapshot
from tests.support.frames import assert_same_rows, create_df, collect_sorted_rows
from tests.support.messages import order, star
from tests.support.snapshots import sql_rows

CUTOFF = datetime(2025, 6, 1)
BUYER_SCHEMA = (
    "customer_unique_id string, recency_days int, orders bigint, spend double"
)


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.1")


def get_order_ids_since_cutoff(snapshot):
    orders = sql_rows("silver_orders", snapshot)
    return sorted(
        o.order_id
        for o in orders
        if o.order_purchase_timestamp and o.order_purchase_timestamp >= CUTOFF
    )


def split_purchases_at_cutoff(snapshot):
    """Return each buyer's purchased products, split into history (before the cutoff) and holdout (on or after)."""
    buyer_by_customer = {
        c.customer_id: c.customer_unique_id
        for c in sql_rows("gold_dim_customer", snapshot)
    }
    orders = {o.order_id: o for o in sql_rows("silver_orders", snapshot)}
    history = defaultdict(set)
    holdout = defaultdict(set)
    for item in sql_rows("gold_fact_order_items", snapshot):
        order_row = orders.get(item.order_id)
        if (
            item.product_id
            and order_row
            and order_row.order_purchase_timestamp
            and buyer_by_customer.get(order_row.customer_id)
        ):
            period = history if order_row.order_purchase_timestamp < CUTOFF else holdout
            period[buyer_by_customer[order_row.customer_id]].add(item.product_id)
    return history, holdout


def group_recommendations_by_buyer(recommendations):
    products_by_buyer = defaultdict(list)
    for buyer, slot, product in collect_sorted_rows(recommendations):
        products_by_buyer[buyer].append(product)
        assert slot == len(products_by_buyer[buyer])
    return products_by_buyer


def test_delivery_time_model_beats_median_baseline(spark, sample):
    train_days = [
        (o.order_delivered_customer_date - o.order_purchase_timestamp)
        / timedelta(days=1)
        for o in sql_rows("silver_orders", sample)
        if o.order_purchase_timestamp and o.order_delivered_customer_date
        if o.order_purchase_timestamp <= o.order_delivered_customer_date < CUTOFF
    ]
    scored = queries.delivery_time_model(spark, sample).toPandas()
    assert sorted(scored.order_id) == get_order_ids_since_cutoff(sample)
    model_mae, baseline_mae = (
        (scored.actual_days - pred).abs().mean()
        for pred in (scored.predicted_days, np.median(train_days))
    )
    assert model_mae < 0.6 * baseline_mae


def test_late_risk_ranks_late_orders_above_on_time_orders(spark, sample):
    scored = queries.late_delivery_risk(spark, sample)
    late, on_time = (
        np.array(collect_sorted_rows(scored.where(c), "late_probability"))
        for c in ("was_late", "NOT was_late")
    )
    auc = np.mean(late > on_time.T) + np.mean(late == on_time.T) / 2
    assert auc > 0.75
    assert delivery.evaluate_late_risk(scored).model == pytest.approx(auc)


@pytest.mark.parametrize(
    "query, most",
    [(queries.delivery_time_model, 36_500), (queries.late_delivery_risk, 1)],
)
def test_predictions_are_in_range_for_edge_case_orders(
    spark, odd_snapshot, query, most
):
    scored = collect_sorted_rows(query(spark, odd_snapshot))
    assert [row[0] for row in scored] == get_order_ids_since_cutoff(odd_snapshot)
    assert all(0 <= prediction <= most for _, _, prediction in scored)


def test_delivery_features_do_not_leak_post_cutoff_data(spark, data_dir):
    full_star = Snapshot(spark, str(data_dir / "sf0.01")).star()
    event_cols = (
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    )
    is_pre_cutoff = coalesce(
        col("order_purchase_timestamp") < timestamp_ntz_literal(CUTOFF), lit(True)
    )
    masked_cols = {
        c: when(is_pre_cutoff & (col(c) < timestamp_ntz_literal(CUTOFF)), col(c))
        for c in event_cols
    }
    masked_star = StarSchema(
        full_star.orders.withColumns({**masked_cols, "order_status": lit("created")}),
        full_star.export,
    )
    features = [
        order_facts(star_schema, CUTOFF.date())
        .drop("actual_days", "was_late")
        .collect()
        for star_schema in (full_star, masked_star)
    ]
    assert Counter(features[0]) == Counter(features[1])


def test_five_segments_explain_most_buyer_variance(spark, sample):
    result = queries.buyer_segments(spark, sample)
    assert_same_rows(
        result.drop("segment").collect(),
        [row[:4] for row in sql_rows("buyer_value_scores", sample)],
    )
    buyers = result.toPandas()
    features = np.column_stack(
        [
            buyers.recency_days,
            np.log(buyers.orders),
            np.log1p(buyers.spend.clip(lower=0)),
        ]
    )
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = [scaled[buyers.segment == segment] for segment in range(5)]
    assert all(map(len, clusters)) and sum(map(len, clusters)) == len(buyers)
    assert (
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
        <= 0.40 * (scaled**2).sum()
    )


def test_saved_model_assigns_new_buyers_to_nearest_segment(spark, tmp_path):
    train_rows = [(f"b{n}", 100 * (n % 3), 1, -5.0) for n in range(9)]
    segments.train_segments(
        create_df(spark, BUYER_SCHEMA, train_rows), str(tmp_path / "model")
    )
    model = segments.load_segments(str(tmp_path / "model"))
    assignments = segments.assign_segments(
        create_df(spark, BUYER_SCHEMA, [*train_rows, ("new", 190, 1, 0.0)]), model
    )
    segment_by_buyer = dict(
        collect_sorted_rows(assignments, "customer_unique_id", "segment")
    )
    assert len(set(segment_by_buyer.values())) == 3
    assert segment_by_buyer["new"] == segment_by_buyer["b2"] == segment_by_buyer["b5"]


@pytest.mark.parametrize("spends", [[1.0], [1.0, math.inf]])
def test_segmentation_handles_single_buyer_and_infinite_spend(spark, tmp_path, spends):
    buyers = create_df(
        spark, BUYER_SCHEMA, [(str(spend), 1, 1, spend) for spend in spends]
    )
    assignments = segments.assign_segments(
        buyers, segments.train_segments(buyers, str(tmp_path / "model"))
    )
    assert collect_sorted_rows(assignments, "segment") == [
        (segment,) for segment in range(len(spends))
    ]


def test_recommendations_beat_popularity_baseline(spark, sample):
    history, holdout = split_purchases_at_cutoff(sample)
    popularity = Counter(
        product for purchased in history.values() for product in purchased
    )
    ranking = sorted(popularity, key=lambda product: (-popularity[product], product))
    baseline = {
        b: [p for p in ranking[: len(purchased) + 10] if p not in purchased][:10]
        for b, purchased in history.items()
    }

    recommender = Recommender(Snapshot(spark, sample).star(), CUTOFF.date())
    recommendations = recommender.recommend()
    hits = [
        sum(bool(holdout[b] & set(recs[b])) for b in history)
        for recs in (group_recommendations_by_buyer(recommendations), baseline)
    ]
    assert hits[0] > 1.5 * hits[1]
    metric = recommender.measure(recommendations)
    assert [metric.model, metric.baseline] == hits


def test_recommends_up_to_ten_unpurchased_products_for_edge_case_buyers(
    spark, odd_snapshot
):
    history, _ = split_purchases_at_cutoff(odd_snapshot)
    sold = set().union(*history.values())
    recommendations = group_recommendations_by_buyer(
        queries.product_recommendations(spark, odd_snapshot)
    )
    assert history and recommendations.keys() <= history.keys()
    for buyer, purchased in history.items():
        assert set(recommendations[buyer]) <= sold - purchased
        assert (
            len(set(recommendations[buyer]))
            == len(recommendations[buyer])
            == min(10, len(sold - purchased))
        )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, sample):
    start = queries.FORECAST_START
    counts = forecast.daily_orders(Snapshot(spark, sample).star())
    actuals = Counter({(state, day): orders for state, day, orders in counts.collect()})
    result = forecast.forecast_orders(counts, start)
    model_sse = baseline_sse = 0
    for state, day, actual, predicted in result.collect():
        assert actual == actuals[state, day]
        model_sse += (predicted - actual) ** 2
        baseline_sse += (
            actuals[state, start + timedelta(days=(day - start).days % 7 - 7)] - actual
        ) ** 2
    assert model_sse < 0.9 * baseline_sse
    metric = forecast.evaluate_forecast(counts, result, start)
    assert (metric.model, metric.baseline) == pytest.approx((model_sse, baseline_sse))
    history_only_result = forecast.forecast_orders(
        counts.where(col("day") < lit(start)), start
    )
    assert_same_rows(
        history_only_result.drop("actual_orders").collect(),
        result.drop("actual_orders").collect(),
    )


def test_forecast_returns_four_weeks_of_finite_values_for_edge_case_states(
    spark, odd_snapshot
):
    rows = queries.daily_order_forecast(spark, odd_snapshot).collect()
    assert set(Counter(row.customer_state for row in rows).values()) == {28}
    assert all(0 <= row.forecast_orders < math.inf for row in rows)


def test_category_model_beats_majority_class_baseline(spark, sample):
    suggestions = queries.product_category_fill(spark, sample)
    labelled = suggestions.toPandas().dropna(subset="known_category")
    accuracy = (labelled.known_category == labelled.suggested_category).mean()
    baseline_accuracy = labelled.known_category.value_counts(normalize=True).max()
    assert accuracy > baseline_accuracy + 0.5
    metric = categories.evaluate_suggestions(suggestions)
    assert (metric.model, metric.baseline) == pytest.approx(
        (accuracy, baseline_accuracy)
    )


def test_suggests_known_category_for_edge_case_products(spark, odd_snapshot):
    rows = queries.product_category_fill(spark, odd_snapshot).collect()
    assert len(rows) == len(sql_rows("gold_dim_product", odd_snapshot))
    assert {row.suggested_category for row in rows} <= {
        row.known_category for row in rows
    } - {None}


@pytest.mark.parametrize("folds", [1, 10])
@pytest.mark.parametrize(
    "labels, suggested", [(["a", None], [None, "a"]), (["a", "b"], ["b", "a"])]
)
def test_category_suggestion_does_not_leak_own_label(spark, folds, labels, suggested):
    products = [
        (f"p{n}", label, str(10**n), None, "0", "1") for n, label in enumerate(labels)
    ]
    star_schema = star(
        spark, [], raw_products=products, raw_categories=[("a", "a"), ("b", "b")]
    )
    assert [
        row[2]
        for row in collect_sorted_rows(
            categories.suggest_categories(star_schema.dim_product, folds)
        )
    ] == suggested


def test_injected_outliers_get_highest_anomaly_scores(spark):
    rng = random.Random(2)
    default_fields = {"order_approved_at": "2025-01-01 09:00:00"}
    orders = [
        order(order_id, customer_id=order_id, **default_fields)
        for order_id in [*map(str, range(300)), "dear", "bulk"]
    ]
    orders.append(order("backwards", order_approved_at="2024-11-01"))
    prices = [(str(n), rng.uniform(38, 42)) for n in range(300)] + [
        ("dear", 4_000),
        ("backwards", 40),
    ]
    items = [
        (order_id, "1", "p1", "s1", f"{price:.2f}", "5")
        for order_id, price in prices + [("bulk", 40)] * 60
    ]
    signals = anomalies.order_signals(star(spark, orders, raw_order_items=items))
    scored = anomalies.score_orders(signals, anomalies.fit_histograms(signals)).orderBy(
        desc("anomaly_score")
    )
    main_signals = {row.order_id: row.main_signal for row in scored.take(3)}
    assert (
        main_signals.keys() == {"dear", "bulk", "backwards"}
        and main_signals["backwards"] == "days_to_approval"
    )


def test_anomaly_scores_are_finite_for_edge_case_orders(spark, odd_snapshot):
    scores = dict(
        collect_sorted_rows(
            queries.order_anomaly_scores(spark, odd_snapshot),
            "order_id",
            "anomaly_score",
        )
    )
    assert list(scores) == sorted(
        row[0] for row in sql_rows("silver_orders", odd_snapshot)
    )
    assert all(0 <= score < math.inf for score in scores.values())
