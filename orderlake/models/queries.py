"""Queries that train a model on a snapshot, log any evaluation against its baseline, and return its predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderlake.lake import Lake
from orderlake.models import anomalies, categories, delivery, forecast, segments
from orderlake.models.delivery_features import order_facts
from orderlake.models.recommendations import Recommender
from orderlake.plans.gold import dim_product
from orderlake.reports.buyers import buyer_activity
from orderlake.snapshot import REPORT_DATE, Snapshot
from orderlake.sources.scratch import materialize, scratch_path

# Default train/test split dates: models train on data before these dates and are evaluated on the rest.
TRAINING_END = date(2025, 6, 1)
FORECAST_START = date(2025, 9, 1)


def delivery_time_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_END
) -> DataFrame:
    """Return predicted and actual delivery days for orders purchased on or after the cut-off."""
    facts = order_facts(Snapshot(spark, data_dir).star(), cutoff)
    path = scratch_path(spark, "model")
    delivery.train_delivery_time(facts, path)
    predictions = materialize(delivery.predict_delivery_time(facts, path))
    delivery.evaluate_delivery_time(facts, predictions).report()
    return predictions


def late_delivery_risk(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_END
) -> DataFrame:
    """Return the late-delivery probability and actual outcome for orders purchased on or after the cut-off."""
    facts = order_facts(Snapshot(spark, data_dir).star(), cutoff)
    path = scratch_path(spark, "model")
    delivery.train_late_risk(facts, path)
    predictions = materialize(delivery.predict_late_risk(facts, path))
    delivery.evaluate_late_risk(predictions).report()
    return predictions


def buyer_segments(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each buyer's recency, order count and spend, with the buyer assigned to one of five segments."""
    buyers = buyer_activity(Snapshot(spark, data_dir).star(), report_date)
    if buyers.isEmpty():
        return buyers.withColumn("segment", lit(0))
    return segments.assign_segments(
        buyers, segments.train_segments(buyers, scratch_path(spark, "model"))
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_END
) -> DataFrame:
    """Write and return a table of ten new product recommendations per buyer with a purchase before the cut-off."""
    recommender = Recommender(
        Snapshot(spark, data_dir).star("customer_id", "order_purchase_timestamp"),
        cutoff,
    )
    table = Lake.scratch(spark).table("recommendations")
    table.overwrite(recommender.recommend())
    recommender.measure(table.read()).report()
    return table.read()


def daily_order_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return four weeks of forecast and actual daily orders for each customer state."""
    counts = forecast.daily_orders(
        Snapshot(spark, data_dir).star("customer_id", "order_purchase_timestamp")
    )
    result = materialize(forecast.forecast_orders(counts, start))
    forecast.evaluate_forecast(counts, result, start).report()
    return result


def product_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's known category, if any, and the category predicted from its weight and dimensions."""
    snapshot = Snapshot(spark, data_dir)
    products = dim_product(
        snapshot.export("raw_products"), snapshot.export("raw_categories")
    )
    suggestions = materialize(categories.suggest_categories(products))
    categories.evaluate_suggestions(suggestions).report()
    return suggestions


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's anomaly score from its amounts, basket and timing, with the top contributing signal."""
    signals = anomalies.order_signals(Snapshot(spark, data_dir).star())
    model = Lake.scratch(spark).table("histograms")
    model.overwrite(anomalies.fit_histograms(signals))
    return anomalies.score_orders(signals, model.read())
