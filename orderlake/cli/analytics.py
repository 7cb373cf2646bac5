"""Commands that write report, audit and query results to a new Parquet directory, and that train and apply models."""

from argparse import Namespace

from pyspark.sql import SparkSession

from orderlake.catalog import QUERIES
from orderlake.cli.choices import AUDITS, REPORTS
from orderlake.lake import Lake
from orderlake.models import anomalies, delivery, segments
from orderlake.models.delivery_features import order_facts
from orderlake.reports.buyers import buyer_activity


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on a lake and write the result."""
    REPORTS[args.report](Lake(spark, args.lake), args.date).write.parquet(args.output)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Audit a lake's messages, exports or gold tables and write the findings."""
    AUDITS[args.audit](Lake(spark, args.lake)).write.parquet(args.output)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a snapshot and write the result."""
    QUERIES[args.query](spark, args.snapshot).write.parquet(args.output)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on a lake and save it to a new directory."""
    star = Lake(spark, args.lake).star()
    match args.kind:
        case "delivery-time":
            delivery.train_delivery_time(order_facts(star, args.date), args.model)
        case "late-risk":
            delivery.train_late_risk(order_facts(star, args.date), args.model)
        case "segments":
            segments.train_segments(buyer_activity(star, args.date), args.model)
        case "anomalies":
            anomalies.fit_histograms(anomalies.order_signals(star)).write.parquet(
                args.model
            )


def score(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved model to a lake. The delivery models score orders purchased on or after the given date."""
    star = Lake(spark, args.lake).star()
    match args.kind:
        case "delivery-time":
            scores = delivery.predict_delivery_time(
                order_facts(star, args.date), args.model
            )
        case "late-risk":
            scores = delivery.predict_late_risk(
                order_facts(star, args.date), args.model
            )
        case "segments":
            scores = segments.assign_segments(
                buyer_activity(star, args.date), segments.load_segments(args.model)
            )
        case "anomalies":
            scores = anomalies.score_orders(
                anomalies.order_signals(star), spark.read.parquet(args.model)
            )
    scores.write.parquet(args.output)


COMMANDS = {
    report: ("report", "--lake", "--date", "--output"),
    audit: ("audit", "--lake", "--output"),
    query: ("query", "--snapshot", "--output"),
    train: ("kind", "--lake", "--date", "--model"),
    score: ("kind", "--lake", "--date", "--model", "--output"),
}
