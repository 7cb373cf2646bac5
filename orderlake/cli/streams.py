"""Commands that run streaming jobs to maintain live tables from topics."""

from argparse import Namespace
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from orderlake.cli import options
from orderlake.cli.choices import STREAMS
from orderlake.plans.gold import dim_product
from orderlake.sources.scratch import materialize
from orderlake.streaming.items import CategoryRevenueStream
from orderlake.streaming.pairs import OrderItemPairs


def stream(spark: SparkSession, args: Namespace) -> None:
    """Stream a single topic into a live table."""
    job = STREAMS[args.stream](options.topic(spark, args, args.topic), args.output)
    job.start(args.every).awaitTermination()


def stream_pairs(spark: SparkSession, args: Namespace) -> None:
    """Match new orders to their line items with a time-bounded stream-stream join."""
    order_topic = options.topic(spark, args, args.topic)
    item_topic = options.topic(spark, args, args.item_topic)
    OrderItemPairs(order_topic, item_topic, args.output).start(
        args.every
    ).awaitTermination()


def stream_revenue(spark: SparkSession, args: Namespace) -> None:
    """Maintain a live table of revenue by day and category."""
    exports = options.exports(spark, args)
    export_names = ("raw_products", "raw_categories")

    @lru_cache(maxsize=1)
    def materialize_products(versions: tuple) -> DataFrame:
        return materialize(dim_product(*map(exports.read, export_names)))

    def get_current_products() -> DataFrame:
        return materialize_products(tuple(map(exports.version, export_names)))

    job = CategoryRevenueStream(
        options.topic(spark, args, args.item_topic), args.output, get_current_products
    )
    job.start(args.every).awaitTermination()


COMMANDS = {
    stream: ("stream", "--topic", "--output", *options.STREAMING),
    stream_pairs: ("--topic", "--item-topic", "--output", *options.STREAMING),
    stream_revenue: ("--item-topic", *options.CSV, "--output", *options.STREAMING),
}
