"""Reconciliation of the topics against the exports.

The sources are unioned and aggregated instead of joined, so a heavily duplicated key is reduced map-side before the
shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnotnull, lit, when

from orderlake.functions.logic import first_matching_label
from orderlake.functions.money import money_sum_or_zero
from orderlake.plans.silver import cast_order_timestamps
from orderlake.schemas import ORDER_COLUMNS

AMOUNT_TOLERANCE = 0.005


def reconcile_orders(silver_orders: DataFrame, exported_orders: DataFrame) -> DataFrame:
    """Return orders that exist in only one source, or whose silver row matches no exported row."""
    in_export = col("export_rows") > 0
    in_stream = col("streamed")
    combined = _union_sources(
        cast_order_timestamps(exported_orders), silver_orders, ORDER_COLUMNS
    )
    order_versions = combined.groupBy(*ORDER_COLUMNS).agg(
        count_if("in_export").alias("export_rows"),
        bool_or(~col("in_export")).alias("streamed"),
    )
    orders = order_versions.groupBy("order_id").agg(
        bool_or(in_export & in_stream).alias("agrees"),
        bool_or(in_stream).alias("streamed"),
        F.sum("export_rows").alias("export_rows"),
        F.max(when(in_stream, col("order_status"))).alias("stream_status"),
    )
    verdict = first_matching_label(
        {"export_only": ~in_stream, "stream_only": ~in_export}, otherwise="differs"
    )
    return orders.filter("NOT agrees").select(
        "order_id", verdict.alias("verdict"), "export_rows", "stream_status"
    )


def reconcile_lines(
    topic_lines: DataFrame, export_lines: DataFrame, tolerance: float = AMOUNT_TOLERANCE
) -> DataFrame:
    """Return orders whose line counts differ between sources, or whose price totals differ by more than ``tolerance``."""
    in_export = col("in_export")
    price = col("price")
    lines = _union_sources(export_lines, topic_lines, ("order_id", "price"))
    orders = lines.groupBy("order_id").agg(
        count_if(in_export).alias("export_lines"),
        count_if(~in_export).alias("topic_lines"),
        money_sum_or_zero(when(in_export, price)).alias("export_amount"),
        money_sum_or_zero(when(~in_export, price)).alias("topic_amount"),
    )
    verdict = first_matching_label(
        {
            "export_only": col("topic_lines") == 0,
            "topic_only": col("export_lines") == 0,
            "line_count": col("export_lines") != col("topic_lines"),
            "amount": F.abs(col("export_amount") - col("topic_amount")) > tolerance,
        }
    )
    return orders.select(
        "order_id", verdict.alias("verdict"), *orders.columns[1:]
    ).filter(isnotnull("verdict"))


def _union_sources(
    export_df: DataFrame, topic_df: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    combined = export_df.select(*columns, lit(True).alias("in_export")).union(
        topic_df.select(*columns, lit(False))
    )
    return combined.filter(isnotnull("order_id"))
