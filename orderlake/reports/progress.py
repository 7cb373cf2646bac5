"""Order status reports: open orders, funnel, daily backlog and status history."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    year,
)

from orderlake.functions.times import date_of, month_of
from orderlake.operators.calendar import build_date_spine
from orderlake.operators.frames import explode_rows
from orderlake.operators.joins import lookup
from orderlake.operators.running import (
    with_range_slices,
    next_row,
    previous_row,
    sum_before,
    sum_of_others,
    with_window_functions,
)
from orderlake.plans.gold import StarSchema
from orderlake.plans.silver import get_valid_order_messages
from orderlake.plans.silver_store import read_silver
from orderlake.schemas import (
    CLOSED_STATUSES,
    UNFULFILLED_STATUSES,
    OPEN_STATUSES,
    RECENCY_COLUMNS,
)
from orderlake.sources.scratch import materialize

_MESSAGES_PER_WINDOW = 5_000


def open_orders(spark: SparkSession, silver_path: str, report_date: date) -> DataFrame:
    """Return open orders with their age and an overdue flag, reading only the open-status partitions."""
    return read_silver(spark, silver_path, OPEN_STATUSES).select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        datediff(lit(report_date), date_of("order_purchase_timestamp")).alias(
            "age_days"
        ),
        (date_of("order_estimated_delivery_date") < lit(report_date)).alias("overdue"),
    )


def order_funnel(star: StarSchema) -> DataFrame:
    """Count orders reaching each stage by purchase month. A later stage implies earlier ones, even if unrecorded."""
    is_delivered = isnotnull("order_delivered_customer_date")
    is_shipped = is_delivered | isnotnull("order_delivered_carrier_date")
    is_approved = is_shipped | isnotnull("order_approved_at")
    return star.orders.groupBy(month_of("order_purchase_timestamp").alias("month")).agg(
        count("*").alias("placed"),
        count_if(is_approved).alias("approved"),
        count_if(is_shipped).alias("shipped"),
        count_if(is_delivered).alias("delivered"),
        count_if(col("order_status").isin(*UNFULFILLED_STATUSES)).alias("lost"),
        (count_if(is_delivered) / count("*")).alias("delivered_share"),
    )


def open_order_backlog(star: StarSchema) -> DataFrame:
    """Return daily counts of opened and closed orders, with end-of-day open and overdue totals.

    Covers every day from the first purchase to the last. To avoid exploding orders into one row per day, each order
    emits at most four dated events, and the backlog is their running sum.
    """
    open_date = date_of("order_purchase_timestamp")
    closed_status_timestamp = when(
        col("order_status").isin(*CLOSED_STATUSES), col("kafka_timestamp")
    )
    raw_close_date = date_of(
        coalesce("order_delivered_customer_date", closed_status_timestamp)
    )
    close_date = _clamp_to_earliest(raw_close_date, open_date)
    overdue_date = _clamp_to_earliest(
        date_add(date_of("order_estimated_delivery_date"), 1), open_date
    )
    becomes_overdue = close_date.isNull() | (overdue_date < close_date)
    event_dates = {
        "opened": open_date,
        "closed": close_date,
        "fell_due": when(becomes_overdue, overdue_date),
        "closed_overdue": when(becomes_overdue, close_date),
    }
    events = star.orders.filter(open_date.isNotNull()).select(
        explode_rows(
            *(
                {"event": lit(event), "report_date": day}
                for event, day in event_dates.items()
            )
        )
    )
    event_counts = materialize(
        events.groupBy("report_date").agg(
            *(count_if(col("event") == e).alias(e) for e in event_dates)
        )
    )
    daily_counts = (
        build_date_spine(event_counts.filter(col("opened") > 0), "report_date")
        .join(event_counts, "report_date", "left")
        .fillna(0)
    )

    open_delta = col("opened") - col("closed")
    overdue_delta = col("fell_due") - col("closed_overdue")
    running_totals = with_window_functions(
        daily_counts,
        [],
        ["report_date"],
        year("report_date"),
        open=sum_before(open_delta),
        overdue=sum_before(overdue_delta),
    )
    return running_totals.select(
        "report_date",
        "opened",
        "closed",
        (col("open") + open_delta).alias("open_orders"),
        (col("overdue") + overdue_delta).alias("overdue_orders"),
    )


def status_history(bronze: DataFrame) -> DataFrame:
    """Return each order's status periods, one row per run of consecutive messages with the same status.

    Most orders have few messages and need only a plain window. A stuck order can account for a large share of all
    messages and change status on each one, so these skewed orders are split into range slices instead.
    """
    messages = materialize(
        get_valid_order_messages(bronze).select(
            "order_id", "order_status", *RECENCY_COLUMNS
        )
    )
    skewed_order_ids = materialize(
        messages.groupBy("order_id")
        .count()
        .filter(col("count") > _MESSAGES_PER_WINDOW)[["order_id"]]
    )
    non_skewed_periods = _status_periods_single_window(
        lookup(messages, skewed_order_ids, "order_id", "left_anti")
    )
    if skewed_order_ids.isEmpty():
        return non_skewed_periods
    return non_skewed_periods.union(
        _status_periods_sliced(
            lookup(messages, skewed_order_ids, "order_id", "left_semi")
        )
    )


def _status_periods_single_window(messages: DataFrame) -> DataFrame:
    order_window = Window.partitionBy("order_id").orderBy(*RECENCY_COLUMNS)
    unbounded_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    indexed_messages = messages.withColumns(
        {
            "previous": lag(struct("order_status")).over(order_window),
            "position": row_number().over(order_window) - 1,
            "last_position": count("*").over(unbounded_window) - 1,
        }
    )
    period_columns = {
        "earlier_periods": row_number().over(order_window) - 1,
        "next": lead(struct("kafka_timestamp", "order_status", "position")).over(
            order_window
        ),
    }
    return _format_periods(
        indexed_messages.filter(_is_period_start()).withColumns(period_columns)
    )


def _status_periods_sliced(messages: DataFrame) -> DataFrame:
    partition_keys = ["order_id"]
    indexed_messages = with_window_functions(
        with_range_slices(messages, partition_keys, RECENCY_COLUMNS),
        partition_keys,
        RECENCY_COLUMNS,
        previous=previous_row("order_status"),
        position=sum_before(lit(1)),
        last_position=sum_of_others(lit(1)),
    )
    periods = with_window_functions(
        materialize(indexed_messages.filter(_is_period_start()).drop("previous")),
        partition_keys,
        RECENCY_COLUMNS,
        earlier_periods=sum_before(lit(1)),
        next=next_row("kafka_timestamp", "order_status", "position"),
    )
    return _format_periods(periods)


def _is_period_start() -> Column:
    return isnull("previous") | ~col("previous.order_status").eqNullSafe(
        col("order_status")
    )


def _format_periods(periods: DataFrame) -> DataFrame:
    return periods.select(
        "order_id",
        (col("earlier_periods") + 1).cast("int").alias("period_no"),
        "order_status",
        col("kafka_timestamp").alias("started_at"),
        col("next.kafka_timestamp").alias("ended_at"),
        col("next.order_status").alias("next_status"),
        (coalesce("next.position", col("last_position") + 1) - col("position")).alias(
            "messages"
        ),
    )


def _clamp_to_earliest(day: Column, earliest: Column) -> Column:
    """Clamp ``day`` to a lower bound of ``earliest``. Unlike ``greatest``, return null when ``day`` is null."""
    return when(day < earliest, earliest).otherwise(day)
