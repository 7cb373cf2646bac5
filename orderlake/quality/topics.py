"""Kafka topic audits for offset gaps, lateness, duplicates and schema drift. All take bronze rows as input."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    grouping,
    isnotnull,
    isnull,
    lit,
    max_by,
    sha2,
    shiftright,
    unhex,
    when,
    zeroifnull,
)

from orderlake.functions.logic import any_of
from orderlake.functions.payloads import payload_field_names
from orderlake.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    date_of,
    month_of,
    seconds_between,
)
from orderlake.operators.joins import lookup
from orderlake.operators.running import (
    WindowFunction,
    max_before,
    with_window_functions,
)
from orderlake.plans.silver import get_valid_order_messages
from orderlake.schemas import ORDER_COLUMNS, PRODUCER_FIELDS
from orderlake.sources.scratch import materialize

_OFFSET_BLOCK_BITS = 16


def audit_offsets(bronze: DataFrame) -> DataFrame:
    """Report message counts, offset gaps, and null key and value counts per Kafka partition."""
    null_flags = isnull("order_id").alias("null_key"), isnull("raw_payload").alias(
        "null_value"
    )
    messages = _with_offset_blocks(
        bronze.select("partition", "offset", *null_flags), previous=max_before("offset")
    )
    gap_size = zeroifnull(col("offset") - col("previous") - 1)
    return messages.groupBy("partition").agg(
        count("*").alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        count_if(gap_size > 0).alias("gaps"),
        F.sum(gap_size).alias("missing_offsets"),
        F.max(gap_size).alias("largest_gap"),
        count_if("null_key").alias("null_keys"),
        count_if("null_value").alias("null_values"),
    )


def measure_lateness(bronze: DataFrame) -> DataFrame:
    """Report late message counts and maximum lateness per message date.

    A message is late if it arrived after one with a newer timestamp in the same Kafka partition.
    """
    timestamps = bronze.select("partition", "offset", "kafka_timestamp")
    lateness_seconds = greatest(
        seconds_between("kafka_timestamp", "newest_before"), lit(0)
    )
    return (
        _with_offset_blocks(timestamps, newest_before=max_before("kafka_timestamp"))
        .groupBy(date_of("kafka_timestamp").alias("message_date"))
        .agg(
            count("*").alias("messages"),
            count_if(lateness_seconds > 0).alias("late_messages"),
            count_if(lateness_seconds > SECONDS_PER_HOUR).alias("late_over_hour"),
            count_if(lateness_seconds > SECONDS_PER_DAY).alias("late_over_day"),
            floor(F.max(lateness_seconds)).cast("bigint").alias("max_late_seconds"),
        )
    )


def audit_duplicates(bronze: DataFrame) -> DataFrame:
    """Return orders with duplicate payloads, multiple customer IDs or Kafka partitions, or a tie for latest status.

    Grouping sets pair the order ID with each dimension in a single pass, which spreads a hot order key across
    tasks. Payloads are compared by SHA-256 digest to keep them out of the shuffle.
    """
    dimensions = ("payload", "customer_id", "partition", "order_status")
    dimension_name = coalesce(*(when(grouping(name) == 0, name) for name in dimensions))
    value_counts = (
        get_valid_order_messages(bronze)
        .withColumn("payload", unhex(sha2("raw_payload", 256)))
        .groupingSets(
            [("order_id", name) for name in dimensions], "order_id", *dimensions
        )
        .agg(
            dimension_name.alias("facet"),
            count("*").alias("messages"),
            F.max("kafka_timestamp").alias("last_sent"),
        )
    )
    is_dimension = {name: col("facet") == name for name in dimensions}
    # Count statuses by their last message timestamp; more than one at the latest timestamp is a tie.
    status_last_sent = when(is_dimension["order_status"], col("last_sent")).alias(
        "last_sent"
    )
    counts_by_last_sent = value_counts.groupBy("order_id", status_last_sent).agg(
        F.sum(when(is_dimension["payload"], col("messages"))).alias("messages"),
        *(count_if(is_dimension[name]).alias(name) for name in dimensions),
    )
    orders = counts_by_last_sent.groupBy("order_id").agg(
        F.sum("messages").alias("messages"),
        (F.sum("messages") - F.sum("payload")).alias("resends"),
        F.sum("customer_id").alias("customer_ids"),
        F.sum("partition").alias("partitions"),
        max_by("order_status", "last_sent").alias("newest_statuses"),
    )
    has_conflict = any_of(
        col(name) > 1 for name in ("customer_ids", "partitions", "newest_statuses")
    )
    return orders.filter((col("resends") > 0) | has_conflict)


def measure_schema_drift(
    bronze: DataFrame,
    expected_fields: Collection[str] = (*ORDER_COLUMNS, *PRODUCER_FIELDS),
) -> DataFrame:
    """Report the monthly count and share of parseable messages that contain each top-level payload field."""
    # Append a null sentinel per message so that the same pass also computes the monthly message totals.
    field_names = explode(
        concat(payload_field_names(col("raw_payload")), array(lit(None)))
    )
    fields = bronze.select(
        month_of("kafka_timestamp").alias("month"), field_names.alias("field_name")
    )
    counts = materialize(
        fields.groupBy("month", "field_name").agg(count("*").alias("messages"))
    )
    totals = counts.filter(isnull("field_name")).select(
        "month", col("messages").alias("total")
    )
    return lookup(counts.filter(isnotnull("field_name")), totals, "month").select(
        *counts.columns,
        (col("messages") / col("total")).alias("share"),
        col("field_name").isin(*expected_fields).alias("expected"),
    )


def _with_offset_blocks(
    messages: DataFrame, **window_functions: WindowFunction
) -> DataFrame:
    """Apply window functions per Kafka partition in offset order, sliced by offset block.

    Offsets are unique within a partition, so each slice has a bounded size.
    """
    return with_window_functions(
        messages,
        ["partition"],
        ["offset"],
        shiftright("offset", _OFFSET_BLOCK_BITS),
        **window_functions,
    )
