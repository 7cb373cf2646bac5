"""Schemas for the source data and lake layers, plus order status and column name constants."""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Valid order statuses, in lifecycle order.
OPEN_STATUSES = ("created", "approved", "processing", "invoiced", "shipped")
UNFULFILLED_STATUSES = ("canceled", "unavailable")
CLOSED_STATUSES = ("delivered", *UNFULFILLED_STATUSES)
ORDER_STATUSES = (*OPEN_STATUSES, *CLOSED_STATUSES)

ORDER_TOPIC = "shop.orders"
ITEM_TOPIC = "shop.order_items"
REPLAY_SOURCE = "shop_replay"

# Column names of the exports, which are also the field names of the payloads.
ORDER_STRING_COLUMNS = ("order_id", "customer_id", "order_status")
ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
ORDER_COLUMNS = (*ORDER_STRING_COLUMNS, *ORDER_TIMESTAMP_COLUMNS)
ITEM_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
)
CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
)
SELLER_COLUMNS = ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")
PRODUCT_MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
PRODUCT_COLUMNS = ("product_id", "product_category_name", *PRODUCT_MEASURES)
CATEGORY_COLUMNS = ("product_category_name", "product_category_name_english")

# Metadata fields that the producer adds to every payload.
PRODUCER_FIELDS = ("ingestion_timestamp", "source")

# Sort key for message recency; higher values are newer.
RECENCY_COLUMNS = ("kafka_timestamp", "partition", "offset")


def string_schema(*names: str) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in names])


ENVELOPE_SCHEMA = (
    StructType()
    .add("key", BinaryType())
    .add("value", BinaryType())
    .add("topic", StringType())
    .add("partition", IntegerType())
    .add("offset", LongType())
    .add("timestamp", TimestampNTZType())
)

BRONZE_SCHEMA = (
    string_schema("order_id", "raw_payload", "topic")
    .add("partition", IntegerType())
    .add("offset", LongType())
    .add("kafka_timestamp", TimestampNTZType())
    .add("ingestion_timestamp", TimestampNTZType())
    .add("source_system", StringType())
)

SILVER_SCHEMA = (
    StructType(
        [
            *string_schema(*ORDER_STRING_COLUMNS),
            *(
                StructField(name, TimestampNTZType())
                for name in ORDER_TIMESTAMP_COLUMNS
            ),
        ]
    )
    .add("kafka_timestamp", TimestampNTZType())
    .add("ingestion_timestamp", TimestampNTZType())
    .add("layer", StringType())
)

CSV_LINES_SCHEMA = (
    StructType()
    .add("file_name", StringType())
    .add("line_no", LongType())
    .add("line_text", StringType())
)

# The six full exports of the shop.
EXPORT_SCHEMAS = {
    "raw_orders": string_schema(*ORDER_COLUMNS),
    "raw_order_items": string_schema(*ITEM_COLUMNS),
    "raw_customers": string_schema(*CUSTOMER_COLUMNS),
    "raw_products": string_schema(*PRODUCT_COLUMNS),
    "raw_sellers": string_schema(*SELLER_COLUMNS),
    "raw_categories": string_schema(*CATEGORY_COLUMNS),
}

# Subsequent extracts that update the dimensions after the initial load.
EXTRACT_SCHEMAS = {
    "raw_customer_deltas": string_schema(*CUSTOMER_COLUMNS).add(
        "extract_date", DateType()
    ),
    "raw_products_next": string_schema(*PRODUCT_COLUMNS),
}


def export_schema(name: str) -> StructType:
    """Return the declared schema of the named export or extract."""
    return (EXPORT_SCHEMAS | EXTRACT_SCHEMAS)[name]
