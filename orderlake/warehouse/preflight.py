"""Pre-load checks that report warehouse constraint violations in the exports and the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, get, lit

from orderlake.operators.frames import prepend_literal_columns, union_all
from orderlake.plans.gold import StarSchema
from orderlake.schemas import ORDER_TIMESTAMP_COLUMNS, PRODUCT_MEASURES
from orderlake.sources.exports import ExportReader
from orderlake.sources.scratch import materialize
from orderlake.warehouse import constraints
from orderlake.warehouse.definitions import TABLES

# Primary key columns of each export.
EXPORT_KEYS = {
    "raw_orders": ("order_id",),
    "raw_customers": ("customer_id",),
    "raw_products": ("product_id",),
    "raw_sellers": ("seller_id",),
    "raw_order_items": ("order_id", "order_item_id"),
}

# Target types of the export columns that are cast when loading the warehouse.
CONVERSIONS = {
    "raw_orders": dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, "timestamp"),
    "raw_order_items": {
        "order_item_id": "int",
        "price": "double",
        "freight_value": "double",
    },
    "raw_products": dict.fromkeys(PRODUCT_MEASURES, "double"),
}

# Every (child, parent) relationship in the star schema. The warehouse enforces only its declared foreign keys.
FOREIGN_KEY_RELATIONSHIPS = (
    ("fact_orders", "dim_customer"),
    ("fact_order_items", "fact_orders"),
    ("fact_order_items", "dim_product"),
    ("fact_order_items", "dim_seller"),
)


def check_primary_keys(read_export: ExportReader) -> DataFrame:
    """Report null and duplicate primary keys in the exports. Only order lines have a ``second_key_value``."""

    def find_violations(name: str, key_columns: tuple[str, ...]) -> DataFrame:
        key_array = array(*key_columns)
        key_values = get(key_array, 0).alias("key_value"), get(key_array, 1).alias(
            "second_key_value"
        )
        violations = constraints.key_violations(read_export(name), key_columns)
        return prepend_literal_columns(
            violations.select(*key_values, "problem", "row_count", "distinct_rows"),
            table_name=name,
        )

    return union_all(
        find_violations(name, key_columns) for name, key_columns in EXPORT_KEYS.items()
    )


def foreign_keys(star: StarSchema) -> DataFrame:
    """Report orphaned foreign keys in the fact tables, and whether each constraint is ``enforced`` by the warehouse."""
    # fact_orders is both a child and a parent, so materialize its keys to avoid recomputing them.
    order_ids = materialize(star.fact_orders.select("order_id", "customer_id"))

    def get_table(name: str) -> DataFrame:
        return order_ids if name == "fact_orders" else star.table(name)

    def find_violations(child: str, parent: str) -> DataFrame:
        key = TABLES[parent].primary_key
        violations = constraints.orphans(get_table(child), key, get_table(parent), key)
        enforced = any(column.parent == parent for column in TABLES[child].columns)
        return prepend_literal_columns(
            violations, table_name=child, column_name=key
        ).withColumn("enforced", lit(enforced))

    return union_all(
        find_violations(child, parent) for child, parent in FOREIGN_KEY_RELATIONSHIPS
    )


def check_string_lengths(star: StarSchema) -> DataFrame:
    """Report strings in the gold tables that exceed their warehouse column's maximum length."""
    return union_all(
        prepend_literal_columns(
            constraints.overlong_texts(star.table(name), table), table_name=name
        )
        for name, table in TABLES.items()
        if table.texts
    )


def check_type_conversions(read_export: ExportReader) -> DataFrame:
    """Report export values that would silently become null when cast to warehouse types."""
    return union_all(
        prepend_literal_columns(
            constraints.conversion_failures(read_export(name), target_types),
            table_name=name,
        )
        for name, target_types in CONVERSIONS.items()
    )
