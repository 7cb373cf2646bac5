"""Definitions of the six warehouse tables: data types, primary and foreign keys, string lengths and defaults."""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from orderlake.schemas import ORDER_TIMESTAMP_COLUMNS, PRODUCT_MEASURES

# Maximum length, in characters, of each kind of string column.
ID_LENGTH = 50
ZIP_CODE_LENGTH = 10
NAME_LENGTH = 100
STATE_LENGTH = 5
STATUS_LENGTH = 20


class ColumnDefault(Enum):
    """How the warehouse populates a column that a load omits."""

    LOAD_TIME = "load_time"
    SERIAL = "serial"


@dataclass(frozen=True)
class ColumnDefinition:
    """A warehouse column. Setting ``parent`` makes it a nullable foreign key to that table's primary key."""

    name: str
    type: DataType
    max_length: int | None = None
    parent: str | None = None
    default: ColumnDefault | None = None


@dataclass(frozen=True)
class TableDefinition:
    """A warehouse table definition, used to derive its Spark schema, SQL and pre-load validation."""

    name: str
    primary_key: str
    columns: tuple[ColumnDefinition, ...]

    @property
    def supplied(self) -> list[ColumnDefinition]:
        """The columns without a default, which a load must supply."""
        return [column for column in self.columns if column.default is None]

    @property
    def texts(self) -> list[ColumnDefinition]:
        return [column for column in self.columns if column.max_length]

    @property
    def foreign_keys(self) -> list[ColumnDefinition]:
        return [column for column in self.columns if column.parent]

    @property
    def has_serial_key(self) -> bool:
        return any(column.default is ColumnDefault.SERIAL for column in self.columns)

    @property
    def schema(self) -> StructType:
        """The Spark schema, with each column's constraints in its metadata."""
        return StructType(
            [
                StructField(c.name, c.type, metadata=self._constraints(c))
                for c in self.columns
            ]
        )

    def _constraints(self, column: ColumnDefinition) -> dict:
        constraints = {
            "primary_key": column.name == self.primary_key,
            "max_length": column.max_length,
            "parent": column.parent,
            "default": column.default and column.default.value,
        }
        return {name: value for name, value in constraints.items() if value}


def _string_column(
    name: str, max_length: int, parent: str | None = None
) -> ColumnDefinition:
    return ColumnDefinition(name, StringType(), max_length, parent)


def _columns_of_type(data_type: DataType, *names: str) -> list[ColumnDefinition]:
    return [ColumnDefinition(name, data_type) for name in names]


_CREATED_AT = ColumnDefinition(
    "created_at", TimestampNTZType(), default=ColumnDefault.LOAD_TIME
)

DIM_CUSTOMER = TableDefinition(
    "dim_customer",
    primary_key="customer_id",
    columns=(
        _string_column("customer_id", ID_LENGTH),
        _string_column("customer_unique_id", ID_LENGTH),
        _string_column("customer_zip_code", ZIP_CODE_LENGTH),
        _string_column("customer_city", NAME_LENGTH),
        _string_column("customer_state", STATE_LENGTH),
        _CREATED_AT,
    ),
)

DIM_PRODUCT = TableDefinition(
    "dim_product",
    primary_key="product_id",
    columns=(
        _string_column("product_id", ID_LENGTH),
        _string_column("product_category_name", NAME_LENGTH),
        _string_column("product_category_name_english", NAME_LENGTH),
        *_columns_of_type(DoubleType(), *PRODUCT_MEASURES),
        _CREATED_AT,
    ),
)

DIM_SELLER = TableDefinition(
    "dim_seller",
    primary_key="seller_id",
    columns=(
        _string_column("seller_id", ID_LENGTH),
        _string_column("seller_zip_code", ZIP_CODE_LENGTH),
        _string_column("seller_city", NAME_LENGTH),
        _string_column("seller_state", STATE_LENGTH),
        _CREATED_AT,
    ),
)

DIM_DATE = TableDefinition(
    "dim_date",
    primary_key="date_id",
    columns=(
        ColumnDefinition("date_id", DateType()),
        *_columns_of_type(
            IntegerType(), "year", "month", "day", "quarter", "day_of_week"
        ),
        ColumnDefinition("is_weekend", BooleanType()),
    ),
)

FACT_ORDERS = TableDefinition(
    "fact_orders",
    primary_key="order_id",
    columns=(
        _string_column("order_id", ID_LENGTH),
        _string_column("customer_id", ID_LENGTH, parent="dim_customer"),
        _string_column("order_status", STATUS_LENGTH),
        *_columns_of_type(TimestampNTZType(), *ORDER_TIMESTAMP_COLUMNS),
        ColumnDefinition("total_items", IntegerType()),
        *_columns_of_type(DoubleType(), "total_amount", "total_freight"),
        ColumnDefinition("ingestion_timestamp", TimestampNTZType()),
        _CREATED_AT,
    ),
)

FACT_ORDER_ITEMS = TableDefinition(
    "fact_order_items",
    primary_key="id",
    columns=(
        ColumnDefinition("id", LongType(), default=ColumnDefault.SERIAL),
        _string_column("order_id", ID_LENGTH, parent="fact_orders"),
        _string_column("product_id", ID_LENGTH),
        _string_column("seller_id", ID_LENGTH),
        ColumnDefinition("item_sequence", IntegerType()),
        *_columns_of_type(DoubleType(), "price", "freight_value"),
        _CREATED_AT,
    ),
)

# Listed in load order: parent tables come before their children.
TABLES = {
    t.name: t
    for t in (
        DIM_CUSTOMER,
        DIM_PRODUCT,
        DIM_SELLER,
        DIM_DATE,
        FACT_ORDERS,
        FACT_ORDER_ITEMS,
    )
}
