"""Helpers for creating DataFrames from Python rows and for collecting and comparing results."""

import math
from decimal import Decimal

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def arrow_table(schema, rows):
    """Build an Arrow table from tuples in schema order, or from dicts that may omit columns."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows):
    """Sort rows with nulls last. Floats only break ties, so that rounding errors don't change the order."""

    def sort_key(row):
        exact = [value for value in row if not isinstance(value, float)]
        rounded = [float(f"{value:.7g}") for value in row if isinstance(value, float)]
        return (
            [(value is None, type(value).__name__, value) for value in exact],
            rounded,
            [v is None for v in row],
        )

    return sorted(
        (tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows),
        key=sort_key,
    )


def assert_same_rows(actual, expected):
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding errors."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a single-column function to the values and return the results in input order."""
    df = create_df(spark, f"place int, value {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in sorted(df.select("place", column_fn(df["value"])).collect())
    ]


def final_plan(df):
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _same_value(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
