"""Parse untrusted landing-zone CSV files, where column order varies by file and any line may be malformed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    transform,
    when,
)

from orderlake.functions.csv_fields import field_value, split_fields
from orderlake.operators.joins import lookup
from orderlake.operators.running import sum_before, with_window_functions
from orderlake.schemas import CSV_LINES_SCHEMA, CUSTOMER_COLUMNS
from orderlake.sources.scratch import materialize
from orderlake.sources.tables import Table

_BYTE_ORDER_MARK = r"\A\uFEFF"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path``, numbering the lines of each file from 1. Large files are read in splits."""
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    indexed = with_window_functions(
        materialize(lines),
        ["file_name"],
        ["read_order"],
        "split",
        earlier=sum_before(lit(1)),
    )
    return indexed.withColumn("line_no", col("earlier") + 1).select(
        *CSV_LINES_SCHEMA.names
    )


def parse_lines(
    lines: DataFrame, columns: Sequence[str] = CUSTOMER_COLUMNS
) -> DataFrame:
    """Parse each non-empty line after its file's header into the named string columns and a ``malformed`` flag.

    A line is malformed if it has an unclosed quote or a different field count from the header, in which case its
    columns are null. Columns missing from the header are also null.
    """
    headers = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        min_by("line_text", "line_no").alias("header"),
    )
    header_names = transform(
        split_fields(regexp_replace("header", _BYTE_ORDER_MARK, "")), field_value
    )
    layouts = headers.withColumn("names", header_names).select(
        "file_name",
        "header_no",
        array_size("names").alias("width"),
        array(
            *(array_position("names", name).cast("int") - 1 for name in columns)
        ).alias("places"),
    )
    records = (
        lookup(
            lines.filter(col("line_text") != ""),
            materialize(layouts),
            "file_name",
            "inner",
        )
        .filter(col("line_no") != col("header_no"))
        .withColumn("fields", split_fields(col("line_text")))
        .withColumn(
            "malformed", coalesce(array_size("fields") != col("width"), lit(True))
        )
    )
    parsed_cols = [
        when(~col("malformed"), field_value(get("fields", col("places")[index]))).alias(
            name
        )
        for index, name in enumerate(columns)
    ]
    return records.select(*CSV_LINES_SCHEMA.names, *parsed_cols, "malformed")


def read_landed(
    lines: DataFrame, quarantine: Table, columns: Sequence[str] = CUSTOMER_COLUMNS
) -> DataFrame:
    """Parse landed lines and overwrite ``quarantine`` with the file, line number and raw text of the malformed ones."""
    parsed = parse_lines(lines, columns)
    quarantine.overwrite(parsed.filter("malformed").select(*CSV_LINES_SCHEMA.names))
    return parsed.drop("line_text")
