"""Date spine generation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, datediff, explode, lit, sequence


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per date from the minimum to the maximum of ``date_col``, or no rows if it has no dates."""
    date_range = df.agg(
        F.min(date_col).alias("first"),
        datediff(F.max(date_col), F.min(date_col)).alias("length"),
    )
    # Use integer day offsets because a sequence of dates depends on the session time zone.
    offsets = date_range.select(
        "first", explode(sequence(lit(0), "length")).alias("step")
    )
    return offsets.select(date_add("first", "step").alias(date_col))
