"""Find the most frequent values of a column with bounded memory and without shuffling the column."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnotnull,
    struct,
)

MIN_SHARE = Decimal("0.0002")


def heavy_hitters(df: DataFrame, column: str, share: Decimal) -> DataFrame:
    """Return each ``value`` making up at least ``share`` of the non-null ``total_rows``, with its exact ``rows`` count.

    The first pass builds a Misra-Gries summary with 2 / share counters, which has no false negatives. The second
    counts only those candidates. There are at most 10,000 of them, so they can be broadcast.
    """
    if not MIN_SHARE <= share <= 1:
        raise ValueError(f"share must be between {MIN_SHARE} and 1")
    values = df.select(col(column).alias("value")).dropna()
    summary = values.freqItems(["value"], support=float(share) / 2)
    candidates = summary.select(explode("value_freqItems").alias("candidate"))
    counts = (
        values.join(broadcast(candidates), col("value") == col("candidate"), "left")
        .groupBy(col("candidate").alias("value"))
        .agg(count("*").alias("rows"))
    )
    with_total = counts.agg(
        collect_list(struct("value", "rows")).alias("counts"),
        F.sum("rows").alias("total_rows"),
    )
    is_heavy_hitter = isnotnull("value") & (col("rows") >= col("total_rows") * share)
    return with_total.select(inline("counts"), "total_rows").filter(is_heavy_hitter)
