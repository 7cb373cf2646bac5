"""Buyer identity resolution, cohort retention and RFM scoring. A buyer may have multiple customer accounts."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    year,
)

from orderlake.functions.money import money_sum_or_zero
from orderlake.functions.times import date_of, month_of
from orderlake.operators.components import connected_components
from orderlake.operators.frames import explode_rows
from orderlake.operators.joins import lookup
from orderlake.operators.quantiles import value_ranks
from orderlake.plans.gold import StarSchema
from orderlake.sources.scratch import materialize

BUYER_KEY = "customer_unique_id"
MAX_SCORE = 5


def buyer_orders(star: StarSchema, orders: DataFrame, *attributes: str) -> DataFrame:
    """Join orders to their buyer ID and customer ``attributes``, dropping those with no purchase time or known buyer."""
    accounts = star.dim_customer.filter(isnotnull(BUYER_KEY)).select(
        "customer_id", BUYER_KEY, *attributes
    )
    return lookup(
        orders.filter(isnotnull("order_purchase_timestamp")),
        accounts,
        "customer_id",
        "inner",
    )


def cohort_retention(star: StarSchema) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first purchase month.

    Both windows run over monthly aggregates, so their partition sizes are bounded by the number of months.
    """
    month = month_of("order_purchase_timestamp").alias("month")
    monthly_activity = (
        buyer_orders(star, star.orders)
        .groupBy(BUYER_KEY, month)
        .agg(count("*").alias("orders"))
    )
    months_since = (
        (year("month") - year("cohort_month")) * 12
        + F.month("month")
        - F.month("cohort_month")
    )
    cohorts = (
        monthly_activity.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(BUYER_KEY))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_buyers"), F.sum("orders").alias("orders"))
    )
    cohort_size = min_by("active_buyers", "months_since").over(
        Window.partitionBy("cohort_month")
    )
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_buyers",
        "orders",
        (col("active_buyers") / cohort_size).alias("retention"),
    )


def buyer_activity(star: StarSchema, report_date: date) -> DataFrame:
    """Compute each buyer's days since last purchase, order count and total spend rounded to the cent.

    The result is materialized because both scoring and clustering read it several times.
    """
    orders = buyer_orders(star, star.fact_orders)
    activity = orders.groupBy(BUYER_KEY).agg(
        datediff(lit(report_date), date_of(F.max("order_purchase_timestamp"))).alias(
            "recency_days"
        ),
        count("*").alias("orders"),
        F.round(money_sum_or_zero("total_amount"), 2).alias("spend"),
    )
    return materialize(activity)


def rfm_scores(star: StarSchema, report_date: date) -> DataFrame:
    """Score each buyer's recency, frequency and spend by quintile, from 1 to 5.

    The quintile is based on the share of buyers with a strictly worse value.
    """
    buyers = buyer_activity(star, report_date)
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("orders"),
        "spend_score": col("spend"),
    }
    thresholds = _score_thresholds(buyers, metrics)
    scores = {
        score_name: sum(
            (
                (metric >= threshold).cast("int")
                for threshold in thresholds.get(score_name, ())
            ),
            lit(1),
        )
        for score_name, metric in metrics.items()
    }
    return buyers.withColumns(scores)


def identity_groups(customers: DataFrame, extracts: DataFrame) -> DataFrame:
    """Assign each account to a group of accounts transitively linked by a current or historical buyer ID.

    Only accounts with multiple buyer IDs can merge groups, so connected components runs on the small graph of those
    IDs. A buyer is a single node regardless of how many accounts they have.
    """
    combined = customers.select("customer_id", BUYER_KEY).union(
        extracts.select("customer_id", BUYER_KEY)
    )
    links = combined.filter(isnotnull("customer_id"))
    accounts = materialize(
        links.groupBy("customer_id").agg(
            F.min(BUYER_KEY).alias("node"),
            (F.min(BUYER_KEY) != F.max(BUYER_KEY)).alias("connects"),
        )
    )
    edges = lookup(
        links.dropna(), accounts.filter("connects"), "customer_id", "inner"
    ).select("node", BUYER_KEY)
    components = materialize(connected_components(edges))

    # Group by connected component, falling back to the buyer ID. Accounts with no buyer ID form singleton groups.
    group_key = struct(
        coalesce("component", "node").alias("component"),
        when(isnull("node"), col("customer_id")).alias("alone"),
    )
    members = lookup(accounts, components, "node").select(
        "customer_id", group_key.alias("group")
    )
    groups = members.groupBy("group").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("accounts")
    )
    component_sizes = components.groupBy("component").agg(count("*").alias("nodes"))
    buyer_id_count = coalesce("nodes", isnotnull("component").cast("bigint")).alias(
        "buyer_ids"
    )
    group_stats = lookup(
        groups.select("*", "group.component"), component_sizes, "component"
    ).select(*groups.columns, buyer_id_count)
    return lookup(members, group_stats, "group").drop("group")


def _score_thresholds(
    buyers: DataFrame, metrics: Mapping[str, Column]
) -> dict[str, list[float]]:
    """Return the minimum metric value for each score above 1, using exact ranks. Collects at most four per metric."""
    rows = [
        {"score": lit(score_name), "merit": metric.cast("double")}
        for score_name, metric in metrics.items()
    ]
    ranked = value_ranks(buyers.select(explode_rows(*rows)), ["score"], "merit")
    thresholds = [
        F.min(
            when(
                col("rows_below") * MAX_SCORE >= col("group_rows") * quintile,
                col("merit"),
            )
        )
        for quintile in range(1, MAX_SCORE)
    ]
    return dict(
        ranked.groupBy("score").agg(array_compact(array(*thresholds))).collect()
    )
