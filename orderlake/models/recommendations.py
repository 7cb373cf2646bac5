"""Recommendations of products a buyer has not yet purchased, based on category affinity and popularity.

A purchase is modelled as two choices: a category, from the buyer's history smoothed with the global distribution, then
a product within it, by popularity. Products therefore have a fixed rank in each group (the ``shelf`` column), with one
group per category and one global group. Only products already purchased can outrank a buyer's best candidates in
each of the buyer's groups, so the exact top-k is found without scoring every buyer-product pair.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    lower,
    trim,
    when,
)

from orderlake.functions.times import timestamp_ntz_literal
from orderlake.models.measure import Measure
from orderlake.operators.dedup import top_per_group
from orderlake.operators.joins import lookup
from orderlake.operators.numbering import explode_sequence
from orderlake.operators.running import (
    with_range_slices,
    sum_before,
    with_window_functions,
)
from orderlake.plans.gold import StarSchema
from orderlake.reports.buyers import BUYER_KEY, buyer_orders
from orderlake.session import run_concurrently
from orderlake.sources.scratch import materialize

RECOMMENDATIONS_PER_BUYER = 10

# Smoothing strength: the global category distribution has the weight of this many of a buyer's own purchases.
_SMOOTHING = 1.0

_GLOBAL_GROUP = "all"


class Recommender:
    """Product recommender trained on purchases before ``cutoff`` and evaluated on those on or after it."""

    def __init__(
        self, star: StarSchema, cutoff: date, slots: int = RECOMMENDATIONS_PER_BUYER
    ) -> None:
        self._slots = slots
        purchases = materialize(_purchases(star, cutoff))
        self._history = purchases.filter("earlier")
        self._later = purchases.filter("later")
        self._shelved = self._history.withColumn(
            "shelf", explode(array("shelf", lit(_GLOBAL_GROUP)))
        ).dropna()
        self._shelves = materialize(self._in_shelf_order())

    def recommend(self) -> DataFrame:
        """Return the top unpurchased products for each buyer with purchase history, ranked by ``slot`` (1 is best)."""
        group_sizes = materialize(
            self._shelves.groupBy("shelf").agg(F.sum("buyers").alias("shelf_size"))
        )
        total_purchases = self._history.agg(count("*")).scalar()
        affinity = when(
            col("shelf") != _GLOBAL_GROUP, col("owned") / col("shelf_size")
        ).otherwise(0)
        buyer_groups = lookup(self._visits(), group_sizes, "shelf").withColumn(
            "liking", affinity + _SMOOTHING / total_purchases
        )
        return self._best_new_products(buyer_groups)

    def best_sellers(self) -> DataFrame:
        """Return the popularity baseline: for each buyer, the unpurchased products with the most buyers."""
        buyer_groups = self._visits().filter(col("shelf") == _GLOBAL_GROUP)
        return self._best_new_products(buyer_groups.withColumn("liking", lit(1)))

    def measure(self, recommendations: DataFrame) -> Measure:
        """Count the buyers who later purchased a recommended product, compared with the popularity baseline."""
        hit_count_tasks = [
            recommended.join(self._later, [BUYER_KEY, "product_id"], "left_semi")
            .select(BUYER_KEY)
            .distinct()
            .count
            for recommended in (recommendations, self.best_sellers())
        ]
        return Measure(
            "Recommendations, buyers with a hit",
            *run_concurrently(recommendations.sparkSession, hit_count_tasks)
        )

    def _in_shelf_order(self) -> DataFrame:
        order_by = ["unpopularity", "product_id"]
        counts = self._shelved.groupBy("shelf", "product_id").agg(
            (-count("*")).alias("unpopularity")
        )
        ranked = with_window_functions(
            with_range_slices(counts, ["shelf"], order_by),
            ["shelf"],
            order_by,
            ahead=sum_before(lit(1)),
        )
        rank = col("ahead") + 1
        buyer_count = -col("unpopularity")
        return ranked.select(
            "shelf", rank.alias("place"), "product_id", buyer_count.alias("buyers")
        )

    def _visits(self) -> DataFrame:
        return self._shelved.groupBy(BUYER_KEY, "shelf").agg(count("*").alias("owned"))

    def _best_new_products(self, buyer_groups: DataFrame) -> DataFrame:
        ranks = explode_sequence(
            buyer_groups.withColumn("depth", col("owned") + self._slots),
            "depth",
            "place",
        )
        candidates = (
            lookup(ranks, self._shelves, ["shelf", "place"], "inner")
            .groupBy(BUYER_KEY, "product_id")
            .agg(F.max(col("liking") * col("buyers")).alias("score"))
            .join(self._history, [BUYER_KEY, "product_id"], "left_anti")
        )
        top_k = top_per_group(
            candidates,
            [BUYER_KEY],
            [desc("score"), asc("product_id")],
            self._slots,
            "slot",
        )
        return top_k.select(BUYER_KEY, "slot", "product_id")


def _purchases(star: StarSchema, cutoff: date) -> DataFrame:
    """Return buyer-product pairs with their category (``shelf``), flagged ``earlier`` or ``later`` than the cut-off."""
    is_before_cutoff = col("order_purchase_timestamp") < timestamp_ntz_literal(cutoff)
    purchases = (
        lookup(
            star.fact_order_items.dropna(subset="product_id"),
            buyer_orders(star, star.orders),
            "order_id",
            "inner",
        )
        .groupBy(BUYER_KEY, "product_id")
        .agg(
            bool_or(is_before_cutoff).alias("earlier"),
            bool_or(~is_before_cutoff).alias("later"),
        )
    )
    category_key = concat(
        lit("category:"), F.min(lower(trim("product_category_name")))
    ).alias("shelf")
    return lookup(
        purchases,
        star.export("raw_products").groupBy("product_id").agg(category_key),
        "product_id",
    )
