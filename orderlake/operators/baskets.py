"""Exact item co-occurrence statistics that avoid enumerating every pair in a very large basket.

A basket of n items has n * (n - 1) / 2 pairs, so one bulk order can produce more than all others combined. Each
operator takes ``basket`` and ``item`` rows, includes baskets of every size, and avoids that blow-up differently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderlake.operators.dedup import top_per_group
from orderlake.operators.joins import lookup
from orderlake.sources.scratch import materialize

_ITEMS_PER_TILE = 512
_LINKS_PER_SHARD = 100_000
_ITERATIONS_PER_CHECKPOINT = 5


def build_memberships(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Return the distinct non-null pairs of two columns as ``basket`` and ``item``, materialized for reuse."""
    return materialize(
        df.select(col(basket_col).alias("basket"), col(item_col).alias("item"))
        .dropna()
        .distinct()
    )


def frequent_pairs(members: DataFrame, min_baskets: int) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_baskets`` baskets.

    Each pair has the support counts ``baskets_both``, ``baskets_a`` and ``baskets_b``.

    Uses the prefix filter from set-similarity joins (Chaudhuri, Ganti and Kaushik, ICDE 2006). An item's prefix
    excludes its ``min_baskets - 1`` largest baskets. The smallest basket that a frequent pair shares is in both
    prefixes, so joining the prefixes finds every such pair. Excluded baskets are only probed for these candidates.
    """
    items = (
        members.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )
    with_size = materialize(
        _join_multi_item_baskets(lookup(members, items, "item", "inner"))
    )
    largest = top_per_group(
        with_size, ["item"], [desc("size"), desc("basket")], min_baskets - 1, "place"
    )
    excluded_baskets = largest.groupBy("item").agg(
        collect_list("basket").alias("set_aside")
    )
    prefixes = materialize(
        lookup(with_size, excluded_baskets, "item")
        .withColumn("set_aside", coalesce("set_aside", array()))
        .filter(~array_contains("set_aside", col("basket")))
    )

    pair_cols = ("item_a", "item_b", "baskets_a", "baskets_b")
    candidates = (
        _join_on_basket(prefixes, prefixes)
        .filter(col("item_a") < col("item_b"))
        .groupBy(*pair_cols, "set_aside_a", "set_aside_b")
        .agg(count("*").alias("seen"))
    )
    probe_item = when(
        array_contains("set_aside_a", col("basket")), col("item_b")
    ).otherwise(col("item_a"))
    probes = candidates.withColumn(
        "basket", explode_outer(array_union("set_aside_a", "set_aside_b"))
    )
    return (
        lookup(probes.withColumn("item", probe_item), with_size, ["basket", "item"])
        .groupBy(*pair_cols)
        .agg((F.max("seen") + count("size")).alias("baskets_both"))
        .filter(col("baskets_both") >= min_baskets)
    )


def partner_counts(members: DataFrame) -> DataFrame:
    """Count the distinct co-occurring items (``partners``) of each ``item`` that has any.

    Partners in an item's largest basket are counted from that basket's size. Items in exactly the same bulk baskets
    form an equivalence class (``kind``). Their other bulk baskets are joined at class level, weighted by class size.
    Only partners in small baskets are enumerated individually.
    """
    with_size = materialize(_join_multi_item_baskets(members))
    is_bulk = col("size") > _ITEMS_PER_TILE
    signature = struct(*(bit_xor(xxhash64(lit(seed), "basket")) for seed in range(2)))
    kinds = materialize(
        with_size.filter(is_bulk).groupBy("item").agg(signature.alias("kind"))
    )
    by_kind = lookup(with_size.filter(is_bulk), kinds, "item").groupBy(
        "basket", "size", col("kind").alias("item")
    )
    by_kind = materialize(by_kind.agg(count("*").alias("weight")))
    kind_pairs = materialize(
        _pairs_outside_largest_basket(by_kind, is_bulk).toDF(
            "kind_a", "kind_b", "weight"
        )
    )

    pairs = _pairs_outside_largest_basket(
        with_size.withColumn("weight", lit(1)), ~is_bulk
    )
    for side in "ab":
        pairs = lookup(
            pairs, kinds.toDF(f"item_{side}", f"kind_{side}"), f"item_{side}"
        )
    in_small = lookup(
        pairs, kind_pairs.drop("weight"), ["kind_a", "kind_b"], "left_anti"
    ).select("item_a", "weight")
    kind_totals = kind_pairs.groupBy(col("kind_a").alias("kind")).agg(
        F.sum("weight").alias("weight")
    )
    in_bulk = lookup(kinds, kind_totals, "kind", "inner").select("item", "weight")
    in_largest = with_size.groupBy("item").agg((F.max("size") - 1).alias("partners"))
    return (
        in_largest.union(in_bulk)
        .union(in_small)
        .groupBy("item")
        .agg(F.sum("partners").alias("partners"))
    )


def page_rank(members: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``item`` that shares a basket, weighting edges by shared basket count.

    Item-to-item edges are never built. Scores propagate from items to baskets and back, so each iteration is linear
    in the number of memberships. An item's contribution to its own score is cancelled by a per-item virtual basket
    with a negative weight.
    """
    baskets = materialize(
        _multi_item_baskets(members).withColumn(
            "basket_no", monotonically_increasing_id()
        )
    )
    joined = lookup(members, baskets, "basket", "inner")
    items = materialize(
        joined.groupBy("item")
        .agg((1 / F.sum(col("size") - 1)).alias("poured"), count("*").alias("baskets"))
        .withColumn("item_no", monotonically_increasing_id())
    )
    edges = lookup(joined, items, "item", "inner").select(
        "item_no", "poured", "basket_no", lit(1).alias("drawn")
    )
    virtual_edges = items.select(
        "item_no", "poured", -1 - col("item_no"), -col("baskets")
    )
    all_edges = materialize(edges.union(virtual_edges))

    uniform = 1 / max(1, items.count())
    scatter = _ScorePropagator(all_edges, "item_no", "basket_no", "poured")
    gather = _ScorePropagator(all_edges, "basket_no", "item_no", "drawn")
    scores = items.select("item_no", lit(uniform).alias("value"))
    try:
        for iteration in range(1, iterations + 1):
            scores = gather(scatter(scores)).withColumn(
                "value", col("value") * damping + (1 - damping) * uniform
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
    finally:
        scatter.release()
        gather.release()
    return items.join(scores, "item_no").select("item", col("value").alias("score"))


class _ScorePropagator:
    """Propagates each source's ``value`` along weighted edges and sums the contributions per target.

    Edges are partitioned by source and cached, so an iteration shuffles only values. The edges of a high-degree
    source are sharded, and its value is replicated to each shard.
    """

    def __init__(self, edges: DataFrame, source: str, target: str, weight: str) -> None:
        num_shards = ceil(count("*") / _LINKS_PER_SHARD).alias("shards")
        hubs = edges.groupBy(source).agg(num_shards).filter(col("shards") > 1)
        self._hubs = None if hubs.isEmpty() else materialize(hubs)
        self._keys = [source] if self._hubs is None else [source, "shard"]
        self._target = target
        self._received = F.sum(col("value") * col(weight)).alias("value")
        if self._hubs is not None:
            edges = self._with_shard_count(edges).withColumn(
                "shard", pmod(xxhash64(target), col("shards"))
            )
        by_source = edges.select(*self._keys, target, weight).repartition(*self._keys)
        self._links = by_source.sortWithinPartitions(*self._keys).persist()

    def __call__(self, values: DataFrame) -> DataFrame:
        if self._hubs is not None:
            shard_ids = explode(sequence(lit(0), col("shards") - 1))
            values = self._with_shard_count(values).withColumn("shard", shard_ids)
        return (
            self._links.join(values.hint("merge"), self._keys)
            .groupBy(self._target)
            .agg(self._received)
        )

    def release(self) -> None:
        self._links.unpersist()

    def _with_shard_count(self, df: DataFrame) -> DataFrame:
        return lookup(df, self._hubs, self._keys[0]).fillna({"shards": 1})


def _multi_item_baskets(members: DataFrame) -> DataFrame:
    """Return the baskets with two or more items, with their ``size``."""
    return (
        members.groupBy("basket").agg(count("*").alias("size")).filter(col("size") > 1)
    )


def _join_multi_item_baskets(members: DataFrame) -> DataFrame:
    return lookup(members, _multi_item_baskets(members), "basket", "inner")


def _pairs_outside_largest_basket(members: DataFrame, predicate: Column) -> DataFrame:
    """Return pairs in baskets matching ``predicate`` but not in ``item_a``'s largest, with ``item_b``'s ``weight``."""
    largest = members.groupBy("item").agg(
        F.max(struct("size", "basket"))["basket"].alias("largest")
    )
    non_largest = lookup(members.filter(predicate), largest, "item", "inner").filter(
        col("basket") != col("largest")
    )
    pairs = _join_on_basket(non_largest, members.filter(predicate)).select(
        "item_a", "largest_a", "item_b", "weight_b"
    )
    result = lookup(
        pairs.distinct().toDF("item_a", "basket", "item", "met"),
        members,
        ["basket", "item"],
        "left_anti",
    )
    return result.select(
        "item_a", col("item").alias("item_b"), col("met").alias("weight")
    )


def _join_on_basket(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on ``basket``, suffixing the other left and right columns with ``_a`` and ``_b``.

    The join is salted: the right rows of a large basket are hashed into tiles and each left row is replicated to every
    tile. This spreads the work across tasks, and the cost of a basket without left rows stays linear in its size.
    """
    num_tiles = ceil(col("size") / _ITEMS_PER_TILE)
    replicated = left.select(
        "basket",
        explode(sequence(lit(0), num_tiles - 1)).alias("tile"),
        *_suffix_columns(left, "_a"),
    )
    salted = right.select(
        "basket",
        pmod(xxhash64("item"), num_tiles).alias("tile"),
        *_suffix_columns(right, "_b"),
    )
    return replicated.join(salted, ["basket", "tile"])


def _suffix_columns(df: DataFrame, suffix: str) -> list[Column]:
    return [col(name).alias(name + suffix) for name in df.columns if name != "basket"]
