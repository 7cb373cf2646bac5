"""Tests for co-purchase pairs and ranking, checked against brute-force enumeration of all pairs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql.functions import col, format_string, lit

from orderlake.operators import baskets
from orderlake.operators.frames import union_all
from orderlake.reports import products, queries
from tests.support.frames import assert_same_rows, create_df, collect_sorted_rows
from tests.support.snapshots import run_sql

LINES_SCHEMA = "order_id string, product_id string"


def group_into_baskets(lines):
    orders = defaultdict(set)
    for order_id, product_id in lines:
        if order_id and product_id:
            orders[order_id].add(product_id)
    return list(orders.values())


def brute_force_pairs(lines, min_orders):
    orders = group_into_baskets(lines)
    product_counts = Counter(product for order in orders for product in order)
    pair_counts = Counter(
        pair for order in orders for pair in combinations(sorted(order), 2)
    )
    return [
        (
            a,
            b,
            count,
            product_counts[a],
            product_counts[b],
            count * len(orders) / (product_counts[a] * product_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= min_orders
    ]


def brute_force_rank(lines, iterations=20):
    graph = defaultdict(Counter)
    for order in group_into_baskets(lines):
        for a, b in permutations(order, 2):
            graph[a][b] += 1
    scores = {product: 1 / len(graph) for product in graph}
    for _ in range(iterations):
        contributions = {
            product: score / graph[product].total() for product, score in scores.items()
        }
        scores = {
            product: 0.15 / len(graph)
            + 0.85
            * sum(
                contributions[neighbour] * weight
                for neighbour, weight in neighbours.items()
            )
            for product, neighbours in graph.items()
        }
    return [(product, len(graph[product]), score) for product, score in scores.items()]


@pytest.fixture
def lines():
    """Return order lines covering small orders, large overlapping orders, a hot product and edge cases."""
    rng = random.Random(3)
    sizes = [rng.randint(1, 4) for _ in range(80)] + [40, 40, 30]
    order_lines = [
        (f"o{order}", f"p{rng.randrange(60)}")
        for order, size in enumerate(sizes)
        for _ in range(size)
    ]
    hot_product_lines = [(f"o{order}", "hot") for order in range(20, len(sizes))]
    return (
        order_lines
        + hot_product_lines
        + order_lines[:10]
        + [(None, "p1"), ("o1", None), ("alone", "lonely")]
    )


@pytest.fixture
def small_limits(monkeypatch):
    """Lower the per-task limits so that the large orders are tiled and the hot product is sharded."""
    monkeypatch.setattr(baskets, "_ITEMS_PER_TILE", 8)
    monkeypatch.setattr(baskets, "_LINKS_PER_SHARD", 10)


@pytest.mark.parametrize("min_orders", [1, 2, 3])
def test_pairs_match_brute_force(spark, lines, small_limits, min_orders):
    pairs_df = products.copurchase_pairs(
        create_df(spark, LINES_SCHEMA, lines), min_orders
    )
    assert_same_rows(pairs_df.collect(), brute_force_pairs(lines, min_orders))


def test_rank_matches_brute_force_when_hubs_are_sharded(spark, lines, small_limits):
    ranked_df = products.copurchase_rank(
        create_df(spark, LINES_SCHEMA, lines), iterations=6
    )
    assert_same_rows(ranked_df.collect(), brute_force_rank(lines, iterations=6))


@pytest.mark.parametrize("odd", [False, True])
def test_snapshot_rank_matches_brute_force(spark, data_dir, odd_snapshot, odd):
    snapshot = odd_snapshot if odd else str(data_dir / "sf0.01")
    _, lines = run_sql("SELECT order_id, product_id FROM raw_order_items", snapshot)
    ranked_rows = queries.product_copurchase_rank(spark, snapshot).collect()
    assert_same_rows(ranked_rows, brute_force_rank(lines))
    assert sum(row.score for row in ranked_rows) == pytest.approx(1)


def test_bulk_order_is_counted_without_materializing_pairs(spark):
    size = 100_000
    bulk_df = spark.range(size).select(lit("bulk"), format_string("p%d", "id"))
    lines_df = create_df(
        spark, LINES_SCHEMA, [("small", "p1"), ("small", "p2"), ("small", "other")]
    ).union(bulk_df)
    assert collect_sorted_rows(products.copurchase_pairs(lines_df)) == [
        ("p1", "p2", 2, 2, 2, 1.0)
    ]
    degree_counts_df = (
        products.copurchase_rank(lines_df, iterations=1).groupBy("neighbours").count()
    )
    assert collect_sorted_rows(degree_counts_df) == [
        (2, 1),
        (size - 1, size - 2),
        (size, 2),
    ]


def test_overlapping_bulk_orders_are_counted_without_materializing_pairs(spark):
    bulk_dfs = [
        spark.range(start, start + 50_000).select(lit(start), "id")
        for start in (0, 20_000, 40_000)
    ]
    small_orders_df = spark.range(90_000).select(-1 - col("id") % 45_000, "id")
    memberships = baskets.build_memberships(
        union_all(df.toDF("basket", "item") for df in [*bulk_dfs, small_orders_df]),
        "basket",
        "item",
    )
    bulk_partner_counts = (
        [49_999] * 20_000
        + [69_999] * 20_000
        + [89_999] * 10_000
        + [69_999] * 20_000
        + [49_999] * 20_000
    )
    shares_bulk_order = [item % 45_000 % 20_000 < 5_000 for item in range(90_000)]
    expected = [
        count + (not shared)
        for count, shared in zip(bulk_partner_counts, shares_bulk_order)
    ]
    assert (
        baskets.partner_counts(memberships)
        .toArrow()
        .sort_by("item")["partners"]
        .to_pylist()
        == expected
    )
