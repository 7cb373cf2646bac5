"""Test the generic operators against brute-force results, using multi-partition data with a hot key."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql.functions import asc_nulls_last, col, desc, floor, lit

from orderlake.operators import joins, running
from orderlake.operators.calendar import build_date_spine
from orderlake.operators.changes import apply_changes, diff_snapshots
from orderlake.operators.components import connected_components
from orderlake.operators.dedup import greatest_per_key, smallest_per_key, top_per_group
from orderlake.operators.heavy_hitters import heavy_hitters
from orderlake.operators.joins import lookup, lookup_as_of
from orderlake.operators.numbering import (
    explode_sequence,
    add_ordered_row_numbers,
    add_row_numbers,
)
from orderlake.operators.quantiles import exact_percentiles
from tests.support.frames import final_plan, create_df, sort_rows, collect_sorted_rows


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture
def readings(dice):
    """Return (key, unique position, value) rows with a skewed key distribution."""
    keys = dice.choices(["hot", "a", "b", None], weights=[12, 2, 1, 1], k=400) + [
        "single"
    ]
    return [(key, position, dice.randrange(30)) for position, key in enumerate(keys)]


@pytest.fixture
def table(spread_spark, readings):
    return create_df(spread_spark, "key string, place int, value int", readings)


def test_greatest_per_key_keeps_one_whole_row(table, readings):
    expected = {
        row[0]: row for row in sorted(readings, key=lambda row: (row[2], row[1]))
    }
    assert collect_sorted_rows(
        greatest_per_key(table, ["key"], ["value", "place"])
    ) == sort_rows(expected.values())


def test_smallest_per_key_compares_by_code_point_with_nulls_last(spark):
    rows = [
        (1, None, "a"),
        (1, "\U0001f600", "a"),
        (1, "\uff21", None),
        (1, "\uff21", "z"),
        (2, None, None),
    ]
    deduplicated = smallest_per_key(
        create_df(spark, "id int, first string, second string", rows), ["id"]
    )
    assert collect_sorted_rows(deduplicated) == [(1, "\uff21", "z"), (2, None, None)]


def test_top_per_group_ranks_top_n_rows(table, readings):
    positions = defaultdict(list)
    for key, position, _ in reversed(readings):
        positions[key].append(position)
    expected = [
        (key, rank, position)
        for key in positions
        for rank, position in enumerate(positions[key][:3], 1)
    ]
    top = top_per_group(table, ["key"], [desc("place")], 3, "rank")
    assert collect_sorted_rows(top, "key", "rank", "place") == sort_rows(expected)


@pytest.mark.parametrize("sliced_evenly", [True, False])
def test_running_aggregates_carry_across_slices(table, readings, sliced_evenly):
    expected = []
    for key, position, _ in readings:
        preceding = [
            value
            for other_key, other_pos, value in readings
            if other_key == key and other_pos < position
        ]
        following = [
            value
            for other_key, other_pos, value in readings
            if other_key == key and other_pos > position
        ]
        lag_and_lead = preceding[-1] if preceding else None, (
            following[0] if following else None
        )
        expected.append(
            (
                position,
                sum(preceding),
                sum(preceding + following),
                max(preceding, default=None),
                *lag_and_lead,
            )
        )
    result = running.with_window_functions(
        (
            running.with_range_slices(table, ["key"], ["place"])
            if sliced_evenly
            else table
        ),
        ["key"],
        ["place"],
        running.SLICE_COLUMN if sliced_evenly else floor(col("place") / 17),
        sum_before=running.sum_before("value"),
        others=running.sum_of_others("value"),
        max_before=running.max_before("value"),
        previous=running.previous_row("value"),
        next=running.next_row("value"),
    )
    assert (
        collect_sorted_rows(
            result,
            "place",
            "sum_before",
            "others",
            "max_before",
            "previous.value",
            "next.value",
        )
        == expected
    )


def test_range_slices_split_hot_key(table):
    hot_key_df = running.with_range_slices(table, ["key"], ["place"]).filter(
        "key = 'hot'"
    )
    assert hot_key_df.select(running.SLICE_COLUMN).distinct().count() > 1


def test_exact_percentiles_use_nearest_rank(table, readings):
    expected = []
    for key in {row[0] for row in readings}:
        values = sorted(value for other_key, _, value in readings if other_key == key)
        expected.append(
            (
                key,
                len(values),
                *(values[math.ceil(len(values) * p / 100) - 1] for p in (50, 90, 100)),
            )
        )
    assert collect_sorted_rows(
        exact_percentiles(table, ["key"], "value", median=50, p90=90, top=100)
    ) == sort_rows(expected)


def test_rows_are_numbered_without_gaps(table, readings):
    numbered = collect_sorted_rows(
        add_row_numbers(table.repartition(5, "key"), "id", first=11)
    )
    assert [row[0] for row in numbered] == list(range(11, 11 + len(readings)))
    assert sort_rows(row[1:] for row in numbered) == sort_rows(readings)


def test_row_numbers_follow_global_order_with_ties(table, readings):
    numbered = add_ordered_row_numbers(table, [asc_nulls_last("key")], "position")
    keys = sort_rows((key,) for key, _, _ in readings)
    assert collect_sorted_rows(numbered, "position", "key") == [
        (position, key) for position, (key,) in enumerate(keys)
    ]


def test_explode_sequence_handles_null_zero_and_large_counts(spark):
    exploded = explode_sequence(
        create_df(spark, "times bigint", [(0,), (None,), (1,), (4_096,), (9_000,)]),
        "times",
        "number",
    )
    assert collect_sorted_rows(exploded) == [
        (times, number) for times in (1, 4_096, 9_000) for number in range(1, times + 1)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_equals_join_and_never_matches_null_keys(spread_spark, table, how):
    labels = create_df(
        spread_spark,
        "key string, label int",
        [("hot", 1), (None, 2), ("", 3), ("unused", 4)],
    )
    assert collect_sorted_rows(
        lookup(table, labels, "key", how)
    ) == collect_sorted_rows(table.join(labels, "key", how))


def test_lookup_as_of_returns_version_effective_on_each_date(spread_spark):
    jan_1, jan_2, jan_3 = (date(2025, 1, day) for day in (1, 2, 3))
    versions = [
        ("old", None, 1),
        ("old", jan_2, 2),
        ("late", jan_2, 1),
        ("late", jan_3, 2),
    ]
    expected = [
        *[
            ("old", jan_1, 1),
            ("old", jan_2, 2),
            ("old", jan_3, 2),
            ("old", jan_3, 2),
            ("old", None, None),
        ],
        *[
            ("late", jan_1, None),
            ("late", jan_2, 1),
            ("late", jan_3, 2),
            ("new", jan_3, None),
            (None, jan_3, None),
        ],
    ]
    df = create_df(spread_spark, "id string, day date", [row[:2] for row in expected])
    history = create_df(spread_spark, "id string, since date, version int", versions)
    assert collect_sorted_rows(
        lookup_as_of(df, history, "id", "day", "since")
    ) == sort_rows(expected)


def test_applying_diff_reproduces_new_snapshot(spark):
    old = create_df(
        spark,
        "id int, value double",
        [(1, 1.0), (2, None), (3, None), (4, 4.0), (5, None)],
    )
    new = create_df(
        spark,
        "id int, value double",
        [(1, 1.0), (2, None), (3, 3.0), (4, None), (6, None)],
    )
    changes = diff_snapshots(old, new, "id")
    assert collect_sorted_rows(changes) == [
        (3, "update", 3.0),
        (4, "update", None),
        (5, "delete", None),
        (6, "insert", None),
    ]
    assert collect_sorted_rows(
        apply_changes(old, changes, "id")
    ) == collect_sorted_rows(new)


def test_date_spine_has_no_gaps_across_dst_transition(spark):
    start = date(2025, 3, 7)
    days = create_df(
        spark, "day date", [(start + timedelta(days=4),), (None,), (start,)]
    )
    assert collect_sorted_rows(build_date_spine(days, "day")) == [
        (start + timedelta(days=offset),) for offset in range(5)
    ]


def test_connected_components_of_chain_star_and_ring_graphs(spark, dice):
    chain = dice.sample(range(300), 300)
    star = range(1_000, 1_200)
    ring = [2_000, 2_001, 2_002]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(ring * 2),
        (3_000, 3_000),
    ]
    members = defaultdict(set)
    for node, component in connected_components(
        create_df(spark, "a int, b int", edges)
    ).collect():
        members[component].add(node)
    assert sorted(members.values(), key=min) == [set(chain), set(star), set(ring)]
    assert all(component in nodes for component, nodes in members.items())


def test_heavy_hitters_are_found_and_counted_exactly(spark, dice):
    values = (
        [f"rare{number}" for number in range(8_801)]
        + ["hot"] * 1_000
        + ["edge"] * 100
        + ["below"] * 99
    )
    df = create_df(
        spark,
        "value string",
        [(value,) for value in dice.sample(values, len(values))] + [(None,)] * 500,
    )
    expected = [
        (value, count, len(values))
        for value, count in Counter(values).items()
        if count * 100 >= len(values)
    ]
    assert collect_sorted_rows(
        heavy_hitters(df, "value", Decimal("0.01"))
    ) == sort_rows(expected)


def test_heavy_hitters_rejects_threshold_too_low_to_bound_broadcast(table):
    with pytest.raises(ValueError):
        heavy_hitters(table, "key", Decimal("0.00001"))


def test_broadcast_if_small_respects_size_limit(spread_spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ENTRIES", 10)
    lookup_df = spread_spark.range(10)
    df = spread_spark.range(100)
    for entries, is_broadcast in (None, True), (lit(2), False):
        joined = df.join(joins.broadcast_if_small(lookup_df, entries), "id")
        assert (
            "BroadcastHashJoin" in final_plan(joined)
        ) == is_broadcast and joined.count() == 10
