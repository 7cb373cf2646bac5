"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, struct, when, xxhash64

from orderlake.catalog import QUERIES
from orderlake.operators.dedup import top_per_group
from orderlake.operators.joins import lookup
from orderlake.plans.bronze import split_by_arrival
from orderlake.plans.silver import get_current_orders, filter_messages_before
from orderlake.quality import gate
from orderlake.quality.checks import run_checks
from orderlake.snapshot import FIRST_LOAD_END, Snapshot
from tests.support.frames import final_plan


@pytest.fixture
def sample(spread_spark, data_dir):
    return Snapshot(spread_spark, str(data_dir / "sf0.001"))


def test_fact_orders_scans_and_shuffles_each_input_once(sample):
    plan = final_plan(sample.star().fact_orders)
    assert plan.count("FileScan") == 2
    assert plan.count("Exchange hashpartitioning(order_id") == 2
    assert sum("from_json" in node for node in plan.splitlines()) == 1
    assert "partial_max(" in plan and "partial_sum(" in plan
    assert (
        "ReadSchema: struct<order_id:string,price:string,freight_value:string>" in plan
    )


def test_dim_date_prunes_unused_columns_before_shuffle(sample):
    plan = final_plan(QUERIES["gold_dim_date"](sample.spark, sample.folder))
    (dedup_node,) = (node for node in plan.splitlines() if "partial_max(" in node)
    assert (
        "order_purchase_timestamp" in dedup_node
        and "customer_id" not in dedup_node
        and "approved" not in dedup_node
    )


def test_fact_order_items_needs_no_shuffle(sample):
    assert "Exchange" not in final_plan(
        QUERIES["gold_fact_order_items"](sample.spark, sample.folder)
    )


def test_timestamp_filter_is_pushed_down_to_scan(sample):
    plan = final_plan(
        get_current_orders(filter_messages_before(sample.bronze(), FIRST_LOAD_END))
    )
    assert re.search(r"PushedFilters: \[.*LessThan\(timestamp", plan)


def test_split_by_arrival_avoids_shuffle_above_broadcast_threshold(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    for batch in split_by_arrival(
        Snapshot(session, str(data_dir / "sf0.1")).topic().read(), FIRST_LOAD_END
    ):
        assert "Exchange hashpartitioning" not in final_plan(batch.select("key"))


def test_quality_checks_share_one_column_pruned_scan(sample):
    plan = final_plan(
        run_checks("orders", sample.export("raw_orders"), gate.ORDER_CHECKS)
    )
    assert plan.count("FileScan") == 1 and "order_approved_at" not in plan


def test_top_per_group_applies_limit_before_shuffle(sample):
    top = top_per_group(
        sample.export("raw_order_items"), ["seller_id"], [desc("price")], 10, "rank"
    )
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", final_plan(top)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_splits_skewed_key_across_partitions(spark, how):
    session, num_rows = spark.newSession(), 120_000
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "40",
        "adaptive.advisoryPartitionSizeInBytes": "32k",
        "adaptive.coalescePartitions.minPartitionSize": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5_000).alias("key")
    skewed_df = session.range(num_rows, numPartitions=12).select(
        key, xxhash64("id").alias("value")
    )
    key_counts = skewed_df.groupBy("key").agg(F.count("*").alias("copies"))
    partition_stats = (
        lookup(skewed_df, key_counts, "key", how)
        .groupBy(spark_partition_id())
        .agg(F.count("*"), F.max(struct("*")))
    )
    assert max(count for _, count, _ in partition_stats.collect()) < num_rows / 10
