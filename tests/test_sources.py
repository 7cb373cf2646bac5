"""Tests for lake tables, CSV exports, topics and scratch storage."""

import tempfile
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, isnull, lit

from orderlake.schemas import SELLER_COLUMNS, export_schema
from orderlake.session import default_settings, run_concurrently
from orderlake.sources import scratch
from orderlake.sources.exports import CsvExports
from orderlake.sources.files import HadoopPath
from orderlake.sources.tables import Table, UpsertTable
from orderlake.sources.topics import FileTopic
from tests.support.frames import create_df, sort_rows, collect_sorted_rows
from tests.support.messages import RECORDS_SCHEMA, FileTopicProducer, order
from tests.support.snapshots import TEXTS


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


def test_reads_have_snapshot_isolation(spark, table):
    table.overwrite(spark.range(2))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("id", col("id") + 10))
    table.append(spark.range(1))
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]
    assert collect_sorted_rows(Table(spark, table.path).read()) == [(0,), (10,), (11,)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.overwrite(spark.range(2))
    with pytest.raises(PySparkException):
        table.overwrite(
            spark.range(8, numPartitions=4).filter(assert_true(col("id") < 7).isNull())
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_append_with_same_label_is_idempotent(spark, table):
    for label in ("first", "first", "second", None, None):
        table.append(spark.range(1), label)
    assert table.read().count() == 4


def test_append_matches_columns_by_name_and_rejects_unknown_columns(spark, table):
    table.append(create_df(spark, "a int, b string", [(1, "x")]))
    table.append(create_df(spark, "b string, a int", [("y", 2)]))
    with pytest.raises(ValueError, match="holds struct"):
        table.append(create_df(spark, "a int, b string, c int", [(3, "z", 3)]))
    assert collect_sorted_rows(table.read()) == [(1, "x"), (2, "y")]


def test_second_commit_fails_on_concurrent_write(spark, table):
    table.overwrite(spark.range(1))
    with pytest.raises(FileExistsError):
        table.overwrite(
            spark.range(2),
            verify=lambda _: Table(spark, table.path).overwrite(spark.range(3)),
        )
    assert table.read().count() == 3


def test_superseded_directories_are_listed_but_not_removed(spark, table):
    table.overwrite(spark.range(1))
    table.overwrite(spark.range(2))
    (superseded_dir,) = table.unused_folders()
    assert spark.read.parquet(superseded_dir).count() == 1


def test_cleanup_removes_only_superseded_directories_written_by_current_process(
    spark, table
):
    table.overwrite(spark.range(1))
    table.overwrite(spark.range(2))
    superseded_dirs = table.unused_folders()
    previous_run_dir = Path(table.path, "data", "0" * 32)
    previous_run_dir.mkdir()
    assert table.remove_superseded() == superseded_dirs
    assert (
        table.unused_folders() == [str(previous_run_dir)] and table.read().count() == 2
    )


def test_replace_parts_overwrites_or_clears_only_selected_partitions(spark, table):
    table.create(spark.range(0).schema)
    table.replace_parts(
        spark.range(6).withColumn("part", col("id") % 3 - 1), "part", [-1, 0, 1]
    )
    unaffected_files = {file for file in table.read().inputFiles() if "part=1" in file}
    table.replace_parts(spark.range(9, 10).withColumn("part", lit(0)), "part", [-1, 0])
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.sql(table.as_sql()))
        == [(2,), (5,), (9,)]
    )
    assert unaffected_files < set(table.read().inputFiles())


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_upserts_are_merged_and_compacted(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    totals_table = UpsertTable(spark, str(tmp_path), sum_by_key, fan_in=2)
    for n in range(1, 8):
        totals_table.upsert(create_df(spark, "key int, amount bigint", [(n % 2, n)]))
        assert (
            len({Path(file).parent for file in totals_table.read().inputFiles()})
            == n.bit_count()
        )
    assert collect_sorted_rows(totals_table.read()) == [(0, 12), (1, 16)]
    assert collect_sorted_rows(
        totals_table.read(narrow=lambda df: df.filter("key = 1"))
    ) == [(1, 16)]


@pytest.mark.parametrize("line_breaks", [True, False])
def test_edge_case_strings_round_trip_through_csv(spark, tmp_path, line_breaks):
    texts = [
        *TEXTS,
        "01409",
        '"',
        '""',
        "\\",
        '\\"',
        "\r",
        "\n",
        "\t",
        "\0",
        "a\0,",
        " ",
        "\ufeffx",
        "x" * 10**5,
    ]
    texts = [text for text in texts if line_breaks or not set(text) & set("\r\n")]
    rows = [(text, text, "middle", text) for text in texts] + [(None,) * 4]
    exports = CsvExports(spark, str(tmp_path))
    exports.land("raw_sellers", create_df(spark, export_schema("raw_sellers"), rows))
    assert collect_sorted_rows(exports.read("raw_sellers")) == sort_rows(
        [cell or None for cell in row] for row in rows
    )


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_export_columns_are_resolved_by_header(spark, tmp_path, multiline, newline):
    csv_path = tmp_path / "sellers.csv"
    header = ",".join(f'"{name}"' for name in ("unused", *reversed(SELLER_COLUMNS)))
    csv_path.write_text(
        f'{header}\nx,AA,"town, old",01409,s1\ny,,,,s2\n', newline=newline
    )
    sellers_df = CsvExports(
        spark, "nowhere", {"raw_sellers": str(csv_path)}, multiline
    ).read("raw_sellers")
    assert collect_sorted_rows(sellers_df) == [
        ("s1", "01409", "town, old", "AA"),
        ("s2", None, None, None),
    ]
    assert collect_sorted_rows(sellers_df, "seller_state") == [("AA",), (None,)]


def test_malformed_records_fail_on_read_and_are_quarantined_on_ingest(
    spark, lake, tmp_path
):
    malformed_lines = ['s2,01409,"old', 'town",AA', "s3,01409,town,north,AA"]
    (tmp_path / "raw_sellers").write_text(
        "\n".join([",".join(SELLER_COLUMNS), "s1,01409,town,AA", *malformed_lines])
    )
    source_exports = CsvExports(spark, str(tmp_path))
    with pytest.raises(Exception, match="MALFORMED"):
        source_exports.read("raw_sellers").select("seller_id").collect()
    assert lake.exports.land_delivery(source_exports, lake.quarantine_path) == [
        "raw_sellers"
    ]
    assert collect_sorted_rows(lake.export("raw_sellers")) == [
        ("s1", "01409", "town", "AA")
    ]
    assert collect_sorted_rows(lake.quarantine("raw_sellers").read()) == sort_rows(
        zip(malformed_lines)
    )


def test_export_overwrite_is_atomic(spark, lake):
    sellers_df = create_df(spark, export_schema("raw_sellers"), [{"seller_id": "old"}])
    lake.exports.land("raw_sellers", sellers_df)
    version = lake.exports.version("raw_sellers")
    with pytest.raises(PySparkException):
        lake.exports.land(
            "raw_sellers",
            sellers_df.repartition(2).filter(assert_true(isnull("seller_id")).isNull()),
        )
    assert collect_sorted_rows(lake.export("raw_sellers"), "seller_id") == [("old",)]
    lake.exports.land("raw_sellers", sellers_df.limit(0))
    assert (
        lake.export("raw_sellers").collect() == []
        and lake.exports.version("raw_sellers") != version
    )


def test_large_export_is_read_in_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "raw_sellers").write_text(
        ",".join(SELLER_COLUMNS) + "\ns,01409,town,AA" * 500
    )
    sellers_df = CsvExports(session, str(tmp_path)).read("raw_sellers")
    assert sellers_df.rdd.getNumPartitions() > 5 and sellers_df.count() == 500


def test_file_topic_partitions_by_key_with_increasing_offsets(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path / "topic"))
    records_df = create_df(
        spark,
        RECORDS_SCHEMA,
        [("t", f"k{n % 5}".encode(), bytes([n]), n) for n in range(20)],
    )
    topic.publish(records_df)
    topic.publish(records_df)
    assert collect_sorted_rows(topic.read(), "offset", "value") == [
        (offset, bytes([offset % 20])) for offset in range(40)
    ]
    assert topic.read().select("key", "partition").distinct().count() == 5


@pytest.mark.parametrize("limit, sizes", [(100, [2, 4, 4]), (2, [2] * 5)])
def test_single_file_topic_streams_in_bounded_micro_batches(lake, limit, sizes):
    topic = lake.topic("orders")
    FileTopicProducer(topic)(*(order(f"o{number}") for number in range(10)))
    batches = []
    stream_df = topic.in_batches(3, limit).stream()
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(batch_df.collect())
    )
    writer.option("checkpointLocation", lake.bronze_progress_path).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert sorted(map(len, batches)) == sizes
    assert sort_rows(row for batch in batches for row in batch) == collect_sorted_rows(
        topic.read()
    )


def test_scratch_storage_uses_shared_checkpoint_directory(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_shared_directory_is_optional_only_in_local_mode(spark, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: None)
    assert tempfile.gettempdir() in scratch.scratch_path(spark, "rows")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(spark, "rows")


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    file = HadoopPath(spark, str(tmp_path / "file"))
    file.create_text("first")
    with pytest.raises(FileExistsError):
        file.create_text("second")
    assert file.read_text() == "first"


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    assert run_concurrently(spark, [spark.range(2).count, spark.range(1).count]) == [
        2,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_default_settings_respect_session_config_and_are_reverted_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "99", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None
