"""Tests for the cuckoo filter and the exact deduplication index built on it."""

import hashlib
from itertools import count, takewhile

from orderlake.llm.exact_dedup import ContentIndex
from orderlake.llm.exact_dedup.cuckoo import CuckooFilter
from orderlake.llm.queries import exact_duplicates
from orderlake.sql_files import statement
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_documents,
    sql_rows,
)
from tests.support.frames import assert_same_rows, create_df, collect_sorted_rows


def digest(text):
    return hashlib.sha256(str(text).encode()).digest()


def collect_duplicate_groups(index):
    return collect_sorted_rows(index.groups(), "doc_id", "keep_id", "group_size")


def load_single_filter(index):
    (row,) = index.filters().collect()
    return CuckooFilter(bytes(row.filter))


def test_filter_reaches_high_load_without_false_negatives_on_overflow():
    cuckoo = CuckooFilter.empty(4_096)
    inserted_keys = list(takewhile(cuckoo.add, map(digest, count())))
    assert len(inserted_keys) > 0.9 * cuckoo.capacity and all(
        key in cuckoo for key in inserted_keys
    )
    assert sum(digest(-number) in cuckoo for number in range(1, 20_000)) < 10

    for key in inserted_keys[::2]:
        cuckoo.remove(key)
    restored = CuckooFilter(bytes(cuckoo))
    assert (
        all(key in restored for key in inserted_keys[1::2])
        and sum(key in restored for key in inserted_keys[::2]) < 3
    )


def test_query_matches_reference_sql(spread_spark, sample):
    expected = sql_rows(statement("exact_duplicates"), sample, "documents")
    assert_same_rows(exact_duplicates(spread_spark, sample).collect(), expected)


def test_handles_edge_case_rows_and_long_texts_with_different_suffixes(
    spread_spark, tmp_path
):
    long_text = "word " * 500_000
    index = ContentIndex(spread_spark, str(tmp_path))
    index.insert(
        make_edge_case_documents(
            spread_spark,
            "a \r\n\x0bwinner",
            " a winner",
            "a\xa0winner",
            long_text + "x",
            long_text + "y",
        )
    )
    expected = [
        (0, 0, 2),
        (1, 0, 2),
        (2, 2, 1),
        (3, 3, 1),
        (4, 4, 2),
        (5, 4, 2),
        *((n, n, 1) for n in range(6, 10)),
    ]
    assert collect_duplicate_groups(index) == expected


def test_inserts_and_deletes_persist_after_reopening_index(spark, tmp_path):
    def open_index():
        assert not spark.catalog.listTables(pattern="indexed_content_*")
        return ContentIndex(spark, str(tmp_path), buckets=1)

    open_index().insert(
        create_df(spark, DOCUMENTS_SCHEMA, [(5, "a"), (6, "a"), (7, "b")])
    )
    open_index().insert(
        create_df(
            spark, DOCUMENTS_SCHEMA, [(1, "a"), (7, "an id that is taken"), (8, "c")]
        )
    )
    assert collect_duplicate_groups(open_index()) == [
        (1, 5, 3),
        (5, 5, 3),
        (6, 5, 3),
        (7, 7, 1),
        (8, 8, 1),
    ]

    open_index().delete(
        create_df(spark, "doc_id int", [(5,), (7,), (7,), (99,), (None,)])
    )
    assert [digest(text) in load_single_filter(open_index()) for text in "abc"] == [
        True,
        False,
        True,
    ]
    open_index().insert(create_df(spark, DOCUMENTS_SCHEMA, [(9, "b"), (10, "b")]))
    assert collect_duplicate_groups(open_index()) == [
        (1, 1, 2),
        (6, 1, 2),
        (8, 8, 1),
        (9, 9, 2),
        (10, 9, 2),
    ]


def test_content_comparison_rejects_filter_false_positive(spark, tmp_path):
    index = ContentIndex(spark, str(tmp_path), buckets=1, initial_capacity=4)
    small_filter = CuckooFilter.empty(4)
    small_filter.add(digest("first"))
    colliding_text = next(
        str(number) for number in count() if digest(number) in small_filter
    )
    index.insert(documents(spark, ["first", colliding_text, colliding_text]))
    assert collect_duplicate_groups(index) == [(0, 0, 1), (1, 1, 2), (2, 1, 2)]
    index.delete(create_df(spark, "doc_id bigint", [(0,)]))
    assert digest(colliding_text) in load_single_filter(index)


def test_rebuilds_filter_from_stored_keys_on_overflow(spark, tmp_path):
    index = ContentIndex(spark, str(tmp_path), buckets=1, initial_capacity=16)
    index.insert(documents(spark, map(str, range(10))))
    assert load_single_filter(index).capacity == 16
    index.insert(documents(spark, [str(number % 300) for number in range(900)]))
    resized = load_single_filter(index)
    assert resized.capacity >= 600 and all(
        digest(number) in resized for number in range(300)
    )
    assert collect_duplicate_groups(index) == [
        (number, number % 300, 3) for number in range(900)
    ]


def test_large_duplicate_group_writes_one_text_per_task(spark, tmp_path):
    ContentIndex(spark, str(tmp_path)).insert(
        spark.range(9_000, numPartitions=3).selectExpr("id doc_id", "'x' text")
    )
    assert spark.read.parquet(f"{tmp_path}/content-*").count() == 3


def test_empty_insert_and_delete_are_noops(spark, tmp_path):
    index = ContentIndex(spark, str(tmp_path))
    index.insert(create_df(spark, DOCUMENTS_SCHEMA, []))
    index.delete(create_df(spark, DOCUMENTS_SCHEMA, []))
    assert collect_duplicate_groups(index) == []


def test_compaction_deduplicates_live_texts_and_keeps_index_usable(
    spread_spark, tmp_path
):
    index = ContentIndex(spread_spark, str(tmp_path))
    index.compact()
    index.insert(
        create_df(
            spread_spark,
            DOCUMENTS_SCHEMA,
            [(1, "stays"), (2, "stays"), (3, "withdrawn"), (4, "returns")],
        )
    )
    index.delete(create_df(spread_spark, "doc_id bigint", [(1,), (3,), (4,)]))
    index.insert(create_df(spread_spark, DOCUMENTS_SCHEMA, [(5, "returns"), (6, None)]))
    groups_before = collect_sorted_rows(index.groups())
    index.compact()
    assert collect_sorted_rows(index.groups()) == groups_before

    unused_dirs = {folder.rpartition("/")[2] for folder in index.unused_folders()}
    content_dir, *other_dirs = sorted(
        path
        for path in tmp_path.iterdir()
        if path.is_dir() and path.name not in unused_dirs
    )
    assert len(other_dirs) == 3
    assert sorted(
        row.text for row in spread_spark.read.parquet(str(content_dir)).collect()
    ) == [b"", b"returns", b"stays"]

    reopened = ContentIndex(spread_spark, str(tmp_path))
    reopened.insert(
        create_df(
            spread_spark, DOCUMENTS_SCHEMA, [(7, "stays"), (8, "withdrawn"), (9, "")]
        )
    )
    assert collect_sorted_rows(reopened.groups(), "doc_id", "keep_id") == [
        (2, 2),
        (5, 5),
        (6, 6),
        (7, 2),
        (8, 8),
        (9, 6),
    ]
