"""Tests for passing and failing cases of each data quality check type."""

import pytest

from orderlake.quality import gate
from orderlake.quality.checks import (
    InSet,
    NotNull,
    RowCount,
    Unique,
    find_failing_values,
    run_checks,
    summarize_checks,
)
from tests.support.frames import create_df, collect_sorted_rows
from tests.support.messages import order, star

CHECKS = [
    NotNull("id"),
    Unique("id"),
    Unique("status"),
    InSet("status", ("new", "old")),
    RowCount(2, 3),
]
SCHEMA = "id int, status string"
INVALID_ROWS = [
    (1, "new"),
    (1, "New"),
    (1, None),
    (None, "old"),
    (None, "old"),
    (2, None),
]


def collect_check_results(report_df):
    return {
        (row.check_name, row.column_name): (row.unexpected_rows, row.success)
        for row in report_df.collect()
    }


def test_valid_rows_pass_all_checks(spark):
    report_df = run_checks(
        "t", create_df(spark, SCHEMA, [(1, "new"), (2, None), (3, None)]), CHECKS
    )
    assert collect_sorted_rows(summarize_checks(report_df)) == [
        ("overall", 5, 5, 0, True, 0),
        ("t", 5, 5, 0, True, 0),
    ]


def test_invalid_rows_fail_all_checks_and_are_counted(spark):
    assert collect_check_results(
        run_checks("t", create_df(spark, SCHEMA, INVALID_ROWS), CHECKS)
    ) == {
        ("not_null", "id"): (2, False),
        ("unique", "id"): (3, False),
        ("unique", "status"): (2, False),
        ("in_set", "status"): (1, False),
        ("row_count", "table"): (None, False),
    }


def test_empty_table_fails_only_row_count_check(spark):
    results = collect_check_results(
        run_checks("t", create_df(spark, SCHEMA, []), CHECKS)
    )
    assert len(results) == len(CHECKS)
    assert [check for check, (_, success) in results.items() if not success] == [
        ("row_count", "table")
    ]


def test_failing_values_are_reported_with_row_count_and_share(spark):
    failing_values_df = find_failing_values(
        "t", create_df(spark, SCHEMA, INVALID_ROWS), CHECKS
    )
    assert collect_sorted_rows(
        failing_values_df, "check_name", "failing_value", "row_count", "row_share"
    ) == [
        ("in_set", "New", 1, 1 / 6),
        ("not_null", None, 2, 2 / 6),
        ("unique", "1", 3, 3 / 6),
        ("unique", "old", 2, 2 / 6),
    ]


@pytest.mark.parametrize(
    "expected, bounds",
    [(0, (0, 0)), (10, (9, 11)), (15, (14, 16)), (100_000, (90_000, 110_000))],
)
def test_row_count_bounds_are_inclusive_and_within_tolerance(expected, bounds):
    assert RowCount.around(expected) == RowCount(*bounds)


def test_quality_gate_saves_all_results_and_logs_failures(spark, lake, caplog):
    star_schema = star(
        spark, [order("a", "lost")], raw_customers=[{"customer_id": "c1"}]
    )
    report_df = gate.run_gold_checks(
        star_schema.fact_orders, star_schema.dim_customer, RowCount(1), RowCount(1)
    )
    with caplog.at_level("INFO", "orderlake"):
        assert gate.save_report(report_df, lake.check_report) == 2
    assert lake.check_report.read().count() == 10
    assert "Check in_set failed on fact_orders.order_status" in caplog.messages
    assert "Checks, overall: 8 passed, 2 failed" in caplog.messages
