"""Quality gate: the ten checks that gold must pass before it is published."""

import logging
from collections import Counter

from pyspark.sql import Column, DataFrame

from orderlake.operators.frames import union_all
from orderlake.quality.checks import (
    InSet,
    NotNull,
    RowCount,
    Unique,
    find_failing_values,
    run_checks,
)
from orderlake.schemas import ORDER_STATUSES
from orderlake.sources.exports import ExportReader
from orderlake.sources.tables import Table

log = logging.getLogger(__name__)

KNOWN_STATUS_CHECK = InSet("order_status", ORDER_STATUSES)
PURCHASE_TIME_CHECK = NotNull("order_purchase_timestamp")
CUSTOMER_STATE_CHECK = NotNull("customer_state")

ORDER_CHECKS = (
    NotNull("order_id"),
    NotNull("customer_id"),
    PURCHASE_TIME_CHECK,
    Unique("order_id"),
    KNOWN_STATUS_CHECK,
)
CUSTOMER_CHECKS = (NotNull("customer_id"), CUSTOMER_STATE_CHECK, Unique("customer_id"))

# Expected row count range for both tables, unless a run overrides it.
DEFAULT_ROW_COUNT_CHECK = RowCount(90_000, 110_000)


def run_gold_checks(
    fact_orders: DataFrame,
    dim_customer: DataFrame,
    order_count_check: RowCount = DEFAULT_ROW_COUNT_CHECK,
    customer_count_check: RowCount = DEFAULT_ROW_COUNT_CHECK,
) -> DataFrame:
    """Return the results of six checks on the order fact table and four on the customer dimension."""
    order_report = run_checks(
        "fact_orders", fact_orders, [*ORDER_CHECKS, order_count_check]
    )
    return order_report.unionByName(
        run_checks(
            "dim_customer", dim_customer, [*CUSTOMER_CHECKS, customer_count_check]
        )
    )


def save_report(report: DataFrame, table: Table) -> int:
    """Evaluate the report, persist and log its results, and return the number of failed checks."""
    table.overwrite(report)
    passed = Counter()
    failed = Counter()
    for result in table.read().collect():
        (passed if result.success else failed).update([result.table_name, "overall"])
        if not result.success:
            log.warning(
                "Check %s failed on %s.%s",
                result.check_name,
                result.table_name,
                result.column_name,
            )
    for scope in sorted(passed | failed):
        log.info(
            "Checks, %s: %d passed, %d failed", scope, passed[scope], failed[scope]
        )
    return failed["overall"]


def find_failing_export_values(read_export: ExportReader) -> DataFrame:
    """Find values in the order and customer exports that fail a row-level check, so they can be fixed at the source."""
    suites = {"raw_orders": ORDER_CHECKS, "raw_customers": CUSTOMER_CHECKS}
    return union_all(
        find_failing_values(name, read_export(name), checks)
        for name, checks in suites.items()
    )


def quarantine_rules() -> dict[str, dict[str, Column]]:
    """Return the conditions a load uses to quarantine rows that would fail a check, keyed by table and reason."""
    return {
        "dim_customer": {"no_state": CUSTOMER_STATE_CHECK.is_broken()},
        "fact_orders": {
            "no_purchase_time": PURCHASE_TIME_CHECK.is_broken(),
            "bad_status": KNOWN_STATUS_CHECK.is_broken(),
        },
    }
