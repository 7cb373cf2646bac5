"""Multi-stage pipelines, each with a single entry point for a scheduler."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from orderlake.lake import Lake
from orderlake.operators.joins import lookup
from orderlake.plans.gold import StarSchema
from orderlake.plans.replay import (
    build_order_records,
    replayable_orders,
    replay_exports,
)
from orderlake.plans.silver_store import RefreshCounts, build_silver, refresh_silver
from orderlake.quality import gate
from orderlake.quality.checks import RowCount
from orderlake.schemas import ITEM_TOPIC, ORDER_TOPIC
from orderlake.sources.scratch import materialize, read_once
from orderlake.sources.topics import Topic
from orderlake.streaming.ingest import BronzeIngest
from orderlake.warehouse.definitions import DIM_CUSTOMER, FACT_ORDERS
from orderlake.warehouse.load import StarLoad
from orderlake.warehouse.targets import Warehouse

log = logging.getLogger(__name__)

MAX_RETRIES = 1
RETRY_WAIT_SECONDS = 300.0


class InputSource(Protocol):
    """Source of raw data for a run: a :class:`~orderlake.lake.Lake` or a snapshot."""

    def bronze(self) -> DataFrame: ...

    def export(self, name: str) -> DataFrame: ...


class QualityGateError(RuntimeError):
    """Raised when the rows to be published fail the quality gate."""


@dataclass
class Task:
    """Result of one pipeline stage. ``state`` is ``succeeded``, ``failed`` or ``skipped``."""

    number: int
    name: str
    state: str = "skipped"
    attempts: int = 0
    rows_written: int | None = None
    failed_checks: int | None = None


class DailyRun:
    """Rebuild silver, validate the gold rows derived from it, and publish them only if every check passes.

    With ``set_aside``, rows that would fail a check are quarantined first, so that a few invalid rows don't block
    the load. ``size`` is the row count check applied to both validated tables.
    """

    def __init__(
        self,
        inputs: InputSource,
        lake: Lake,
        warehouse: Warehouse | None = None,
        size: RowCount = gate.DEFAULT_ROW_COUNT_CHECK,
        set_aside: bool = False,
    ) -> None:
        self._inputs = inputs
        self._lake = lake
        self._warehouse = warehouse or lake.warehouse
        self._size = size
        self._set_aside = set_aside
        self._load: StarLoad | None = None

    def run(
        self, max_retries: int = MAX_RETRIES, retry_wait: float = RETRY_WAIT_SECONDS
    ) -> list[Task]:
        """Run the three stages, retrying failures after a delay. If a stage exhausts its retries, skip the rest."""
        stages = {"silver": self._silver, "quality": self._quality, "gold": self._gold}
        tasks = [Task(number, name) for number, name in enumerate(stages, start=1)]
        for task in tasks:
            while not _run_with_retries(task, stages[task.name]):
                if task.attempts > max_retries:
                    return tasks
                time.sleep(retry_wait)
        return tasks

    def _silver(self, task: Task) -> None:
        task.rows_written = build_silver(
            self._inputs.bronze(), self._lake.silver_path, whole=True
        ).orders
        self._load = None

    def _quality(self, task: Task) -> None:
        """Run the quality gate. Retries reuse the first attempt's load, since silver has not changed."""
        if self._load is None:
            star = StarSchema(self._lake.silver(), self._inputs.export)
            rules = gate.quarantine_rules() if self._set_aside else None
            self._load = StarLoad(
                star, self._warehouse, self._lake.quarantine_path, rules=rules
            )
        load = self._load
        if self._set_aside:
            load.set_aside()
        report = gate.run_gold_checks(
            load.accepted(FACT_ORDERS),
            load.accepted(DIM_CUSTOMER),
            self._size,
            self._size,
        )
        task.failed_checks = gate.save_report(report, self._lake.check_report)
        if task.failed_checks:
            raise QualityGateError(
                f"{task.failed_checks} checks failed; see {self._lake.check_report.path}"
            )

    def _gold(self, task: Task) -> None:
        task.rows_written = sum(self._load.publish().values())


def backfill(
    lake: Lake, warehouse: Warehouse | None = None, strict: bool = False
) -> dict[str, int]:
    """Load the landed exports through the topics, bronze and silver into the warehouse, bypassing the quality gate.

    A rerun replays the orders again but produces the same final rows. Returns the number of rows written per table.
    """
    order_topic = lake.topic(ORDER_TOPIC)
    # The order lines are reused by the item topic, the order totals and the order line fact table.
    with read_once(lake.export("raw_order_items")):
        replay_exports(lake.export, order_topic, lake.topic(ITEM_TOPIC), strict)
        bronze = BronzeIngest(
            order_topic, lake.bronze_path, lake.bronze_progress_path
        ).catch_up()
        build_silver(bronze, lake.silver_path, whole=True)
        return StarLoad(
            lake.star(), warehouse or lake.warehouse, lake.quarantine_path
        ).publish()


def backfill_missing_orders(
    lake: Lake, topic: Topic, exported_orders: DataFrame
) -> DataFrame:
    """Backfill exported orders missing from silver via the topic and bronze. Returns the republished rows.

    Silver first catches up with the topic, so that an in-flight order is not overwritten by stale state from the
    export. A rerun publishes nothing.
    """

    def ingest_and_refresh() -> RefreshCounts:
        BronzeIngest(topic, lake.bronze_path, lake.bronze_progress_path).catch_up()
        return refresh_silver(lake.spark, lake.bronze_path, lake.silver_path)

    ingest_and_refresh()
    valid_orders = replayable_orders(exported_orders).dropna(
        subset=["order_id", "customer_id"]
    )
    missing_orders = materialize(
        lookup(valid_orders, lake.silver().select("order_id"), "order_id", "left_anti")
    )
    sent_count = missing_orders.count()
    recovered_count = 0
    if sent_count:
        topic.publish(build_order_records(missing_orders))
        recovered_count = ingest_and_refresh().inserted
    log.info("Sent %d messages and recovered %d orders", sent_count, recovered_count)
    return missing_orders


def _run_with_retries(task: Task, stage: Callable[[Task], None]) -> bool:
    task.attempts += 1
    try:
        stage(task)
    except Exception as error:
        task.state = "failed"
        is_unexpected = not isinstance(error, QualityGateError)
        log.error(
            "Task %s failed on attempt %d: %s",
            task.name,
            task.attempts,
            error,
            exc_info=is_unexpected,
        )
    else:
        task.state = "succeeded"
    return task.state == "succeeded"
