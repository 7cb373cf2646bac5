"""Test that every deterministic query matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from orderlake import sql_files
from orderlake.catalog import QUERIES

QUERIES_WITH_SQL = sorted(QUERIES.keys() & set(sql_files.names()))
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - set(QUERIES_WITH_SQL))

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "CollectLimit",
)


@pytest.fixture(scope="module")
def cases(spark, spread_spark, data_dir, odd_snapshot, empty_snapshot):
    return {
        "sample": (spark, str(data_dir / "sf0.01")),
        "odd": (spread_spark, odd_snapshot),
        "empty": (spark.newSession(), empty_snapshot),
    }


@pytest.fixture(scope="module")
def written_plans(spark):
    """Capture the plan of every Parquet write in the main session, so materialized intermediates are covered too."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        if writer._spark is spark:
            plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


def get_physical_plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture(scope="module", params=QUERIES_WITH_SQL)
def runs(request, cases, written_plans):
    """Yield the query name and a future per case. Cases run concurrently because planning dominates their runtime."""
    written_plans.clear()

    def run_query(session, snapshot):
        result = QUERIES[request.param](session, snapshot)
        return (
            result.columns,
            result.collect(),
            "\n".join([*written_plans, get_physical_plan(result)]),
        )

    with ThreadPoolExecutor() as pool:
        yield request.param, {
            case: pool.submit(run_query, *args) for case, args in cases.items()
        }


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_tables(
    spark, empty_snapshot, name
):
    assert QUERIES[name](spark, empty_snapshot).collect() == []
