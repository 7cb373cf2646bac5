"""Registry of queries by name. Each takes a SparkSession and a snapshot directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlake.models import queries as models
from orderlake.plans import queries as layers
from orderlake.quality import queries as quality
from orderlake.reports import queries as reports
from orderlake.streaming import queries as streams
from orderlake.warehouse import queries as warehouse

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (layers, warehouse, quality, streams, reports, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
