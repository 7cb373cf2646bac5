"""Scratch storage that survives executor loss.

Intermediate results are written to a per-application subfolder of the shared ``spark.checkpoint.dir``.
The subfolder is deleted when the application exits.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from orderlake.session import default_settings
from orderlake.sources.files import HadoopPath

# Parquet files are split by row group, so small row groups let many tasks read one task's output in parallel.
_ROW_GROUP_BYTES = 8 * 2**20

_application_folders: dict[tuple[str, str], str] = {}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str | None:
    """Return the configured checkpoint directory, if any."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that all executors can access. The path itself is not created."""
    scratch_root = shared_folder(spark)
    if not scratch_root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        scratch_root = tempfile.gettempdir()
    app_id = spark.sparkContext.applicationId
    if (app_id, scratch_root) not in _application_folders:
        _application_folders[app_id, scratch_root] = HadoopPath(
            spark, scratch_root
        ).make_temporary_folder(app_id)
    return f"{_application_folders[app_id, scratch_root]}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to scratch storage and read it back.

    This truncates the lineage, avoids recomputation across branches and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def read_once(rows: DataFrame) -> Iterator[None]:
    """Temporarily persist the DataFrame so that all plans using it share one scan. Useful for sources such as CSV.

    Data is cached on executor disks, like shuffle files, rather than in memory. Blocks on a lost executor are
    recomputed from the source. A DataFrame that is already cached is left unchanged.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield
        return
    # Disable cache compression: choosing an encoding for each string column would cost more than reparsing.
    with default_settings(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        rows.unpersist()
