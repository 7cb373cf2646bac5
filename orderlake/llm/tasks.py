"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded slices of text."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import orderlake
from orderlake.sources.files import HadoopPath
from orderlake.sources.scratch import scratch_path

# Intermediate arrays use tens of bytes per byte of text. This slice size keeps them close to the CPU cache size.
SLICE_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 64

# Spark's default 10,000-row batches are held in several copies, off-heap and in Python, with no throughput benefit.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * SLICE_BYTES

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]

_prepared_applications: set[str] = set()
_prepare_lock = Lock()


def map_columns(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield each output batch's columns in schema order."""
    prepare_workers(df.sparkSession)
    output_schema = arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (_batch(columns, output_schema) for columns in func(batches)),
        schema,
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each partition, streamed in and out as tuples."""

    def map_partition(batches: Batches) -> Iterator[Columns]:
        buffer, buffer_size = [], 0
        for row in func(_iter_tuples(batches)):
            buffer.append(row)
            buffer_size += _ROW_OVERHEAD_BYTES + sum(
                len(value) for value in row if isinstance(value, (str, bytes))
            )
            if buffer_size >= SLICE_BYTES:
                yield list(zip(*buffer))
                buffer, buffer_size = [], 0
        if buffer:
            yield list(zip(*buffer))

    return map_columns(df, map_partition, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], Columns], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps each text to a struct. Only the text is sent to Python, and it is not sent back."""
    prepare_workers(spark)
    fields = arrow_schema(schema)

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            _batch(func(texts[start:stop]), fields).to_struct_array()
            for start, stop in _slice_bounds(texts)
        ]
        return pa.chunked_array(chunks, pa.struct(fields)).combine_chunks()

    return arrow_udf(apply, StructType.fromDDL(schema))


def text_slices(batches: Batches) -> Batches:
    """Split batches at row boundaries into slices with about :data:`SLICE_BYTES` in the ``text`` column."""
    for batch in batches:
        for start, stop in _slice_bounds(batch["text"]):
            yield batch[start:stop]


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on the Python workers, and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    app_id = spark.sparkContext.applicationId
    package_dir = Path(orderlake.__file__).parent
    with _prepare_lock:
        if app_id in _prepared_applications or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        path = f"{scratch_path(spark, package_dir.name)}.zip"
        HadoopPath(spark, path).create(buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _prepared_applications.add(app_id)


def _slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1))
    return pairwise([*starts.tolist(), len(texts)])


def _iter_tuples(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        step = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )


def _batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
