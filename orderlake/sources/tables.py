"""Parquet tables with atomic commits.

Each write goes to a new directory under ``data/`` and becomes visible when a numbered manifest listing the
table's directories is added to ``commits/``. Readers therefore always see a consistent snapshot, a job can
read the table it is overwriting, and a failed write needs no rollback. Concurrent writers to the same table
are not supported.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if
from pyspark.sql.types import StructType

from orderlake.operators.frames import create_literal_df
from orderlake.sources.files import HadoopPath, MetadataLog


class _DataFolder(NamedTuple):
    name: str
    times_combined: int = 0


class _Commit(NamedTuple):
    number: int
    label: str | None
    schema: StructType
    folders: list[_DataFolder]


_EMPTY_COMMIT = _Commit(0, None, StructType(), [])


class StagedWrite(NamedTuple):
    """Written but uncommitted rows. ``folder`` holds the selected rows and can be passed to :meth:`Table.publish`."""

    folder: str
    chosen_count: int
    chosen: DataFrame
    others: DataFrame


class Table:
    """A table with atomic appends and overwrites.

    A write can have a ``label``, such as a load ID or batch ID. A write with the same label as the latest
    commit is a no-op, which makes retrying a load or micro-batch idempotent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._seen = _EMPTY_COMMIT

    def exists(self) -> bool:
        return self._latest().number > 0

    def last_written_as(self, label: str | None) -> bool:
        """Return whether the latest commit has this label."""
        return label is not None and self._latest().label == label

    def create(self, schema: StructType) -> bool:
        """Create an empty table if it does not exist, and return whether it was created."""
        if self.exists():
            return False
        self._commit(_EMPTY_COMMIT, None, schema, [])
        return True

    def read(self) -> DataFrame:
        """Return the current snapshot, which is unaffected by later writes."""
        commit = self._existing()
        return self._scan(commit.schema, commit.folders)

    def as_sql(self) -> str:
        """Return a Spark SQL query that reads the current snapshot without depending on this library."""
        commit = self._existing()
        columns = ", ".join(f"`{name}`" for name in commit.schema.names)
        paths = [
            self._data(folder.name).qualified().replace("`", "``")
            for folder in commit.folders
        ]
        nulls = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in commit.schema
        )
        return (
            " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{p}`" for p in paths)
            or f"SELECT {nulls} LIMIT 0"
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories from earlier versions and from failed or in-progress writes."""
        referenced = {
            folder.name.partition("/")[0] for folder in self._latest().folders
        }
        return [
            f"{self.path}/data/{name}"
            for name in self._data("").names()
            if name not in referenced
        ]

    def remove_superseded(self) -> list[str]:
        """Delete the unreferenced directories written by this process and return their paths.

        Readers still using them will fail. Directories from earlier runs are never deleted here;
        :meth:`unused_folders` lists them for external cleanup.
        """
        return [
            path
            for path in self.unused_folders()
            if HadoopPath(self.spark, path).remove_if_own()
        ]

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append rows, matching columns by name. Existing files are not rewritten."""
        if not self.last_written_as(label):
            commit = self._latest()
            schema = commit.schema or rows.schema
            self._commit(
                commit,
                label,
                schema,
                [*commit.folders, _DataFolder(self._write(rows, schema))],
            )

    def overwrite(
        self,
        rows: DataFrame,
        label: str | None = None,
        partition_by: Sequence[str] = (),
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table. ``verify`` receives the written data before the commit and can raise to abort it."""
        if not self.last_written_as(label):
            commit = self._latest()
            schema = commit.schema or rows.schema
            folders = [_DataFolder(self._write(rows, schema, partition_by))]
            if verify:
                verify(self._scan(schema, folders))
            self._commit(commit, label, schema, folders)

    def replace_parts(
        self,
        rows: DataFrame,
        partition_col: str,
        values: Iterable[int],
        label: str | None = None,
    ) -> None:
        """Overwrite the partitions listed in ``values``. ``rows`` must have ``partition_col`` as an extra column."""
        if not self.last_written_as(label):
            commit = self._existing()
            partitions = {f"{partition_col}={value}" for value in values}
            name = self._write(
                rows,
                StructType([*commit.schema, rows.schema[partition_col]]),
                [partition_col],
            )
            retained = [
                folder
                for folder in commit.folders
                if folder.name.partition("/")[2] not in partitions
            ]
            written = [
                _DataFolder(f"{name}/{entry}")
                for entry in self._data(name).names()
                if entry in partitions
            ]
            self._commit(commit, label, commit.schema, retained + written)

    def stage(
        self, rows: DataFrame, condition: Column, label: str | None = None
    ) -> StagedWrite:
        """Write rows without committing, partitioned by ``condition``, and count the matches during the write.

        Retrying with the latest label returns the previously staged data, provided that write completed and its
        directory still exists.
        """
        staging_log = MetadataLog(self.spark, f"{self.path}/staged")
        metadata = staging_log.latest() if label else {}
        if not (
            metadata
            and metadata["label"] == label
            and self._data(metadata["folder"]).exists()
        ):
            observation = Observation()
            flagged_df = rows.withColumn("chosen", condition).observe(
                observation, count_if("chosen").alias("chosen")
            )
            name = self._write(flagged_df, flagged_df.schema, ["chosen"])
            metadata = {
                "label": label,
                "folder": name,
                "chosen": observation.get["chosen"],
            }
            if label:
                staging_log.add(metadata)
        folders = [
            _DataFolder(f"{metadata['folder']}/chosen={value}")
            for value in ("true", "false")
        ]
        splits = [
            self._scan(
                rows.schema, [folder] if self._data(folder.name).exists() else []
            )
            for folder in folders
        ]
        return StagedWrite(folders[0].name, metadata["chosen"], *splits)

    def publish(self, staged_dir: str, label: str | None = None) -> None:
        """Commit a staged directory, replacing the table's contents."""
        commit = self._existing()
        self._commit(
            commit,
            label,
            commit.schema,
            [_DataFolder(staged_dir)] if self._data(staged_dir).exists() else [],
        )

    def _write(
        self, rows: DataFrame, schema: StructType, partition_by: Sequence[str] = ()
    ) -> str:
        actual, expected = (
            {field.name: field.dataType for field in fields}
            for fields in (rows.schema, schema)
        )
        if actual != expected:
            raise ValueError(
                f"{self.path} holds {schema.simpleString()}, not {rows.schema.simpleString()}"
            )
        name = uuid.uuid4().hex
        self._data(name).make_own_folder()
        rows.select(*schema.names).write.mode("append").partitionBy(
            *partition_by
        ).parquet(f"{self.path}/data/{name}")
        return name

    def _data(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/data/{name}")

    def _scan(self, schema: StructType, folders: Sequence[_DataFolder]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], schema)
        paths = [f"{self.path}/data/{folder.name}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def _commit(
        self,
        previous: _Commit,
        label: str | None,
        schema: StructType,
        folders: list[_DataFolder],
    ) -> None:
        manifest = {"label": label, "schema": schema.jsonValue(), "folders": folders}
        self._commit_file(previous.number + 1).create_text(json.dumps(manifest))
        self._seen = _Commit(previous.number + 1, label, schema, folders)

    def _commit_file(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/commits/{version:010d}.json")

    def _latest(self) -> _Commit:
        if self._commit_file(self._seen.number + 1).exists():
            names = HadoopPath(self.spark, f"{self.path}/commits").names()
            version = max(
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            )
            manifest = json.loads(self._commit_file(version).read_text())
            folders = [_DataFolder(*folder) for folder in manifest["folders"]]
            self._seen = _Commit(
                version,
                manifest["label"],
                StructType.fromJson(manifest["schema"]),
                folders,
            )
        return self._seen

    def _existing(self) -> _Commit:
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.path}")
        return self._seen


def keep_all(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged. Use as the merge function of an append-only :class:`UpsertTable`."""
    return rows


class UpsertTable(Table):
    """A merge-on-read table for frequent small upserts, whose cost scales with batch size rather than table size.

    ``merge_fn`` reduces rows to one per key, for example by taking the latest or summing. Its result must not
    depend on which subsets are merged first. An upsert writes only its own rows, which are merged at read time.
    To limit the directory count, every ``fan_in`` directories at one level are compacted into one at the next.
    Files are sorted by ``sort_by`` so that filters on that column can skip most pages using Parquet statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
        sort_by: str | None = None,
    ) -> None:
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        super().__init__(spark, path)
        self._combine = merge_fn
        self._fan_in = fan_in
        self._sort_by = sort_by

    def read(self, narrow: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Return one row per key. ``narrow`` filters before the merge and must keep or drop all rows of a key."""
        commit = self._existing()
        df = self._scan(commit.schema, commit.folders)
        df = narrow(df) if narrow else df
        return self._combine(df) if len(commit.folders) > 1 else df

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Upsert rows into the table. The input must have at most one row per key."""
        if self.last_written_as(label):
            return
        commit = self._latest()
        schema = commit.schema or rows.schema
        folders_per_level = Counter(folder.times_combined for folder in commit.folders)
        level = 0
        while folders_per_level[level] >= self._fan_in - 1:
            level += 1
        to_compact = [
            folder for folder in commit.folders if folder.times_combined < level
        ]
        if to_compact:
            rows = self._combine(rows.unionByName(self._scan(schema, to_compact)))
        if self._sort_by:
            rows = rows.sortWithinPartitions(self._sort_by)
        retained = [folder for folder in commit.folders if folder not in to_compact]
        self._commit(
            commit,
            label,
            schema,
            [*retained, _DataFolder(self._write(rows, schema), level)],
        )
