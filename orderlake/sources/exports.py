"""Read the shop's CSV exports and ingest them into the lake's landing zone."""

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if, isnull

from orderlake.functions.values import empty_to_null
from orderlake.schemas import (
    EXPORT_SCHEMAS,
    EXTRACT_SCHEMAS,
    export_schema,
    string_schema,
)
from orderlake.session import run_concurrently
from orderlake.sources.files import HadoopPath, MetadataLog
from orderlake.sources.scratch import materialize
from orderlake.sources.tables import Table

log = logging.getLogger(__name__)

# Reads an export or extract by name.
ExportReader = Callable[[str], DataFrame]

# RFC 4180 format: a header row, quotes escaped by doubling, and leading and trailing whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Characters that require multiline parsing. NUL is included because the parser treats it as end of input.
_LINE_TERMINATOR_PATTERN = r"[\r\n\x00]"
_CORRUPT_RECORD_COLUMN = "_broken_record"


def empty_cells_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, since CSV cannot distinguish the two."""
    return df.withColumns(
        {name: empty_to_null(name) for name, dtype in df.dtypes if dtype == "string"}
    )


@dataclass(frozen=True)
class CsvExports:
    """CSV exports with headers, by default at ``<folder>/<export name>``, which may be a file or a folder of files.

    ``paths`` overrides the location of individual exports. Large files are splittable only if no field contains
    a line break. Set ``multiline`` if one does; this is detected automatically for exports written by :meth:`land`.
    Each landed version of an export has its own subfolder, and a metadata log tracks the current one.
    """

    spark: SparkSession
    folder: str
    paths: Mapping[str, str] = field(default_factory=dict)
    multiline: bool = False

    def names(self) -> list[str]:
        """Return the names of the available exports and extracts."""
        return [
            name
            for name in EXPORT_SCHEMAS | EXTRACT_SCHEMAS
            if HadoopPath(self.spark, self._path(name)).exists()
        ]

    def version(self, name: str) -> tuple[str, int]:
        """Return a (path, modification time) pair that changes when the export is replaced."""
        _, path = self._source(name)
        return path, HadoopPath(self.spark, path).modified()

    def read(self, name: str) -> DataFrame:
        """Read an export's declared columns by header name. Types are not inferred, so zip codes keep leading zeros.

        A record with more or fewer fields than the header fails the read; :meth:`land_delivery` quarantines those.
        """
        reader, path = self._source(name)
        return _cast_to_export_schema(reader.csv(path, mode="FAILFAST"), name)

    def land(self, name: str, df: DataFrame) -> None:
        """Atomically replace the named export. Readers see the previous version until the write completes."""
        columns = export_schema(name).names
        has_line_terminator = concat_ws("", *columns).rlike(_LINE_TERMINATOR_PATTERN)
        observation = Observation()
        observed_df = df.select(*columns).observe(
            observation, count_if(has_line_terminator).alias("spoilt_lines")
        )
        subfolder = f"landing-{uuid.uuid4().hex}"
        observed_df.write.options(**_CSV_OPTIONS).csv(f"{self._path(name)}/{subfolder}")
        self._landings(name).add(
            {"subfolder": subfolder, "multiline": bool(observation.get["spoilt_lines"])}
        )

    def land_all(self, read_export: ExportReader, names: Iterable[str]) -> None:
        """Land the named exports concurrently."""
        run_concurrently(
            self.spark, [partial(self.land, name, read_export(name)) for name in names]
        )

    def land_delivery(self, source: "CsvExports", quarantine_path: str) -> list[str]:
        """Land all exports from ``source``, replacing any existing versions, and return their names.

        Malformed records are written as raw text to a quarantine table named after the export.
        """
        names = source.names()
        run_concurrently(
            self.spark,
            [
                partial(self._land_sound_records, source, name, quarantine_path)
                for name in names
            ],
        )
        return names

    def _land_sound_records(
        self, source: "CsvExports", name: str, quarantine_path: str
    ) -> None:
        reader, path = source._source(name)
        schema = string_schema(*reader.csv(path).columns, _CORRUPT_RECORD_COLUMN)
        parsed_df = materialize(
            reader.csv(
                path,
                schema,
                mode="PERMISSIVE",
                columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
            )
        )
        quarantine = Table(self.spark, f"{quarantine_path}/{name}")
        quarantine.overwrite(
            parsed_df.select(col(_CORRUPT_RECORD_COLUMN).alias("record")).dropna()
        )
        self.land(
            name,
            _cast_to_export_schema(
                parsed_df.filter(isnull(_CORRUPT_RECORD_COLUMN)), name
            ),
        )
        log.info(
            "Landed %s, with %d broken records set aside",
            name,
            quarantine.read().count(),
        )

    def _source(self, name: str) -> tuple[DataFrameReader, str]:
        """Return the export's reader and current path. Column pruning is off so Spark detects wrong field counts."""
        landing = self._landings(name).latest()
        multiline = landing.get("multiline", self.multiline)
        reader = self.spark.read.options(
            **_CSV_OPTIONS,
            multiLine=multiline,
            enforceSchema=False,
            columnPruning=False,
        )
        return reader, (
            f"{self._path(name)}/{landing['subfolder']}"
            if landing
            else self._path(name)
        )

    def _path(self, name: str) -> str:
        return self.paths.get(name, f"{self.folder}/{name}")

    def _landings(self, name: str) -> MetadataLog:
        return MetadataLog(self.spark, f"{self._path(name)}/_landings")


def _cast_to_export_schema(df: DataFrame, name: str) -> DataFrame:
    return empty_cells_to_null(
        df.select(
            *(df[field.name].cast(field.dataType) for field in export_schema(name))
        )
    )
