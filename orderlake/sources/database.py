"""Relational database access over JDBC."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.scratch import is_local

SETTINGS_PREFIX = "spark.orderlake.jdbc."


@dataclass(frozen=True)
class Database:
    """A JDBC database client. ``properties`` are Spark's JDBC options, such as ``user`` and ``password``.

    Each executor-side read or write uses at most ``connections`` concurrent connections.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_reader: int = 250_000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Create a client from the session's ``spark.orderlake.jdbc.*`` settings, or return None if no URL is set."""
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            return None
        url = settings.pop("url")
        connections = int(settings.pop("connections", cls.connections))
        return cls(spark, url, settings, connections)

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def execute(self, *statements: str) -> int:
        """Execute the statements in a single transaction and return the number of affected rows."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as cursor:
            connection.setAutoCommit(False)
            try:
                affected_rows = sum(map(cursor.executeLargeUpdate, statements))
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
        return affected_rows

    def table_names(self) -> list[str]:
        """Return the sorted, lowercase names of the tables in the connection's schema."""
        names = []
        with self._connect() as connection:
            with closing(
                connection.getMetaData().getTables(
                    None, connection.getSchema(), "%", None
                )
            ) as result_set:
                while result_set.next():
                    if result_set.getString("TABLE_TYPE") == "TABLE":
                        names.append(result_set.getString("TABLE_NAME").lower())
        return sorted(names)

    def read(self, table: str, columns: Sequence[str], key: str) -> DataFrame:
        """Read the given columns of a table. Large tables are read in parallel, range-partitioned on ``key``."""
        options = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        df = self.spark.read.jdbc(
            self.url, table, predicates=self._key_ranges(table, key), properties=options
        )
        return df.toDF(*(name.lower() for name in df.columns)).select(*columns)

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[str]:
        """Write the DataFrame to a new staging table in parallel, yield the table name, and drop it on exit.

        A task that is lost after committing is retried, so the table may contain duplicate rows.
        """
        options = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.properties,
        }
        with self.work_table() as staging_table:
            df.write.jdbc(
                self.url, staging_table, mode="errorifexists", properties=options
            )
            yield staging_table

    @contextmanager
    def work_table(self) -> Iterator[str]:
        """Yield a unique staging table name, and drop the table on exit if it was created."""
        staging_table = f"stage_{uuid.uuid4().hex}"
        try:
            yield staging_table
        finally:
            if staging_table in self.table_names():
                self.execute(f"DROP TABLE {staging_table}")

    def _key_ranges(self, table: str, key: str) -> list[str]:
        """Build JDBC partition predicates. One index scan samples the key every ``rows_per_reader`` rows."""
        numbered_sql = f"SELECT {key}, ROW_NUMBER() OVER () AS place FROM (SELECT {key} FROM {table} ORDER BY {key}) AS k"
        sample_sql = f"SELECT {key} FROM ({numbered_sql}) AS n WHERE MOD(place, {self.rows_per_reader}) = 0"
        samples = self._values(f"{sample_sql} ORDER BY {key}")
        num_partitions = min(self.connections, len(samples))
        if num_partitions < 2:
            return ["1 = 1"]
        bounds = [
            _sql_literal(samples[len(samples) * i // num_partitions - 1])
            for i in range(1, num_partitions)
        ]
        inner_predicates = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        return [f"{key} < {bounds[0]}", *inner_predicates, f"{key} >= {bounds[-1]}"]

    def _values(self, query: str) -> list[object]:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as cursor:
            result_set = cursor.executeQuery(query)
            return [result_set.getObject(1) for _ in iter(result_set.next, False)]

    def _connect(self) -> "closing[JavaObject]":
        jvm = self.spark._jvm
        if "driver" in self.properties:
            # Drivers loaded with --jars or --packages are not visible to java.sql until Spark registers them.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.properties["driver"]
            )
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(jvm.java.sql.DriverManager.getConnection(self.url, properties))


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database, dropped on exit. It opens no port, so only this JVM can access it."""
    if not is_local(spark):
        raise RuntimeError(
            f"Executors cannot reach an embedded database: set {SETTINGS_PREFIX}url."
        )
    jvm = spark._jvm
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")


def _sql_literal(value: object) -> str:
    return (
        str(value)
        if isinstance(value, int)
        else "'" + str(value).replace("'", "''") + "'"
    )
