"""JDBC access to the serving table that dashboards read."""

import math
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from stockcast.schemas import AMOUNT_TYPES, KPI_COLUMNS, KPI_KEY, TEXT_LENGTHS

OPTION_PREFIX = "spark.stockcast.serving."
URL_OPTION = f"{OPTION_PREFIX}url"
INDEXED_COLUMNS = ("country", "tier")
_TABLE_NAME = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", re.ASCII)
# The SQLSTATE that Derby raises on a successful database shutdown.
_DERBY_SHUTDOWN_SQLSTATE = "08006"


@dataclass(frozen=True)
class ServingTable:
    """A KPI table in a database, keyed by product and day. ``properties`` holds the credentials."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    name: str = "oos_kpis"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    rows_per_read: int = 50_000

    def __post_init__(self) -> None:
        if not _TABLE_NAME.fullmatch(self.name):
            raise ValueError(f"not a plain table name: {self.name!r}")

    def reload(self, df: DataFrame) -> int:
        """Replace the table's contents with the conformed ``df``, preserving its primary key and indexes.

        Executors write to a staging table with no primary key, then one transaction swaps the contents.
        Readers never see a partial load, a failed load leaves the old rows intact, and duplicates from
        task retries are removed. Returns the new row count.
        """
        staging_table = f"{self.name}_load_{uuid.uuid4().hex[:8]}"
        writer = df.select(KPI_COLUMNS).write.options(
            numPartitions=self.max_connections, batchsize=10_000
        )
        try:
            writer.jdbc(self.url, staging_table, properties=dict(self.properties))
            return self._swap_in(staging_table)
        finally:
            with self._connect() as connection:
                statement = connection.createStatement()
                if _table_exists(statement, staging_table):
                    statement.execute(f"DROP TABLE {staging_table}")

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned by ``stock_code`` range."""
        boundaries = self._key_cuts()
        lower_bounds = [
            "1 = 1",
            *(f"stock_code >= {boundary}" for boundary in boundaries),
        ]
        upper_bounds = [
            *(f"stock_code < {boundary}" for boundary in boundaries),
            "1 = 1",
        ]
        predicates = [
            f"{lower} AND {upper}" for lower, upper in zip(lower_bounds, upper_bounds)
        ]
        df = self.spark.read.jdbc(
            self.url, self.name, predicates=predicates, properties=dict(self.properties)
        )
        return df.toDF(*(name.lower() for name in df.columns)).select(KPI_COLUMNS)

    def _key_cuts(self) -> list[str]:
        """Return SQL-quoted ``stock_code`` boundaries that split the table into evenly sized partitions.

        The database computes them so that they follow its collation. Each query starts at the previous
        boundary, so the primary key index is scanned only once overall.
        """
        with self._connect() as connection:
            statement = connection.createStatement()
            n_rows = int(_fetch_scalar(statement, f"SELECT COUNT(*) FROM {self.name}"))
            stride = max(self.rows_per_read, math.ceil(n_rows / self.max_connections))
            boundaries: list[str] = []
            for _ in range(stride, n_rows, stride):
                predicate = f"stock_code >= {boundaries[-1]}" if boundaries else "1 = 1"
                query = f"SELECT stock_code FROM {self.name} WHERE {predicate} ORDER BY stock_code"
                stock_code = _fetch_scalar(
                    statement, f"{query} OFFSET {stride} ROWS FETCH NEXT 1 ROWS ONLY"
                )
                boundaries.append("'" + stock_code.replace("'", "''") + "'")
            return boundaries

    def _column_types(self) -> dict[str, str]:
        text, boolean = (
            ("NVARCHAR", "BIT")
            if self.url.startswith("jdbc:sqlserver:")
            else ("VARCHAR", "BOOLEAN")
        )
        # Double the limits: they are in code points, and some databases use two code units for one code point.
        text_types = {
            name: f"{text}({2 * length})" for name, length in TEXT_LENGTHS.items()
        }
        return {
            **text_types,
            **AMOUNT_TYPES,
            "is_oos": boolean,
            "observation_date": "DATE",
        }

    def _swap_in(self, staging: str) -> int:
        types = self._column_types()
        casts = ", ".join(f'CAST("{name}" AS {types[name]})' for name in KPI_COLUMNS)
        with self._connect() as connection:
            statement = connection.createStatement()
            if not _table_exists(statement, self.name):
                self._create(statement)
            connection.setAutoCommit(False)
            try:
                statement.executeUpdate(f"DELETE FROM {self.name}")
                n_rows = statement.executeUpdate(
                    f"INSERT INTO {self.name} ({', '.join(KPI_COLUMNS)}) SELECT DISTINCT {casts} FROM {staging}"
                )
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise
        return n_rows

    def _create(self, statement: JavaObject) -> None:
        types = self._column_types()
        columns = ", ".join(
            f"{name} {types[name]}{' NOT NULL' if name in KPI_KEY else ''}"
            for name in KPI_COLUMNS
        )
        statement.execute(
            f"CREATE TABLE {self.name} ({columns}, PRIMARY KEY ({', '.join(KPI_KEY)}))"
        )
        for column in INDEXED_COLUMNS:
            statement.execute(
                f"CREATE INDEX {self.name.rpartition('.')[2]}_{column} ON {self.name} ({column})"
            )

    @contextmanager
    def _connect(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


def _table_exists(statement: JavaObject, table_name: str) -> bool:
    try:
        statement.executeQuery(f"SELECT 1 FROM {table_name} WHERE 1 = 0").close()
    except Py4JJavaError:
        return False
    return True


def _fetch_scalar(statement: JavaObject, query: str) -> str:
    result_set = statement.executeQuery(query)
    try:
        result_set.next()
        return result_set.getString(1)
    finally:
        result_set.close()


def get_configured_table(spark: SparkSession) -> ServingTable | None:
    """Return the serving table configured by ``spark.stockcast.serving.*``, or None if no URL is set.

    Options other than ``url`` and ``table`` are connection properties, such as ``user`` and ``password``.
    """
    settings = spark.conf.getAll
    options = {
        key.removeprefix(OPTION_PREFIX): settings[key]
        for key in settings
        if key.startswith(OPTION_PREFIX)
    }
    if "url" not in options:
        return None
    return ServingTable(
        spark, options.pop("url"), options.pop("table", ServingTable.name), options
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM, where they can access an in-process database."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def in_process_table(spark: SparkSession) -> Iterator[ServingTable]:
    """Yield a serving table in a temporary in-memory Derby database, for trial runs in local mode."""
    if not is_local_mode(spark):
        raise RuntimeError(
            "executors cannot reach an in-process database; name one by its JDBC URL"
        )
    java = spark._jvm.java
    # Derby would otherwise leave a log file in the working directory.
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:serving_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield ServingTable(spark, url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as exc:
            if exc.java_exception.getSQLState() != _DERBY_SHUTDOWN_SQLSTATE:
                raise
