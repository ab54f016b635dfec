"""File-based tables that any Spark job can read, by path or by catalog name."""

import json
import logging
from collections.abc import Collection, Iterable, Sequence
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from stockcast.session import tune_for_small_files
from stockcast.sources import catalog
from stockcast.sources.files import FileSystem

log = logging.getLogger(__name__)

# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Overwrites alternate between these two version directories.
VERSIONS = ("version-a", "version-b")


class Table:
    """A directory of data files, optionally partitioned, with its schema stored in a sidecar file.

    The stored schema allows reading an empty table and adding columns without scanning every
    file footer. With a ``catalog_name``, other sessions can query the table in SQL. Writes are
    not transactional, so use only one writer per table at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        table_format: str = "parquet",
        catalog_name: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.name = path.rstrip("/").rpartition("/")[2]
        self.partition_by = list(partition_by)
        self.format = table_format
        self.catalog_name = catalog_name
        self._files = FileSystem(spark, path)

    @property
    def location(self) -> str:
        """The current data directory: the last committed version, or the table root if there is none."""
        version = self._version()
        return f"{self.path}/{version}" if version else self.path

    def note(self, name: str) -> str:
        """Read a metadata file, returning an empty string if it is missing. An overwrite clears all metadata."""
        return self._files.read_text(f"{self.location}/_{name}")

    def set_note(self, name: str, text: str) -> None:
        """Write a small metadata file next to the data, prefixed with an underscore so Spark readers skip it."""
        self._files.write_text(f"{self.location}/_{name}", text)

    def schema(self) -> StructType | None:
        """Return the table's schema, or None if no write has completed yet."""
        schema_json = self.note("schema.json")
        return StructType.fromJson(json.loads(schema_json)) if schema_json else None

    def exists(self) -> bool:
        """Return whether the table has a stored schema and can be read."""
        return self.schema() is not None

    def read(self, streaming: bool = False) -> DataFrame:
        """Read the table as a batch or a stream. Columns added after a row was written are null for that row."""
        return self._scan(
            self.spark.readStream if streaming else self.spark.read, self.location
        )

    def read_partitions(self, values: Collection[date | int | None]) -> DataFrame:
        """Read the rows whose first partition column is in ``values``, without listing files in other partitions."""
        dir_names = {
            f"{self.partition_by[0]}={NULL_PARTITION if value is None else value}"
            for value in values
        }
        location = self.location
        partition_paths = [
            f"{location}/{name}"
            for name in self._files.children(location)
            if name in dir_names
        ]
        return self._scan(
            self.spark.read.option("basePath", location), *partition_paths
        )

    def count(self) -> int | None:
        """Return the row count, or None if the table does not exist."""
        return self.read().count() if self.exists() else None

    def add_columns(self, schema: StructType) -> None:
        """Merge new columns from ``schema`` into the stored schema without rewriting any data."""
        stored = self.schema() or StructType()
        for field in schema:
            if (
                field.name in stored.names
                and field.simpleString() != stored[field.name].simpleString()
            ):
                raise ValueError(
                    f"{self.name} stores {stored[field.name].simpleString()}, not {field.simpleString()}"
                )
        new_fields = [field for field in schema if field.name not in stored.names]
        if new_fields:
            self.set_note("schema.json", StructType(stored.fields + new_fields).json())

    def overwrite(self, df: DataFrame) -> int:
        """Replace the table's data and schema, and return the new row count.

        Data is written to the inactive version directory, and the current version stays readable until
        the write completes. To guard against a wrong path, the table directory must be empty or have
        been created by a previous overwrite.
        """
        pointer_path = f"{self.path}/_current"
        if not self._files.exists(pointer_path):
            if self._files.children(self.path):
                raise FileExistsError(
                    f"{self.path} holds files that no overwrite of this table wrote"
                )
            self._files.write_text(pointer_path, "")
        next_version = VERSIONS[self._version() == VERSIONS[0]]
        staging_table = Table(
            self.spark, f"{self.path}/{next_version}", self.partition_by, self.format
        )
        staging_table._save(self._clustered(df), "overwrite", "static")
        staging_table.set_note("schema.json", df.schema.json())
        self._files.write_text(pointer_path, next_version)
        self.register()
        n_rows = self.read().count()
        log.info("%s rows=%d", self.name, n_rows)
        return n_rows

    def append(self, df: DataFrame) -> None:
        """Append ``df``, adding any new columns to the table's schema."""
        if self._files.exists(f"{self.location}/_spark_metadata"):
            raise ValueError(
                f"a stream writes {self.name}, and readers see only the files in that stream's log"
            )
        self.add_columns(df.schema)
        self._write(df, "append", "static")
        self.register()

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite). Idempotent."""
        self._write(df, "overwrite", "dynamic")
        self.add_columns(df.schema)
        self.register()

    def register(self) -> None:
        """Create or update the table's catalog entry if ``catalog_name`` is set."""
        if self.catalog_name:
            layout = self.schema(), self.format, self.partition_by
            catalog.register(self.spark, self.catalog_name, self.location, *layout)

    def _version(self) -> str | None:
        version = self._files.read_text(f"{self.path}/_current")
        return version if version in VERSIONS else None

    def _scan(
        self, reader: DataFrameReader | DataStreamReader, *paths: str
    ) -> DataFrame:
        schema = self.schema()
        if schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        with tune_for_small_files(self.spark):
            df = (
                reader.schema(schema)
                .format(self.format)
                .load(paths[0] if len(paths) == 1 else list(paths))
            )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files while still splitting skewed partitions."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _write(self, df: DataFrame, mode: str, partition_mode: str) -> None:
        self._save(self._clustered(df), mode, partition_mode)

    def _save(self, df: DataFrame, mode: str, partition_mode: str) -> None:
        writer = df.write.mode(mode).option("partitionOverwriteMode", partition_mode)
        with (
            tune_for_small_files(df.sparkSession)
            if self.partition_by
            else nullcontext()
        ):
            writer.save(
                self.location, self.format, partitionBy=self.partition_by or None
            )


def count_table_rows(tables: Iterable[Table]) -> dict[str, int | None]:
    """Return row counts by table name, with None for tables that do not exist."""
    return {table.name: table.count() for table in tables}
