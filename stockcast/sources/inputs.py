"""Readers for the input tables, each a Parquet file or directory named after the table."""

from pyspark.sql import DataFrame, SparkSession

from stockcast.schemas import INPUT_TABLES, to_ddl
from stockcast.sources.files import FileSystem


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its expected schema."""
    return read_parquet_as(spark, input_path(data_dir, table), table)


def read_parquet_as(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet data at ``path`` using the schema of the input table ``table``."""
    return spark.read.schema(to_ddl(INPUT_TABLES[table])).parquet(path)


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file, or a directory that receives new files, as a stream."""
    # The streaming file source needs a directory or glob, so turn a file path into a glob that matches only that file.
    source_path = (
        f"{path[:-1]}[{path[-1]}]" if FileSystem(spark, path).is_file(path) else path
    )
    return spark.readStream.schema(schema).parquet(source_path)


def stream_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a stream."""
    return stream_parquet(
        spark, input_path(data_dir, table), to_ddl(INPUT_TABLES[table])
    )
