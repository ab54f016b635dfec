"""Register stored tables in the Spark catalog so any session sharing that catalog can query them with SQL."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from stockcast.schemas import to_ddl

# Table property that marks tables registered by this library and records their schema, format and partitioning.
LAYOUT_PROPERTY = "stockcast.layout"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _get_registered_layout(spark: SparkSession, name: str) -> str | None:
    """Return the table's layout, or None if it does not exist. Raise if this library did not register it."""
    if not spark.catalog.tableExists(name):
        return None
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    if LAYOUT_PROPERTY not in properties:
        raise FileExistsError(
            f"the catalog already has a table {name} that this library did not make"
        )
    return properties[LAYOUT_PROPERTY]


def register(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    table_format: str,
    partition_by: Sequence[str],
) -> None:
    """Register fully written files as ``namespace.table``, creating the namespace if needed.

    The table is external, so replacing it deletes no data. Raises FileExistsError if a table not created by this library has that name.
    """
    layout = f"({to_ddl({field.name: field.dataType.simpleString() for field in schema})}) USING {table_format}"
    if partition_by:
        layout += f" PARTITIONED BY ({', '.join(partition_by)})"
    if _get_registered_layout(spark, name) == layout and not partition_by:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(location)}")
        return

    # Fully register a staging table before dropping the existing one.
    staging_table = f"{name}_next"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.rpartition('.')[0]}")
    if _get_registered_layout(spark, staging_table):
        spark.sql(f"DROP TABLE {staging_table}")
    properties = f"TBLPROPERTIES ('{LAYOUT_PROPERTY}' = {_quote_literal(layout)})"
    spark.sql(
        f"CREATE TABLE {staging_table} {layout} LOCATION {_quote_literal(location)} {properties}"
    )
    # Tables written by a streaming sink track partitions in the sink's metadata log rather than in the catalog.
    if partition_by and any(
        column.isPartition for column in spark.catalog.listColumns(staging_table)
    ):
        spark.catalog.recoverPartitions(staging_table)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {name}")
