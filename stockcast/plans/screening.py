"""Persist validation results so that rejected lines can be investigated."""

from pyspark.sql import DataFrame

from stockcast.operators.quality import validate_lines
from stockcast.session import preferring

# Must exceed the number of outcomes. With fewer concurrent writers, each task sorts its rows by outcome first.
MAX_OPEN_FILES = 8


def write_validated_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write all lines to a new table partitioned by ``outcome``, including ``kept``, and read it back.

    Valid and rejected lines are written in a single scan, with no shuffle or sort.
    """
    validated_lines = validate_lines(lines)
    with preferring(
        lines.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)},
    ):
        validated_lines.write.partitionBy("outcome").parquet(path)
    return lines.sparkSession.read.schema(validated_lines.schema).parquet(path)
