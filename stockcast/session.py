"""Utilities for using a caller-owned SparkSession without permanently changing its state."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# Concurrency limit for jobs that are too small to saturate the cluster on their own.
MAX_CONCURRENT_JOBS = 6


@contextmanager
def preferring(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark SQL options, skipping any that the caller has set explicitly."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply config defaults suited to mostly small daily files or directories.

    Small writes still use all cores, scans are partitioned by size rather than by file count,
    and file listing uses one task per core instead of one per path.
    """
    options = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    return preferring(spark, options)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    if df.is_cached:
        yield df
        return
    # Let AQE coalesce the cache. Otherwise it keeps every shuffle partition, however small, and each becomes a file on write.
    with preferring(
        df.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently, waiting for all to finish before returning or raising."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan, so reading it launches no tasks."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
