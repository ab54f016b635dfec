"""Partitioning helpers that target a fixed row count per task, so task count rather than task size grows with the data.

By default, Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition
count. It does not account for tasks that explode their rows or buffer them in several sorts at once.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.session import preferring
from stockcast.sources.files import FileSystem

ROWS_PER_TASK = 500_000
# Target compressed bytes per task when the row count is unknown. The task's hash table is several times larger.
BYTES_PER_TASK = 16 * 2**20
# Maximum number of files sampled to estimate the input size.
MAX_SAMPLED_FILES = 64
# Rows sampled per ROWS_PER_TASK input rows to estimate the total row count and detect skewed keys.
SAMPLES_PER_TASK = 200
# A key is skewed if its row count reaches this fraction of ROWS_PER_TASK.
SKEW_THRESHOLD = 0.25


def spread(df: DataFrame, n_rows: int, *key: str) -> DataFrame:
    """Repartition by ``key`` for a workload of about ``n_rows`` rows. If it fits one task, Spark picks the partition count."""
    if n_rows <= ROWS_PER_TASK:
        return df.repartition(*key)
    n_tasks = max(
        math.ceil(n_rows / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(n_tasks, *key)


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the input files of ``df`` from a sample."""
    uris = sorted(df.inputFiles())
    if not uris:
        return 0
    sampled_paths = [
        unquote(uri) for uri in uris[:: math.ceil(len(uris) / MAX_SAMPLED_FILES)]
    ]
    return (
        sum(FileSystem(df.sparkSession, path).size(path) for path in sampled_paths)
        * len(uris)
        // len(sampled_paths)
    )


def limit_task_size(df: DataFrame) -> AbstractContextManager[None]:
    """Prefer Spark settings that limit the scan and aggregation tasks for ``df`` to about ``BYTES_PER_TASK``.

    A high-cardinality aggregation holds a task's entire input in memory on both sides of the shuffle,
    so use small file splits and scale the shuffle partition count with the input size.
    """
    spark = df.sparkSession
    n_tasks = math.ceil(_estimate_input_bytes(df) / BYTES_PER_TASK)
    n_partitions = max(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    options = {
        "spark.sql.files.maxPartitionBytes": str(BYTES_PER_TASK),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(BYTES_PER_TASK),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n_partitions),
    }
    return preferring(spark, options)


def aggregate_duplicates(
    df: DataFrame, key: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Compute ``df.groupBy(*key).agg(*agg_exprs)``, optimized for mostly unique keys.

    Map-side partial aggregation would hold a whole file's rows in memory and barely reduce the shuffle, so it
    is used only for skewed keys. These are detected by sampling and number at most a few per task. The
    sample only determines each key's aggregation strategy and does not affect the result.
    """
    key_hash = F.xxhash64(*key)
    fraction = SAMPLES_PER_TASK / ROWS_PER_TASK
    sample_counts = (
        df.sample(fraction, seed=0).groupBy(key_hash.alias("fingerprint")).count()
    )
    is_skewed = F.col("count") >= SKEW_THRESHOLD * SAMPLES_PER_TASK
    n_sampled, skewed_hashes = sample_counts.agg(
        F.sum("count"), F.collect_list(F.when(is_skewed, F.col("fingerprint")))
    ).first()

    has_skewed_key = key_hash.isin(skewed_hashes)
    non_skewed_df = (
        spread(df.filter(~has_skewed_key), round((n_sampled or 0) / fraction), *key)
        .groupBy(*key)
        .agg(*agg_exprs)
    )
    return (
        non_skewed_df.union(df.filter(has_skewed_key).groupBy(*key).agg(*agg_exprs))
        if skewed_hashes
        else non_skewed_df
    )
