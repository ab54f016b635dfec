"""Helpers to start, await and stop streaming queries."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stockcast.sources.files import FileSystem

POLL_SECONDS = 0.02


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume a query with a trigger interval such as ``"1 minute"``, or ``availableNow`` if none is given."""
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint_dir).start()


def await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate, raising if a batch fails. Stop the query if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_uncommitted_batch_id(spark: SparkSession, checkpoint_dir: str) -> int | None:
    """Return the ID of the batch that is in the checkpoint's offset log but not its commit log, if any."""
    fs = FileSystem(spark, checkpoint_dir)
    uncommitted = set(fs.children(f"{checkpoint_dir}/offsets")) - set(
        fs.children(f"{checkpoint_dir}/commits")
    )
    return max((int(name) for name in uncommitted if name.isdigit()), default=None)


def _has_running_job(spark: SparkSession, query: StreamingQuery) -> bool:
    tracker = spark.sparkContext.statusTracker()
    return not set(tracker.getActiveJobsIds()).isdisjoint(
        tracker.getJobIdsForGroup(query.runId)
    )


def stop_mid_batch(
    spark: SparkSession,
    start_query: Callable[[], StreamingQuery],
    checkpoint_dir: str,
    after_batches: int = 1,
) -> bool:
    """Simulate an outage by stopping a query mid-batch once ``after_batches`` batches have committed.

    If the batch commits before the stop takes effect, the query is resumed and stopped during the next one.
    Returns whether a batch was left uncommitted before the input was exhausted.
    """
    fs = FileSystem(spark, checkpoint_dir)
    for batch_id in count(after_batches):
        query = start_query()
        try:
            # Wait for a running Spark job: stopping while the offsets are being logged lets the batch finish.
            while not (
                fs.exists(f"{checkpoint_dir}/offsets/{batch_id}")
                and _has_running_job(spark, query)
            ):
                if query.awaitTermination(POLL_SECONDS):
                    return False
        finally:
            query.stop()
        if get_uncommitted_batch_id(spark, checkpoint_dir) is not None:
            return True
