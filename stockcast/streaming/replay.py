"""Replay stored tables through a streaming job in arrival order."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.functions.dates import to_timestamp_column
from stockcast.sources.inputs import stream_parquet
from stockcast.sources.scratch import delete_scratch, create_scratch_dir
from stockcast.streaming.live_table import LiveTable

# By default, the first 90% of the time range is replayed as a backlog and the rest as new data.
BACKLOG_SHARE = 0.9


@dataclass(frozen=True)
class Feed:
    """A Parquet source: its path, read schema and non-null arrival timestamp column."""

    path: str
    schema: str
    arrived_at: str


class _FeedSplits:
    """A feed split by arrival time. The first split is streamed in place; the rest go through a landing directory."""

    def __init__(self, spark: SparkSession, feed: Feed, cuts: Sequence[float]):
        self.inbox = create_scratch_dir(spark, "inbox")
        self._rows = spark.read.schema(feed.schema).parquet(feed.path)
        arrival = F.col(feed.arrived_at)
        start, end = self._rows.agg(F.min(arrival), F.max(arrival)).first()
        cutoff_flags = (
            (
                arrival >= to_timestamp_column(start and start + (end - start) * cut)
            ).cast("int")
            for cut in cuts
        )
        self._part_no = sum(cutoff_flags, F.lit(0))
        backlog = stream_parquet(spark, feed.path, feed.schema).filter(
            self._part_no == 0
        )
        self.stream = backlog.unionByName(
            stream_parquet(spark, self.inbox, feed.schema)
        )

    def deliver(self, split_index: int) -> None:
        self._rows.filter(self._part_no == split_index).write.mode("append").parquet(
            self.inbox
        )


def replay(
    spark: SparkSession,
    job: Callable[..., LiveTable],
    *feeds: Feed,
    cuts: Sequence[float] = (BACKLOG_SHARE,)
) -> DataFrame:
    """Replay all rows through ``job(*streams, folder)`` in arrival order and return its final output.

    ``cuts`` are split points, given as fractions of the arrival time range. The job is stopped and restarted
    at each one, so it must recover all earlier state from its checkpoint and tables.
    """
    sources = [_FeedSplits(spark, feed, cuts) for feed in feeds]
    live_table = job(
        *(source.stream for source in sources), create_scratch_dir(spark, "live")
    )
    live_table.catch_up()
    for split_index in range(1, len(cuts) + 1):
        for source in sources:
            source.deliver(split_index)
        live_table.catch_up()
    delete_scratch(spark, *(source.inbox for source in sources))
    return live_table.read()
