"""Tables maintained by a streaming query.

Late rows must never be dropped, so a watermark cannot be used to evict state, and a state store
would grow into a second copy of the table. The jobs therefore keep all state in their tables.
After a failure, Spark replays the last batch with the same rows and batch ID. Every write is keyed
by that ID, making it idempotent, so no rows are lost or duplicated.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockcast.sources.scratch import tidying_up
from stockcast.sources.tables import Table
from stockcast.streaming import runner


@dataclass(frozen=True)
class LiveTable:
    """A streaming job defined by its source stream, micro-batch handler, and output table and columns.

    The job's tables and checkpoint are stored under ``folder`` and are only valid together.
    """

    stream: DataFrame
    on_batch: Callable[[DataFrame, int], None]
    folder: str
    table: Table
    columns: Sequence[str]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, and run at a trigger interval such as ``"1 minute"`` or until caught up."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with tidying_up(batch_df.sparkSession):
                self.on_batch(batch_df, batch_id)

        return runner.start(
            self.stream.writeStream.foreachBatch(process_batch),
            f"{self.folder}/checkpoint",
            interval,
        )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then return."""
        runner.await_termination(self.start())

    def read(self) -> DataFrame:
        """Read the current contents of the output table."""
        return self.table.read().select(*self.columns)
