"""Streaming jobs over the scheduler's run log."""

from pyspark.sql import DataFrame

from stockcast.operators.monitoring import filter_finished_runs, compute_failure_rates
from stockcast.session import cached
from stockcast.sources.incremental import DailyTable, EventLog
from stockcast.streaming.live_table import LiveTable

RATE_COLUMNS = ["log_date", "job_name", "n_ended", "n_failed", "failure_rate"]


def live_failure_rates(run_log: DataFrame, folder: str) -> LiveTable:
    """Maintain each job's daily failure rate, deduplicating records and recomputing days that receive late data."""
    spark = run_log.sparkSession
    event_log = EventLog(spark, f"{folder}/ended_runs", "logged_at")
    rates = DailyTable(spark, f"{folder}/rates", "log_date")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_days = event_log.days_of(batch_df)
            event_log.add_unseen(batch_df, batch_id, key=batch_df.columns)
        rates.upsert(
            compute_failure_rates(event_log.read_days(batch_days)),
            ["log_date", "job_name"],
            batch_id,
        )

    return LiveTable(
        filter_finished_runs(run_log), process_batch, folder, rates, RATE_COLUMNS
    )
