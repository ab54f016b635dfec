"""Monitoring metrics from scheduler logs. Lookback windows end at the latest record unless ``as_of`` is given."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions.dates import to_timestamp_column
from stockcast.operators.ordering import add_preceding_max

# Statuses that mark a run as finished.
TERMINAL_STATUSES = ("Succeeded", "Failed", "Cancelled")


def _filter_recent_logs(
    log_df: DataFrame, lookback: timedelta, as_of: datetime | None
) -> DataFrame:
    end = as_of or log_df.agg(F.max("logged_at")).first()[0]
    logged_at = F.col("logged_at")
    return log_df.filter(
        (logged_at > to_timestamp_column(end and end - lookback))
        & (logged_at <= to_timestamp_column(end))
    )


def runs_by_status(
    run_log: DataFrame, as_of: datetime | None = None, hours: int = 24
) -> DataFrame:
    """Count recent run log records by status and job."""
    recent_logs = _filter_recent_logs(run_log, timedelta(hours=hours), as_of)
    return recent_logs.groupBy("run_status", "job_name").agg(
        F.count("*").alias("n_runs")
    )


def compute_step_durations(
    step_log: DataFrame, as_of: datetime | None = None, days: int = 7
) -> DataFrame:
    """Compute the average duration of each step over the lookback window."""
    by_step = _filter_recent_logs(step_log, timedelta(days=days), as_of).groupBy(
        "step_name"
    )
    return by_step.agg(
        F.count("*").alias("n_records"), F.avg("duration_s").alias("avg_duration_s")
    )


def detect_row_count_drops(run_log: DataFrame, step_log: DataFrame) -> DataFrame:
    """Find runs where a step reported less than half its row count from the job's previous run."""
    parsed_row_count = F.regexp_extract("exit_message", r"rows=([0-9]+)", 1).try_cast(
        "long"
    )
    step_counts = (
        step_log.withColumn("n_rows", parsed_row_count)
        .filter(F.isnotnull("step_name") & F.isnotnull("n_rows"))
        .groupBy("run_id", "step_name")
        .agg(F.max(F.struct("logged_at", "run_id", "n_rows")).alias("report"))
    )
    job_names = (
        run_log.filter(F.isnotnull("job_name"))
        .groupBy("run_id")
        .agg(F.min("job_name").alias("job_name"))
    )
    with_previous_run = add_preceding_max(
        step_counts.join(job_names, "run_id"),
        key=["job_name", "step_name"],
        order=["report.logged_at", "run_id"],
        value=F.col("report"),
        name="previous",
    )
    n_rows = F.col("report.n_rows")
    previous_rows = F.col("previous.n_rows")
    # Compare by subtraction: doubling could overflow and halving could lose precision.
    return with_previous_run.filter(n_rows < previous_rows - n_rows).select(
        "run_id",
        "step_name",
        "job_name",
        n_rows,
        F.col("previous.run_id").alias("previous_run_id"),
        previous_rows.alias("previous_rows"),
    )


def filter_finished_runs(run_log: DataFrame) -> DataFrame:
    """Return the run log records with a terminal status."""
    return run_log.filter(F.col("run_status").isin(*TERMINAL_STATUSES))


def compute_failure_rates(finished_runs: DataFrame) -> DataFrame:
    """Compute the daily failure rate of each job."""
    return (
        finished_runs.groupBy(F.to_date("logged_at").alias("log_date"), "job_name")
        .agg(
            F.count("*").alias("n_ended"),
            F.count_if(F.col("run_status") == "Failed").alias("n_failed"),
        )
        .withColumn("failure_rate", F.col("n_failed") / F.col("n_ended"))
    )
