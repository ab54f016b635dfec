"""Queries for input data quality and scheduled job monitoring."""

from pyspark.sql import DataFrame, SparkSession

from stockcast.operators import monitoring, quality
from stockcast.operators.uploads import line_faults
from stockcast.plans.screening import write_validated_lines
from stockcast.queries.common import invoice_lines, write_scratch_table
from stockcast.sources.inputs import read_input
from stockcast.sources.scratch import create_scratch_dir


def line_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected lines separately, and summarize all lines by date and reason."""
    validated_lines = write_validated_lines(
        invoice_lines(spark, data_dir),
        f"{create_scratch_dir(spark, 'table')}/screened_lines",
    )
    return quality.summarize_validation(validated_lines)


def landing_line_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed uploaded lines that ingestion would silently null out or truncate."""
    malformed_lines = line_faults(
        read_input(spark, data_dir, "landing_uploads"),
        read_input(spark, data_dir, "landing_lines"),
    )
    return write_scratch_table(malformed_lines, "quarantined_lines")


def code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw stock code variants that normalize to the same product."""
    return quality.find_code_variants(invoice_lines(spark, data_dir))


def returns_and_repeats_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much ignored returns and duplicate lines inflate each product's revenue."""
    return quality.compute_returns_and_duplicates_impact(invoice_lines(spark, data_dir))


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the sale it most likely cancels."""
    return quality.match_returns(invoice_lines(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving data: the number of days until a day's revenue is complete."""
    return quality.profile_late_arrivals(invoice_lines(spark, data_dir))


def runs_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduler records from the last 24 hours by status and job."""
    return monitoring.runs_by_status(read_input(spark, data_dir, "run_log"))


def step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each step's mean duration over the last seven days."""
    return monitoring.compute_step_durations(read_input(spark, data_dir, "step_log"))


def step_row_count_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a step wrote less than half as many rows as in its previous run."""
    return monitoring.detect_row_count_drops(
        read_input(spark, data_dir, "run_log"), read_input(spark, data_dir, "step_log")
    )
