"""Queries that replay the input tables through each streaming job, with a restart partway through."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockcast.operators.planning import forecast_weekday_demand
from stockcast.queries.common import load_series_and_anchor
from stockcast.schemas import INPUT_TABLES, LINE_FIELDS, SALE_FIELDS, to_ddl
from stockcast.sources.inputs import input_path
from stockcast.sources.scratch import materialize
from stockcast.streaming.combined import live_kpis, live_sales_at_zero_stock
from stockcast.streaming.monitoring import live_failure_rates
from stockcast.streaming.replay import Feed, replay
from stockcast.streaming.sales import (
    live_distinct_lines,
    live_history,
    live_recent_sales,
)
from stockcast.streaming.stock import live_alerts, live_balances, live_color_changes
from stockcast.streaming.summaries import SUMMARIZED_FIELDS


def _make_feed(
    data_dir: str,
    table: str,
    arrival_time_col: str,
    fields: Iterable[str] | None = None,
) -> Feed:
    column_types = INPUT_TABLES[table]
    columns = {
        name: column_types[name]
        for name in (*(fields or column_types), arrival_time_col)
    }
    return Feed(input_path(data_dir, table), to_ddl(columns), arrival_time_col)


def _make_line_feed(data_dir: str, fields: Iterable[str] = SALE_FIELDS) -> Feed:
    return _make_feed(data_dir, "invoice_lines", "ingested_at", fields)


def _make_count_feed(data_dir: str) -> Feed:
    return _make_feed(data_dir, "stock_counts", "received_at")


def stream_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily revenue per product as invoice lines arrive."""
    return replay(spark, live_history, _make_line_feed(data_dir))


def stream_recent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's revenue over a sliding three-day window."""
    return replay(spark, live_recent_sales, _make_line_feed(data_dir))


def stream_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the invoice line stream, dropping repeated and redelivered lines."""
    return replay(spark, live_distinct_lines, _make_line_feed(data_dir, LINE_FIELDS))


def stream_latest_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each product's latest stock balance from an out-of-order feed."""
    return replay(spark, live_balances, _make_count_feed(data_dir))


def stream_oos_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert with a reorder amount for each reading below its product's threshold."""
    demand = materialize(
        forecast_weekday_demand(*load_series_and_anchor(spark, data_dir))
    )
    return replay(
        spark, partial(live_alerts, demand=demand), _make_count_feed(data_dir)
    )


def stream_color_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a product's status color changes."""
    return replay(spark, live_color_changes, _make_count_feed(data_dir))


def stream_kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the KPI table as sales and stock counts arrive."""
    return replay(
        spark,
        live_kpis,
        _make_line_feed(data_dir, SUMMARIZED_FIELDS),
        _make_count_feed(data_dir),
    )


def stream_sales_at_zero_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect products with sales in the day following a zero-stock reading."""
    return replay(
        spark,
        live_sales_at_zero_stock,
        _make_line_feed(data_dir),
        _make_count_feed(data_dir),
    )


def stream_run_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scheduled job's daily failure rate."""
    return replay(
        spark, live_failure_rates, _make_feed(data_dir, "run_log", "logged_at")
    )
