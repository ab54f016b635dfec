"""Streaming jobs over both sales and stock counts.

The two streams are unioned into one query with one checkpoint, so each micro-batch sees a consistent
snapshot of both, and results do not depend on which side arrives first.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.config import DEFAULTS, Settings
from stockcast.operators.balance import (
    balance_snapshot,
    newest_per_day,
    filter_valid_readings,
)
from stockcast.operators.history import anchor_date, sale_lines, build_sales_series
from stockcast.operators.inventory import sum_sales_after_readings
from stockcast.operators.kpi import compute_demand_outlook, oos_kpis
from stockcast.schemas import KPI_COLUMNS
from stockcast.session import cached, run_concurrently
from stockcast.sources.incremental import DailyTable, EventLog
from stockcast.sources.tables import Table
from stockcast.streaming.live_table import LiveTable
from stockcast.streaming.summaries import SUMMARIZED_FIELDS, LineSummaries

ONE_DAY = timedelta(days=1)
MATCH_COLUMNS = ["reading_id", "stock_code", "n_lines", "revenue", "first_sale_at"]


def live_kpis(
    lines: DataFrame, counts: DataFrame, folder: str, cfg: Settings = DEFAULTS
) -> LiveTable:
    """Maintain the KPI table over all data received so far, refreshing it after each batch.

    A newer sales date shifts every product's windows, so all KPI rows are recomputed. They are derived from
    three incrementally maintained aggregates; invoice lines from earlier batches are never reread.
    """
    spark = lines.sparkSession
    summaries = LineSummaries(spark, folder)
    balances = DailyTable(spark, f"{folder}/daily_balances", "observation_date")
    kpis = Table(spark, f"{folder}/oos_kpis")
    events = lines.select(*SUMMARIZED_FIELDS).unionByName(
        filter_valid_readings(counts), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_lines = batch_df.filter(F.isnull("reading_id"))
        new_readings = batch_df.filter(F.isnotnull("reading_id"))
        updates = [
            lambda: summaries.add(new_lines, batch_id),
            lambda: balances.accumulate(new_readings, newest_per_day, batch_id),
        ]
        with cached(batch_df):
            run_concurrently(spark, updates)

        history = summaries.history.read()
        countries = summaries.shipments.read()
        anchor = anchor_date(history)
        outlook = compute_demand_outlook(
            build_sales_series(history), anchor, anchor, cfg
        )
        kpis.overwrite(
            oos_kpis(balance_snapshot(balances.read(), anchor), outlook, countries, cfg)
        )

    return LiveTable(events, process_batch, folder, kpis, KPI_COLUMNS)


def live_sales_at_zero_stock(
    lines: DataFrame, counts: DataFrame, folder: str
) -> LiveTable:
    """For each zero-stock reading, aggregate the product's sales in the 24 hours after it was received.

    Both streams are persisted to an event log, and each batch rejoins only the readings on dates it can affect.
    """
    spark = lines.sparkSession
    is_reading = F.isnotnull("reading_id")
    event_log = EventLog(spark, f"{folder}/events", "at")
    matches = DailyTable(spark, f"{folder}/matches", "reading_day")
    sales = sale_lines(lines).select(
        "stock_code", F.col("invoice_date").alias("at"), "line_revenue"
    )
    zero_stock = filter_valid_readings(counts).filter(F.col("current_balance") <= 0)
    events = sales.filter(F.isnotnull("at")).unionByName(
        zero_stock.select("stock_code", F.col("received_at").alias("at"), "reading_id"),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.groupBy("stock_code", "at", "reading_id")
        with cached(
            grouped.agg(
                F.count("*").alias("n_lines"), F.sum("line_revenue").alias("revenue")
            )
        ) as totals:
            event_log.add_batch(totals, batch_id)
            batch_days = event_log.days_of(totals)

        readings = event_log.read_days(
            batch_days | {day - ONE_DAY for day in batch_days}
        ).filter(is_reading)
        reading_days = event_log.days_of(readings)
        candidate_sales = event_log.read_days(
            reading_days | {day + ONE_DAY for day in reading_days}
        ).filter(~is_reading)
        matched_sales = sum_sales_after_readings(
            candidate_sales.select("stock_code", "at", "n_lines", "revenue"),
            readings.select("stock_code", "at", "reading_id"),
        )
        matches.upsert(matched_sales, ["reading_id"], batch_id)

    return LiveTable(events, process_batch, folder, matches, MATCH_COLUMNS)
