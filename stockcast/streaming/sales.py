"""Streaming jobs over invoice lines. Lines are never dropped for arriving late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.config import DEFAULTS, Settings
from stockcast.operators.history import drop_null_dates, sale_lines
from stockcast.plans.increments import IncrementalHistory
from stockcast.schemas import LINE_FIELDS, SALE_FIELDS
from stockcast.sources.incremental import DailyTable, EventLog
from stockcast.streaming.live_table import LiveTable


def live_history(lines: DataFrame, folder: str) -> LiveTable:
    """Maintain revenue and sales counts per product and day."""
    history = IncrementalHistory(lines.sparkSession, f"{folder}/daily_history")
    return LiveTable(
        lines.select(*SALE_FIELDS), history.add, folder, history.table, history.COLUMNS
    )


def _aggregate_window_totals(sales: DataFrame) -> DataFrame:
    by_window = sales.groupBy("stock_code", "last_day")
    return by_window.agg(
        F.sum("recent_sum").alias("recent_sum"), F.sum("n_lines").alias("n_lines")
    )


def live_recent_sales(
    lines: DataFrame, folder: str, cfg: Settings = DEFAULTS
) -> LiveTable:
    """Maintain each product's revenue over sliding windows of ``recent_days`` days, keyed by window end date."""
    window_totals = DailyTable(lines.sparkSession, f"{folder}/recent_sales", "last_day")
    sales_by_window = (
        drop_null_dates(sale_lines(lines))
        .withColumn("days_later", F.explode(F.lit(list(range(cfg.recent_days)))))
        .select(
            "stock_code",
            F.date_add("tbl_dt", "days_later").alias("last_day"),
            F.col("line_revenue").alias("recent_sum"),
            F.lit(1).alias("n_lines"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_totals.accumulate(batch_df, _aggregate_window_totals, batch_id)

    return LiveTable(
        sales_by_window, process_batch, folder, window_totals, sales_by_window.columns
    )


def live_distinct_lines(lines: DataFrame, folder: str) -> LiveTable:
    """Deduplicate invoice lines, whether duplicates arrive in the same file or months later."""
    event_log = EventLog(lines.sparkSession, f"{folder}/lines", "invoice_date")
    columns = list(LINE_FIELDS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_log.add_unseen(batch_df, batch_id, key=columns)

    return LiveTable(lines.select(columns), process_batch, folder, event_log, columns)
