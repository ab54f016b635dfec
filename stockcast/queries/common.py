"""Steps that many of the ready-made queries share."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockcast.operators.balance import balance_snapshot, get_last_count_date
from stockcast.operators.history import (
    anchor_date,
    find_anchor_date,
    daily_history,
    build_sales_series,
    stored_history,
    get_trading_days,
)
from stockcast.operators.kpi import compute_kpis_from_lines
from stockcast.sources.inputs import read_input
from stockcast.sources.landing import UploadArchive
from stockcast.sources.scratch import create_scratch_dir
from stockcast.sources.tables import Table


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw invoice lines."""
    return read_input(spark, data_dir, "invoice_lines")


def stock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw inventory feed."""
    return read_input(spark, data_dir, "stock_counts")


def load_upload_archive(spark: SparkSession, data_dir: str) -> UploadArchive:
    """The CSV uploads of the direct channel."""
    return UploadArchive(
        read_input(spark, data_dir, "landing_uploads"),
        read_input(spark, data_dir, "landing_lines"),
    )


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product and day."""
    return daily_history(invoice_lines(spark, data_dir))


def load_history_and_anchor(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, date | None]:
    """The history and its last day, from one pass over the lines."""
    history = stored_history(invoice_lines(spark, data_dir))
    return history, anchor_date(history)


def load_history_and_calendar(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[date]]:
    """The history and its trading days, from one pass over the lines."""
    history = stored_history(invoice_lines(spark, data_dir))
    return history, get_trading_days(history)


def load_series_and_anchor(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, date | None]:
    """Each product's sales series, and the last day with a sale."""
    history, anchor = load_history_and_anchor(spark, data_dir)
    return build_sales_series(history, history.count()), anchor


def load_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's counted balance on the last day with a sale."""
    counts = stock_counts(spark, data_dir)
    return balance_snapshot(
        counts,
        find_anchor_date(invoice_lines(spark, data_dir), get_last_count_date(counts)),
    )


def load_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI rows, not stored, so that a report computes only the columns it reads."""
    return compute_kpis_from_lines(
        invoice_lines(spark, data_dir), stock_counts(spark, data_dir)
    )


def write_scratch_table(rows: DataFrame, name: str) -> DataFrame:
    """Store ``rows`` as a scratch table, which logs its row count, and return the table."""
    spark = rows.sparkSession
    table = Table(spark, f"{create_scratch_dir(spark, 'table')}/{name}")
    table.overwrite(rows)
    return table.read()
