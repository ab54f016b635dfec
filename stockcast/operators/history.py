"""Aggregate invoice lines into daily revenue per product and compute summary statistics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.config import DEFAULTS, Settings
from stockcast.functions.cleaning import (
    has_product_code,
    is_paid_sale,
    line_value,
    normalize_product_code,
)
from stockcast.functions.dates import Day, to_date_column
from stockcast.functions.numeric import round_float_noise
from stockcast.functions.rules import tier_of
from stockcast.functions.series import mean, median_sales, array_sum
from stockcast.partitioning import limit_task_size, spread
from stockcast.sources.scratch import materialize

HISTORY_KEY = ["stock_code", "tbl_dt"]
# Lookback windows from the date hint to search for the last sale before falling back to a full scan.
LOOK_BACK_DAYS = (7, 90)


def filter_valid_sales(lines: DataFrame) -> DataFrame:
    """Keep lines with a positive quantity and price. Returns are dropped, not netted."""
    return lines.filter(is_paid_sale())


def normalize_key(df: DataFrame, key: str = "stock_code") -> DataFrame:
    """Trim and upper-case ``key``, dropping rows where it is null or blank."""
    return df.filter(has_product_code(key)).withColumn(key, normalize_product_code(key))


def line_revenue(lines: DataFrame) -> DataFrame:
    """Add ``line_revenue``, the quantity times the price."""
    return lines.withColumn("line_revenue", line_value())


def sale_lines(lines: DataFrame) -> DataFrame:
    """Return valid sales lines with a normalized product code, ``line_revenue`` and the sale date ``tbl_dt``."""
    sales = line_revenue(normalize_key(filter_valid_sales(lines)))
    # The raw table is partitioned by tbl_dt. Reuse that column so date filters can prune partitions.
    return (
        sales
        if "tbl_dt" in lines.columns
        else sales.withColumn("tbl_dt", F.to_date("invoice_date"))
    )


def daily_history(lines: DataFrame) -> DataFrame:
    """Sum revenue by product and sale date. Sales with a null date form one row per product.

    Partial aggregation runs before the shuffle, so a product or date with most of the lines
    does not cause skew downstream.
    """
    return (
        sale_lines(lines)
        .groupBy(HISTORY_KEY)
        .agg(round_float_noise(F.sum("line_revenue")).alias("daily_sales"))
    )


def stored_history(lines: DataFrame) -> DataFrame:
    """Materialize ``daily_history`` so that deriving the anchor date and calendar does not rescan the lines."""
    with limit_task_size(lines):
        return materialize(daily_history(lines))


def drop_null_dates(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``tbl_dt``."""
    return df.filter(F.col("tbl_dt").isNotNull())


def get_last_sale_date(sales: DataFrame) -> DataFrame:
    """Return one row with ``anchor_date``, the latest sale date in the given sales lines or history."""
    return sales.agg(F.max("tbl_dt").alias("anchor_date"))


def anchor_date(sales: DataFrame) -> date | None:
    """Return the latest sale date. All lookback windows are relative to it rather than the system date.

    The value is collected to the driver so that date filters built from it are pushed down to the file scan.
    """
    return get_last_sale_date(sales).first().anchor_date


def get_sales_since(lines: DataFrame, start_date: Day) -> DataFrame:
    """Return ``sale_lines`` from ``start_date`` on, using a filter that can prune partitions or row groups."""
    field = lines.schema["tbl_dt" if "tbl_dt" in lines.columns else "invoice_date"]
    return sale_lines(
        lines.filter(
            F.col(field.name) >= to_date_column(start_date).cast(field.dataType)
        )
    )


def find_anchor_date(lines: DataFrame, date_hint: date | None) -> date | None:
    """Find the ``anchor_date`` of raw lines, for jobs that need nothing else from them.

    The search expands backwards from ``date_hint`` with no upper bound, so a poor hint only affects run time.
    """
    for lookback_days in LOOK_BACK_DAYS if date_hint else ():
        if anchor := anchor_date(
            get_sales_since(lines, F.date_sub(to_date_column(date_hint), lookback_days))
        ):
            return anchor
    return anchor_date(sale_lines(lines))


def get_trading_days(sales: DataFrame) -> list[date]:
    """Return the distinct sale dates in ascending order. At most one row per calendar day is collected."""
    return sorted(
        row.tbl_dt
        for row in drop_null_dates(sales).select("tbl_dt").distinct().collect()
    )


def assign_tier(stats: DataFrame, cfg: Settings = DEFAULTS) -> DataFrame:
    """Add ``tier`` from ``avg_daily_sales``."""
    return stats.withColumn("tier", tier_of("avg_daily_sales", cfg))


def compute_product_tiers(history: DataFrame, cfg: Settings = DEFAULTS) -> DataFrame:
    """Compute each product's total ``revenue``, mean per active day and tier without building its series."""
    aggregates = F.sum("daily_sales").alias("revenue"), F.avg("daily_sales").alias(
        "avg_daily_sales"
    )
    return assign_tier(history.groupBy("stock_code").agg(*aggregates), cfg)


def build_sales_series(history: DataFrame, n_rows: int = 0) -> DataFrame:
    """Return one row per product, with its history in the array ``series`` (see ``functions.series``).

    A series has at most one entry per calendar day, regardless of the product's line count. After this
    single shuffle, forecasts, backtests and their variants are projections and need no joins.
    Pass the history's row count as ``n_rows`` to keep partition sizes bounded as the history grows.
    """
    entries = F.collect_list(
        F.struct("daily_sales", "tbl_dt", F.dayofweek("tbl_dt").alias("dow"))
    )
    # Partial aggregation does not reduce shuffle size for collect_list, so repartition the rows first.
    by_product = spread(history, n_rows, "stock_code").groupBy("stock_code")
    return by_product.agg(F.sort_array(entries).alias("series"))


def with_tier(products: DataFrame, cfg: Settings = DEFAULTS) -> DataFrame:
    """Add ``avg_daily_sales`` and ``tier`` from each product's ``series``."""
    return assign_tier(
        products.withColumn(
            "avg_daily_sales", mean("series", lambda entry: entry["daily_sales"])
        ),
        cfg,
    )


def product_stats(products: DataFrame, cfg: Settings = DEFAULTS) -> DataFrame:
    """Compute each product's sales mean, median and standard deviation over active days, date range and tier."""
    amounts = F.col("series.daily_sales")
    dates = F.col("series.tbl_dt")
    n_days = F.size("series")
    raw_sum_of_squares = array_sum(
        amounts, lambda amount: (amount - F.col("avg_daily_sales")) ** 2
    )
    # Force zero variance for a constant series, whose mean can be off by floating-point error.
    sum_of_squares = F.when(
        F.array_min(amounts) == F.array_max(amounts), 0.0
    ).otherwise(raw_sum_of_squares)
    return with_tier(products, cfg).select(
        "stock_code",
        "avg_daily_sales",
        median_sales("series").alias("median_daily_sales"),
        F.sqrt(F.try_divide(sum_of_squares, n_days - 1)).alias("stddev_daily_sales"),
        F.array_min(dates).alias("first_seen_dt"),
        F.array_max(dates).alias("last_seen_dt"),
        n_days.cast("long").alias("active_days"),
        "tier",
    )
