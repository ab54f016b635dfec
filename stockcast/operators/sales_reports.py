"""Reports on raw invoice lines and revenue history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.dates import DAY_NAMES
from stockcast.functions.numeric import safe_divide
from stockcast.operators.history import drop_null_dates


def share_of_total(column: str) -> Column:
    """Return each row's share of the column total. The window is unpartitioned, so use only on small aggregates."""
    return safe_divide(column, F.sum(column).over(Window.partitionBy()))


def profile_lines(lines: DataFrame) -> DataFrame:
    """Return a single-row profile of the raw lines with exact counts. Codes and countries are not normalized."""
    invoice_day = F.to_date("invoice_date")
    n_returns = F.count_if(F.col("quantity") < 0)
    return lines.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("stock_code").alias("products"),
        F.min(invoice_day).alias("first_date"),
        F.max(invoice_day).alias("last_date"),
        F.count_distinct(invoice_day).alias("distinct_days"),
        F.count_distinct("country").alias("countries"),
        n_returns.alias("return_lines"),
        F.round(safe_divide(n_returns, F.count("*")), 4).alias("returns_pct"),
    )


def daily_revenue(history: DataFrame) -> DataFrame:
    """Compute total daily revenue across all products."""
    return (
        history.groupBy("tbl_dt")
        .agg(F.sum("daily_sales").alias("daily_revenue"))
        .orderBy("tbl_dt")
    )


def compute_dow_seasonality(history: DataFrame) -> DataFrame:
    """Compute total revenue by day of week, omitting days with no sales."""
    by_dow = drop_null_dates(history).groupBy(F.dayofweek("tbl_dt").alias("dow"))
    totals = by_dow.agg(F.sum("daily_sales").alias("total_revenue"))
    day_name = F.element_at(F.lit(list(DAY_NAMES)), F.col("dow"))
    return totals.select("dow", day_name.alias("day_name"), "total_revenue").orderBy(
        "dow"
    )


def count_products_by_tier(stats: DataFrame) -> DataFrame:
    """Count the products in each tier."""
    return stats.groupBy("tier").agg(F.count("*").alias("n_products")).orderBy("tier")


def compute_revenue_with_tier(history: DataFrame, stats: DataFrame) -> DataFrame:
    """Join each product's total ``revenue`` to its ``tier`` from ``stats``."""
    totals = history.groupBy("stock_code").agg(F.sum("daily_sales").alias("revenue"))
    return (
        stats.select("stock_code", "tier")
        .join(totals, "stock_code", "left")
        .fillna(0.0, "revenue")
    )


def compute_tier_pareto(products: DataFrame) -> DataFrame:
    """Aggregate per-product ``revenue`` by ``tier``, returning product counts, revenue and their shares of the total."""
    return (
        products.groupBy("tier")
        .agg(F.count("*").alias("n_products"), F.sum("revenue").alias("total_revenue"))
        .withColumns(
            {
                "pct_products": share_of_total("n_products"),
                "pct_revenue": share_of_total("total_revenue"),
            }
        )
        .orderBy("tier")
    )
