"""Queries for the tables and intermediate steps used to build the out-of-stock flags."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockcast.operators import (
    backtest,
    balance,
    forecast,
    history,
    keys,
    kpi,
    sales_reports,
    serving,
)
from stockcast.queries.common import (
    load_balances,
    load_history_and_anchor,
    load_history,
    invoice_lines,
    load_kpis,
    load_series_and_anchor,
    stock_counts,
    write_scratch_table,
)
from stockcast.sources.scratch import materialize

log = logging.getLogger(__name__)


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales lines with their normalized stock code, revenue and date."""
    return history.sale_lines(invoice_lines(spark, data_dir))


def anchor_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last sale date, which anchors all lookback windows."""
    return history.get_last_sale_date(valid_sales(spark, data_dir))


def daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily revenue per product, the base table for all downstream jobs."""
    return write_scratch_table(load_history(spark, data_dir), "daily_history")


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each product's revenue statistics and tier, and log the product count per tier."""
    stats = write_scratch_table(
        history.product_stats(
            history.build_sales_series(load_history(spark, data_dir))
        ),
        "product_stats",
    )
    log.info(
        "products per tier: %s",
        dict(sales_reports.count_products_by_tier(stats).collect()),
    )
    return stats


def capped_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily history with each product's outlier cap."""
    return forecast.capped_history(
        history.build_sales_series(load_history(spark, data_dir))
    )


def trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each product's recent trend and project it to the last sale date."""
    return forecast.fit_trend_lines(*load_series_and_anchor(spark, data_dir))


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's forecast components: outlier cap, medians, and the derived trend and month factors."""
    return forecast.fit_model(*load_series_and_anchor(spark, data_dir)).select(
        "stock_code",
        "tier",
        "sales_cap",
        "overall_median",
        "month_median",
        "trend_factor",
        "month_factor",
    )


def weekday_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each product's forecast for every day of the week."""
    return write_scratch_table(
        forecast.forecast(*load_series_and_anchor(spark, data_dir)), "weekday_forecast"
    )


def forecast_for_day(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return each product's forecast for ``as_of``, which defaults to the last sale date."""
    sales_series, anchor = load_series_and_anchor(spark, data_dir)
    return forecast.forecast_for_day(
        forecast.forecast(sales_series, anchor), as_of or anchor
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backtest prediction and error for each product and day in the holdout set."""
    return backtest.holdout_predictions(*load_series_and_anchor(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each product's backtest error and bias correction."""
    return write_scratch_table(
        backtest.forecast_accuracy(*load_series_and_anchor(spark, data_dir)),
        "forecast_accuracy",
    )


def dedupe_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stock readings to one per product and day, and log the number dropped."""
    balances = materialize(balance.daily_balances(stock_counts(spark, data_dir)))
    log.info("daily balances duplicates=%d", keys.count_dropped_duplicates(balances))
    return balances


def balance_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each product's counted balance as of the last sale date."""
    return write_scratch_table(load_balances(spark, data_dir), "balance_snapshot")


def recent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's revenue over the last three days."""
    return balance.recent_sales(*load_history_and_anchor(spark, data_dir))


def balance_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write balances imputed from the last three days of sales, for stores without an inventory feed."""
    return write_scratch_table(
        balance.imputed_balance(*load_history_and_anchor(spark, data_dir)),
        "balance_snapshot",
    )


def latest_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest shipping country."""
    return kpi.get_latest_country(invoice_lines(spark, data_dir))


def oos_kpis(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Write the main KPI table: out-of-stock flag, reorder amount and status color per product with a stock count."""
    kpis = kpi.compute_kpis_from_lines(
        invoice_lines(spark, data_dir), stock_counts(spark, data_dir), as_of=as_of
    )
    return write_scratch_table(kpis, "oos_kpis")


def oos_kpis_imputed(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Write the main KPI table from transactions only, using imputed balances."""
    return write_scratch_table(
        kpi.compute_kpis_from_lines(invoice_lines(spark, data_dir), None, as_of=as_of),
        "oos_kpis",
    )


def serving_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find KPI values that would violate the serving table's constraints."""
    return serving.violations(serving.conform_serving(load_kpis(spark, data_dir)))
