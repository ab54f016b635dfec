"""Queries that backtest, tune and supplement the weekday forecast."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockcast.operators import backtest, demand, tuning
from stockcast.operators.history import compute_product_tiers, build_sales_series
from stockcast.queries.common import (
    load_history_and_anchor,
    load_history_and_calendar,
    load_history,
    load_series_and_anchor,
)


def _load_series_and_calendar(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[date]]:
    history, calendar = load_history_and_calendar(spark, data_dir)
    return build_sales_series(history), calendar


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekday median's forecast error for each of the last eight weeks."""
    return backtest.walk_forward_backtest(*load_series_and_anchor(spark, data_dir))


def running_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's running bias correction, updated weekly."""
    return backtest.running_bias_correction(walk_forward_backtest(spark, data_dir))


def full_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the full model (cap, trend and monthly lift) with the weekday median baseline on holdout days."""
    return tuning.backtest_full_model(*_load_series_and_calendar(spark, data_dir))


def forecast_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search outlier caps and trend windows, ranking them by holdout error."""
    return tuning.grid_search_settings(*_load_series_and_calendar(spark, data_dir))


def tier_cut_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the revenue thresholds for a 22/38/40 tier split and count the products that would change tier."""
    return tuning.tier_cut_calibration(
        compute_product_tiers(load_history(spark, data_dir))
    )


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month product migration between tiers."""
    return tuning.compute_tier_migration(load_history(spark, data_dir))


def cold_start_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an initial forecast with a safety margin for products first sold in the last seven days."""
    return demand.cold_start_forecast(*load_history_and_anchor(spark, data_dir))


def zero_filled_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling demand per calendar day, counting days without sales as zero."""
    return demand.zero_filled_demand(*load_history_and_anchor(spark, data_dir))


def intermittent_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue per calendar day for products with intermittent demand."""
    return demand.intermittent_forecast(load_history(spark, data_dir))


def product_day_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's store-wide lift, controlling for product mix."""
    return demand.fit_day_factors(build_sales_series(load_history(spark, data_dir)))
