"""Queries for ML models trained across all products and evaluated on holdout days."""

from pyspark.sql import DataFrame, SparkSession

from stockcast.learning.demand import learned_forecast, learned_thresholds
from stockcast.learning.segments import build_weekday_profiles, cluster_weekday_profiles
from stockcast.learning.stockout_risk import stockout_risk
from stockcast.learning.unconstrained import unconstrained_demand
from stockcast.operators.balance import daily_balances
from stockcast.operators.forecast import capped_history
from stockcast.operators.history import build_sales_series
from stockcast.queries.common import (
    load_history_and_calendar,
    load_history,
    load_series_and_anchor,
    stock_counts,
)


def learned_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's revenue forecast for the last seven days alongside the weekday median baseline."""
    return learned_forecast(*load_series_and_anchor(spark, data_dir))


def learned_oos_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a learned stock threshold that covers 90% of days with sales, alongside the rule-based threshold."""
    return learned_thresholds(*load_series_and_anchor(spark, data_dir))


def learned_stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that an in-stock product is below the stock floor at its next count."""
    return stockout_risk(
        load_history(spark, data_dir), daily_balances(stock_counts(spark, data_dir))
    )


def learned_weekday_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regularly sold products into four weekday demand patterns."""
    return cluster_weekday_profiles(
        build_weekday_profiles(
            capped_history(build_sales_series(load_history(spark, data_dir)))
        )
    )


def learned_unconstrained_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily demand for products with stock counts, imputing lost sales on stockout days."""
    history, calendar = load_history_and_calendar(spark, data_dir)
    return unconstrained_demand(
        history, daily_balances(stock_counts(spark, data_dir)), calendar
    )
