"""Sales, forecast accuracy and inventory reports."""

from pyspark.sql import DataFrame, SparkSession

from stockcast.operators import model_reports, sales_reports, sketches, stock_reports
from stockcast.operators.backtest import forecast_accuracy
from stockcast.operators.forecast import forecast
from stockcast.operators.history import compute_product_tiers, sale_lines, with_tier
from stockcast.operators.kpi import balance_color
from stockcast.queries.common import (
    load_balances,
    load_history,
    invoice_lines,
    load_kpis,
    load_series_and_anchor,
)
from stockcast.sources.scratch import materialize


def _load_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_accuracy(*load_series_and_anchor(spark, data_dir))


def _load_accuracy_with_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    sales_series, anchor = load_series_and_anchor(spark, data_dir)
    # Materialize so Spark does not recompute the backtest inside each report's filter.
    return materialize(forecast_accuracy(with_tier(sales_series), anchor))


def data_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw table in one row: size, date range, products, countries and returns."""
    return sales_reports.profile_lines(invoice_lines(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue across all products."""
    return sales_reports.daily_revenue(load_history(spark, data_dir))


def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by day of week."""
    return sales_reports.compute_dow_seasonality(load_history(spark, data_dir))


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products in each tier."""
    return sales_reports.count_products_by_tier(
        compute_product_tiers(load_history(spark, data_dir))
    )


def tier_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tier's share of products and revenue."""
    return sales_reports.compute_tier_pareto(
        compute_product_tiers(load_history(spark, data_dir))
    )


def trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median trend factor per tier."""
    return model_reports.trend_summary(
        forecast(*load_series_and_anchor(spark, data_dir))
    )


def trend_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of trend factors within each tier."""
    return model_reports.trend_histogram(
        forecast(*load_series_and_anchor(spark, data_dir))
    )


def wape_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of forecast error (WAPE) across products."""
    return model_reports.wape_histogram(_load_accuracy(spark, data_dir))


def wape_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forecast error in one row, with exact quartiles."""
    return model_reports.wape_summary(_load_accuracy(spark, data_dir))


def backtest_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forecast error in one row, with an approximate median."""
    return model_reports.backtest_headline(_load_accuracy(spark, data_dir))


def wape_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast error across tiers."""
    return model_reports.wape_by_tier(_load_accuracy_with_tiers(spark, data_dir))


def worst_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products with the highest backtest error."""
    return model_reports.worst_forecasts(_load_accuracy_with_tiers(spark, data_dir))


def kpi_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product count, out-of-stock count and rate, and total reorder amount."""
    return stock_reports.kpi_headline(load_kpis(spark, data_dir))


def oos_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 countries with the highest out-of-stock rate."""
    return stock_reports.oos_by_country(load_kpis(spark, data_dir))


def color_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products by status color."""
    return stock_reports.color_breakdown(balance_color(load_balances(spark, data_dir)))


def oos_country_tier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate out-of-stock counts and reorder amounts by country and tier, with all subtotals."""
    return stock_reports.country_tier_totals(load_kpis(spark, data_dir))


def reorder_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by reorder amount and compute the cumulative share."""
    return stock_reports.reorder_pareto(load_kpis(spark, data_dir))


def reorder_pareto_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum number of products that account for 80% of the reorder amount."""
    return stock_reports.pareto_cutoff(load_kpis(spark, data_dir))


def approx_data_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per month, with approximate distinct counts of products, customers and invoices."""
    return sketches.profile_lines_by_month(invoice_lines(spark, data_dir))


def approx_sales_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily revenue percentiles used to calibrate the stock floor and color bands."""
    return sketches.estimate_sales_percentiles(load_history(spark, data_dir))


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent products (heavy hitters) in the invoice lines."""
    return sketches.find_heavy_hitters(invoice_lines(spark, data_dir))


def approx_customers_affected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many customers per country recently bought products that are now out of stock."""
    return sketches.estimate_affected_customers(
        sale_lines(invoice_lines(spark, data_dir)), load_kpis(spark, data_dir)
    )
