"""Queries for historical and projected stockouts, reorder planning and out-of-stock flag audits."""

from pyspark.sql import DataFrame, SparkSession

from stockcast.operators import audits, inventory, planning, purchasing
from stockcast.operators.balance import (
    balance_snapshot,
    daily_balances,
    imputed_balance,
)
from stockcast.operators.history import build_sales_series
from stockcast.operators.kpi import kpi_snapshots, compute_kpis_from_lines
from stockcast.queries.common import (
    load_history_and_anchor,
    load_history_and_calendar,
    load_history,
    invoice_lines,
    load_kpis,
    load_series_and_anchor,
    stock_counts,
)
from stockcast.sources.inputs import read_input


def _load_balance_and_demand(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    sales_series, anchor = load_series_and_anchor(spark, data_dir)
    return balance_snapshot(
        stock_counts(spark, data_dir), anchor
    ), planning.forecast_weekday_demand(sales_series, anchor)


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a product's counted balance stayed below the stock floor."""
    return inventory.find_stockout_episodes(
        daily_balances(stock_counts(spark, data_dir))
    )


def lost_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue each product lost while out of stock."""
    history, anchor = load_history_and_anchor(spark, data_dir)
    return inventory.estimate_lost_sales(
        history, daily_balances(stock_counts(spark, data_dir)), anchor
    )


def sales_against_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's sales with the latest prior stock count."""
    return inventory.compare_sales_to_stock(
        load_history(spark, data_dir), daily_balances(stock_counts(spark, data_dir))
    )


def silent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regularly sold products that suddenly stopped selling and are likely out of stock."""
    return inventory.silent_products(*load_history_and_calendar(spark, data_dir))


def projected_runout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each product's runout date, assuming no replenishment."""
    return planning.project_runout(*_load_balance_and_demand(spark, data_dir))


def reorder_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily reorder plan for the next week."""
    return planning.build_reorder_plan(*_load_balance_and_demand(spark, data_dir))


def lead_time_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan today's supplier orders: demand over each product's measured lead time, net of stock and open orders."""
    history, anchor = load_history_and_anchor(spark, data_dir)
    balance = balance_snapshot(stock_counts(spark, data_dir), anchor)
    demand = planning.forecast_weekday_demand(build_sales_series(history), anchor)
    return purchasing.plan_supplier_orders(
        balance, demand, history, read_input(spark, data_dir, "deliveries"), anchor
    )


def oos_policy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-stock counts and reorder spend under alternative thresholds and replenishment levels."""
    return planning.sweep_policies(load_kpis(spark, data_dir))


def stale_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products to recount: in stock at their last count, but out of stock after deducting later sales."""
    sales_series, anchor = load_series_and_anchor(spark, data_dir)
    return audits.find_stale_counts(
        balance_snapshot(stock_counts(spark, data_dir), anchor), sales_series, anchor
    )


def oos_flag_outcomes(
    spark: SparkSession, data_dir: str, audited_days: int = 6
) -> DataFrame:
    """Evaluate how well the flags predicted next-day shortfalls over the past ``audited_days`` trading days."""
    history, calendar = load_history_and_calendar(spark, data_dir)
    audit_dates = calendar[-audited_days - 1 :]
    snapshots = kpi_snapshots(
        invoice_lines(spark, data_dir), stock_counts(spark, data_dir), audit_dates[:-1]
    )
    return audits.evaluate_stockout_flags(snapshots, history, audit_dates)


def imputation_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often balances imputed from sales produce the same out-of-stock flag as actual counts."""
    history, anchor = load_history_and_anchor(spark, data_dir)
    kpis = compute_kpis_from_lines(
        invoice_lines(spark, data_dir), stock_counts(spark, data_dir), history=history
    )
    return audits.imputation_agreement(kpis, imputed_balance(history, anchor))
