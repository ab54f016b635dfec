"""Inventory planning from current balances: runout projections, reorder plans and policy cost comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.config import DEFAULTS, Settings
from stockcast.functions.dates import DAYS_PER_WEEK, Day, weekdays
from stockcast.functions.numeric import round_float_noise
from stockcast.functions.rules import (
    is_below_threshold,
    reorder_amount,
    stockout_threshold,
)
from stockcast.functions.series import array_scan
from stockcast.operators.backtest import backtest
from stockcast.operators.forecast import fit_model, forecast_for_weekday

RUNOUT_DAYS = 28
# Remaining balances below this tolerance are treated as zero.
MIN_REMAINING_BALANCE = 1e-6


def forecast_weekday_demand(
    products: DataFrame, as_of: Day, cfg: Settings = DEFAULTS
) -> DataFrame:
    """Return ``weekday_demand`` per product: an array of seven bias-corrected forecasts, starting on Sunday."""
    demand = F.transform(
        weekdays(), lambda dow: forecast_for_weekday(dow) * F.col("bias_correction")
    )
    return fit_model(backtest(products, as_of, cfg), as_of, cfg).select(
        "stock_code", demand.alias("weekday_demand")
    )


def demand_on(day: Column) -> Column:
    """Look up ``weekday_demand`` for a date, defaulting to 0 for products without a forecast."""
    return F.coalesce(F.element_at("weekday_demand", F.dayofweek(day)), F.lit(0.0))


def _with_future_demand(
    balance: DataFrame, demand: DataFrame, n_days: int
) -> DataFrame:
    future_demand = F.transform(
        F.sequence(F.lit(1), F.lit(n_days)),
        lambda offset: demand_on(F.date_add("observation_date", offset)),
    )
    return balance.join(demand, "stock_code", "left").withColumn(
        "demand_ahead", future_demand
    )


def project_runout(balance: DataFrame, demand: DataFrame) -> DataFrame:
    """Project each product's runout date within a four-week horizon, assuming no replenishment."""
    cumulative_demand = F.slice(
        array_scan("demand_ahead", F.lit(0.0), lambda acc, x: acc + x), 2, RUNOUT_DAYS
    )
    is_depleted = F.transform(
        "used_by_day",
        lambda total: round_float_noise(total) >= F.col("current_balance"),
    )
    return (
        _with_future_demand(balance, demand, RUNOUT_DAYS)
        .withColumn("used_by_day", cumulative_demand)
        .withColumn(
            "days_left",
            F.nullif(F.array_position(is_depleted, True), F.lit(0)).cast("int"),
        )
        .select(
            "stock_code",
            "current_balance",
            F.element_at("used_by_day", -1).alias("demand_28d"),
            F.date_add("observation_date", "days_left").alias("runout_date"),
            "days_left",
        )
    )


def build_reorder_plan(
    balance: DataFrame, demand: DataFrame, cfg: Settings = DEFAULTS
) -> DataFrame:
    """Simulate the reorder rule daily for one week, assuming overnight delivery and no backorders."""

    def next_opening_balance(opening_balance: Column, daily_demand: Column) -> Column:
        closing_balance = F.when(
            opening_balance - daily_demand < MIN_REMAINING_BALANCE, 0.0
        ).otherwise(opening_balance - daily_demand)
        return closing_balance + reorder_amount(
            daily_demand, opening_balance, cfg.topup_days
        )

    opening_balance = F.get("openings", "day_no")
    daily_demand = F.col("demand")
    return (
        _with_future_demand(balance, demand, DAYS_PER_WEEK)
        .withColumn(
            "openings",
            array_scan("demand_ahead", F.col("current_balance"), next_opening_balance),
        )
        .select(
            "stock_code",
            "observation_date",
            "openings",
            F.posexplode("demand_ahead").alias("day_no", "demand"),
        )
        .select(
            "stock_code",
            F.date_add("observation_date", F.col("day_no") + 1).alias("plan_date"),
            opening_balance.alias("opening_balance"),
            daily_demand,
            is_below_threshold(
                opening_balance,
                stockout_threshold(daily_demand, cfg.oos_floor, cfg.threshold_days),
            ).alias("is_oos"),
            reorder_amount(daily_demand, opening_balance, cfg.topup_days).alias(
                "reorder_qty"
            ),
        )
    )


def sweep_policies(
    kpis: DataFrame,
    floors: Sequence[float] = (0, 5, 10),
    threshold_days: Sequence[float] = (1, 2, 3),
    topup_days: Sequence[float] = (2, 4, 7),
) -> DataFrame:
    """Compute out-of-stock counts and reorder spend for every parameter combination in a single pass.

    The spend is null if it overflows a 64-bit integer.
    """
    param_grid = {
        "floor_amount": floors,
        "threshold_days": threshold_days,
        "topup_days": topup_days,
    }
    demand = F.col("corrected_forecast")
    balance = F.col("current_balance")
    scenarios = kpis.select(demand, balance)
    for name, values in param_grid.items():
        scenarios = scenarios.withColumn(name, F.explode(F.lit(list(values))))
    threshold = stockout_threshold(
        demand, F.col("floor_amount"), F.col("threshold_days")
    )
    return (
        scenarios.withColumn(
            "amount", reorder_amount(demand, balance, F.col("topup_days"))
        )
        .groupBy(*param_grid)
        .agg(
            F.count("*").alias("n_products"),
            F.count_if(is_below_threshold(balance, threshold)).alias("n_oos"),
            F.count_if(F.col("amount") > 0).alias("n_reorders"),
            F.try_sum("amount").alias("total_reorder_qty"),
        )
    )
