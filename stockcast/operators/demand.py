"""Demand estimates for cases where a median over days with sales is a poor fit."""

import json
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.config import DEFAULTS, Settings
from stockcast.functions.dates import Day, to_date_column, in_last_days
from stockcast.functions.numeric import safe_divide
from stockcast.functions.rules import stockout_threshold
from stockcast.functions.series import filter_by_day, array_sum, total_sales
from stockcast.operators.forecast import winsorize
from stockcast.operators.history import drop_null_dates
from stockcast.sources.scratch import materialize

SMOOTHING = 0.1
FIT_ITERATIONS = 10


def cold_start_forecast(
    history: DataFrame, anchor: Day, cfg: Settings = DEFAULTS
) -> DataFrame:
    """Forecast mean daily sales with a safety buffer for products too new to have a weekday pattern."""
    return (
        drop_null_dates(history)
        .groupBy("stock_code")
        .agg(
            F.min("tbl_dt").alias("first_seen_dt"),
            F.count("*").alias("active_days"),
            (F.avg("daily_sales") * cfg.cold_start_buffer).alias("forecast"),
        )
        .filter(in_last_days(F.col("first_seen_dt"), anchor, cfg.cold_start_days))
        .withColumn(
            "oos_threshold",
            stockout_threshold(F.col("forecast"), cfg.oos_floor, cfg.threshold_days),
        )
    )


def _collect_sorted_series(history: DataFrame) -> DataFrame:
    """Collect date-ordered arrays per product: ``days``, ``amounts`` and ``gaps`` (days between sales).

    Each array has at most one entry per calendar day.
    """
    sales = F.sort_array(F.collect_list(F.struct("tbl_dt", "daily_sales")))
    n_gaps = F.size("days") - 1
    gaps = F.zip_with(
        F.slice("days", 2, n_gaps),
        F.slice("days", 1, n_gaps),
        lambda day, prev: F.datediff(day, prev),
    )
    return (
        drop_null_dates(history)
        .repartition("stock_code")
        .groupBy("stock_code")
        .agg(sales.alias("sales"))
        .selectExpr(
            "stock_code", "sales.tbl_dt AS days", "sales.daily_sales AS amounts"
        )
        .withColumn("gaps", gaps)
    )


def zero_filled_demand(history: DataFrame, anchor: Day) -> DataFrame:
    """Zero-fill daily sales from each product's first sale to the anchor, with 7-day and 28-day rolling means.

    The dense calendar is many times larger than the history. Computing the means with array lookups
    instead of a window function avoids sorting and buffering it.
    """

    def rolling_mean(n_days: int) -> Column:
        sum_expr = " + ".join(
            f"coalesce(get(calendar, day_no - {lag}), 0D)"
            for lag in reversed(range(n_days))
        )
        return F.expr(f"({sum_expr}) / least(day_no + 1, {n_days})").alias(
            f"mean_{n_days}d"
        )

    days_to_next_sale = F.array_append(
        "gaps", F.datediff(to_date_column(anchor), F.element_at("days", -1)) + 1
    )
    offsets = F.transform(days_to_next_sale, lambda gap: F.sequence(F.lit(0), gap - 1))
    padded = F.zip_with(
        "amounts",
        days_to_next_sale,
        lambda amount, gap: F.array_prepend(
            F.array_repeat(F.lit(0.0), gap - 1), amount
        ),
    )
    return (
        _collect_sorted_series(
            history.filter(F.col("tbl_dt") <= to_date_column(anchor))
        )
        .withColumns(
            {
                "first_day": F.get("days", 0),
                "calendar": F.flatten(padded),
                "waits": F.flatten(offsets),
            }
        )
        .select(
            "stock_code",
            "first_day",
            "calendar",
            F.posexplode_outer("waits").alias("day_no", "days_since_sale"),
        )
        .select(
            "stock_code",
            F.date_add("first_day", "day_no").alias("tbl_dt"),
            F.get("calendar", "day_no").alias("daily_sales"),
            rolling_mean(7),
            rolling_mean(28),
            "days_since_sale",
        )
    )


def intermittent_forecast(
    history: DataFrame, smoothing: float = SMOOTHING
) -> DataFrame:
    """Forecast revenue per calendar day as smoothed demand size divided by smoothed interval (Croston, 1972)."""

    def smooth_exponentially(array_col: str) -> Column:
        return F.aggregate(
            array_col,
            F.lit(None).cast("double"),
            lambda level, value: F.coalesce(
                (1 - smoothing) * level + smoothing * value, value
            ),
        )

    return (
        _collect_sorted_series(history)
        .filter(F.size("days") > 1)
        .select(
            "stock_code",
            F.size("days").cast("long").alias("active_days"),
            smooth_exponentially("amounts").alias("smoothed_size"),
            smooth_exponentially("gaps").alias("smoothed_gap"),
        )
        .withColumn("daily_forecast", F.col("smoothed_size") / F.col("smoothed_gap"))
    )


def _lookup_day_factor(day: Column, factors: Mapping[date, float]) -> Column:
    """Look up a day's factor by date offset, or return 1 if no factors have been fitted yet."""
    if not factors:
        return F.lit(1.0)
    start = min(factors)
    by_offset = [
        factors.get(start + timedelta(days=offset))
        for offset in range((max(factors) - start).days + 1)
    ]
    # Serialize to JSON to pass the list to Spark in one call. The optimizer then constant-folds it.
    return F.get(
        F.from_json(F.lit(json.dumps(by_offset)), "array<double>"),
        F.datediff(day, to_date_column(start)),
    )


def _run_fit_iteration(products: DataFrame, factors: Mapping[date, float]) -> DataFrame:
    """Fit each product's level to the given day factors, and then each day's ``factor`` to those levels."""
    exposure = array_sum(
        "series", lambda entry: _lookup_day_factor(entry["tbl_dt"], factors)
    )
    return (
        products.withColumn("exposure", exposure)
        .select(
            F.inline("series"),
            safe_divide("revenue", "exposure", fallback=0.0).alias("level"),
        )
        .groupBy("tbl_dt")
        .agg(
            F.count("*").alias("n_products"),
            safe_divide(F.sum("daily_sales"), F.sum("level"), 0.0).alias("factor"),
        )
    )


def fit_day_factors(
    products: DataFrame, cfg: Settings = DEFAULTS, n_iterations: int = FIT_ITERATIONS
) -> DataFrame:
    """Fit capped revenue as product level times day factor, and return store-wide factors normalized to mean 1.

    Levels and factors are fitted alternately. Levels stay on the executors and only the factors, one per
    calendar day, are collected to the driver, so each iteration needs one scan and no large shuffle.
    """
    capped = winsorize(products, cfg.cap_percent).select(
        filter_by_day("series", F.isnotnull).alias("series")
    )
    materialized = materialize(capped.withColumn("revenue", total_sales("series")))
    factors = _run_fit_iteration(materialized, {})
    for _ in range(n_iterations - 1):
        factors = _run_fit_iteration(
            materialized, dict(factors.select("tbl_dt", "factor").collect())
        )
    # The unpartitioned window is safe because there is only one row per day.
    day_factor = safe_divide(
        "factor", F.avg("factor").over(Window.partitionBy()), fallback=0.0
    )
    return factors.select("tbl_dt", "n_products", day_factor.alias("day_factor"))
