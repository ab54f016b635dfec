"""Estimate unconstrained demand: what products would have sold on out-of-stock days.

Sales on these days understate demand, so a forecast trained on them under-orders and causes the
next stock-out. A Poisson regression fitted on in-stock days predicts expected daily revenue.
A product counted as out of stock is often replenished before the next count, so a second step
estimates the share of expected revenue that is actually lost and adds only that to observed sales.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockcast.config import DEFAULTS, Settings
from stockcast.functions.dates import DAY_NAMES, in_last_days, is_in_days
from stockcast.functions.numeric import safe_divide, round_float_noise
from stockcast.learning.linear import LinearModel, fit_glm
from stockcast.operators.inventory import build_stock_intervals
from stockcast.sources.scratch import materialize

log = logging.getLogger(__name__)

RECENT_OPEN_DAYS = 24
# Prior strength, in average selling days. Shrinks rates based on few days towards the product's mean rate.
PRIOR_SALES = 4
# The age of a stock count is capped at this many days.
MAX_COUNT_AGE = 7

WEEKDAY_FEATURES = [f"is_{name.lower()}" for name in DAY_NAMES]
FEATURES = ["recent_lift", "weekday_lift", "scarcity", "idleness", *WEEKDAY_FEATURES]


def build_trading_day_grid(
    history: DataFrame,
    balances: DataFrame,
    trading_days: Sequence[date],
    cfg: Settings = DEFAULTS,
) -> DataFrame:
    """Return ``observed_sales`` for each product on every trading day since its first sale.

    ``is_out`` flags that the latest stock count as of that day was below the out-of-stock threshold, ``is_bare``
    that it was zero or negative, and ``count_age`` is its age in days. All are null before the first count.
    """
    day = F.col("day")
    anchor = max(trading_days, default=None)
    observed_sales = F.coalesce(
        F.when(F.col("tbl_dt") == day, F.col("daily_sales")), F.lit(0.0)
    )
    return (
        build_stock_intervals(
            history, balances, anchor, cfg, rows_per_product=len(trading_days)
        )
        .withColumn("days_on", F.explode(F.sequence(F.lit(0), F.col("n_days") - 1)))
        .withColumn("tbl_dt", F.date_add(day, "days_on"))
        .filter(is_in_days(F.col("tbl_dt"), trading_days))
        .withColumns(
            {
                "is_bare": F.col("counted_balance") <= 0,
                "count_age": F.datediff("tbl_dt", "counted_on"),
            }
        )
        .select(
            "stock_code",
            "tbl_dt",
            "is_out",
            "is_bare",
            "count_age",
            observed_sales.alias("observed_sales"),
        )
    )


def demand_examples(day_grid: DataFrame) -> DataFrame:
    """Build features for each day with a known stock status from the product's prior days, excluding stock-outs."""
    is_in_stock = ~F.coalesce("is_out", F.lit(False))
    sales = F.when(is_in_stock, F.col("observed_sales")).otherwise(0.0)
    product_window = Window.partitionBy("stock_code").orderBy("tbl_dt")
    weekday_window = Window.partitionBy("stock_code", "dow").orderBy("tbl_dt")

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value.cast("double")).over(preceding_rows), F.lit(0.0))

    def sum_recent(cumulative_col: str) -> Column:
        return F.col(cumulative_col) - F.lag(
            cumulative_col, RECENT_OPEN_DAYS, 0.0
        ).over(product_window)

    def log_lift(revenue: Column, n_days: Column) -> Column:
        prior = PRIOR_SALES * F.col("usual_sale")
        return F.log(
            safe_divide(
                revenue + prior, n_days * F.col("usual_rate") + prior, fallback=1.0
            )
        )

    missed_sales = F.when(
        sum_recent("n_sales") == 0,
        sum_recent("n_days") * safe_divide("n_sales", "n_days", 0.0),
    ).otherwise(0.0)
    return (
        day_grid.withColumn("dow", F.dayofweek("tbl_dt"))
        .withColumns(
            {
                "weekday_revenue": sum_preceding(sales, weekday_window),
                "n_weekdays": sum_preceding(is_in_stock, weekday_window),
            }
        )
        .withColumns(
            {
                "revenue": sum_preceding(sales, product_window),
                "n_days": sum_preceding(is_in_stock, product_window),
                "n_sales": sum_preceding(sales > 0, product_window),
            }
        )
        .withColumns(
            {
                "usual_rate": safe_divide("revenue", "n_days", 0.0),
                "usual_sale": safe_divide("revenue", "n_sales", 0.0),
            }
        )
        .select(
            *day_grid.columns,
            "usual_rate",
            "usual_sale",
            log_lift(sum_recent("revenue"), sum_recent("n_days")).alias("recent_lift"),
            log_lift(F.col("weekday_revenue"), F.col("n_weekdays")).alias(
                "weekday_lift"
            ),
            (1 / (F.col("n_sales") + 1)).alias("scarcity"),
            F.log1p(missed_sales).alias("idleness"),
            *(
                (F.col("dow") == dow).cast("double").alias(name)
                for dow, name in enumerate(WEEKDAY_FEATURES, 1)
            ),
        )
        .filter(F.isnotnull("is_out"))
    )


def _normalize_by_usual_sales(amount_col: str) -> Column:
    """Divide an amount by the product's mean revenue per selling day, so that products are weighted equally."""
    return F.col(amount_col) / F.col("usual_sale")


def _fit_demand_model(in_stock: DataFrame) -> LinearModel:
    examples = in_stock.filter(F.col("usual_rate") > 0).select(
        _normalize_by_usual_sales("observed_sales").alias("label"),
        F.log(F.col("usual_rate") / F.col("usual_sale")).alias("offset"),
        *FEATURES,
    )
    if examples.filter(F.col("label") > 0).isEmpty():
        log.warning(
            "nothing sold on the in-stock days, so each product is expected to sell at its usual rate"
        )
        return LinearModel()
    return fit_glm(examples, FEATURES, family="poisson", offsetCol="offset")


def _lost_sales_share(out_of_stock: DataFrame) -> Column:
    """Estimate the share of expected revenue that is lost, segmented by stock count age and low versus zero stock."""
    segment = 2 * F.least("count_age", F.lit(MAX_COUNT_AGE)) + F.col("is_bare").cast(
        "int"
    )
    fill_rate = safe_divide(
        F.sum(_normalize_by_usual_sales("observed_sales")),
        F.sum(_normalize_by_usual_sales("expected_sales")),
        fallback=0.0,
    )
    fill_rates = dict(
        out_of_stock.filter(F.col("usual_rate") > 0)
        .groupBy(segment)
        .agg(round_float_noise(fill_rate))
        .collect()
    )
    lost_shares = [
        max(0.0, 1 - fill_rates.get(segment_id, 0.0))
        for segment_id in range(2 * (MAX_COUNT_AGE + 1))
    ]
    return F.get(F.lit(lost_shares), segment)


def unconstrained_demand(
    history: DataFrame,
    balances: DataFrame,
    trading_days: Sequence[date],
    cfg: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate demand per product and trading day, starting once the product has both a sale and a stock count.

    ``expected_sales`` is the predicted revenue for the day if in stock. ``lost_sales`` is the part of it
    lost to a stock-out, and ``unconstrained_demand`` is lost plus observed sales. Holdout days are excluded
    from training; the RMSE on in-stock holdout days is logged for the model and a product-mean baseline.
    """
    examples = materialize(
        demand_examples(build_trading_day_grid(history, balances, trading_days, cfg))
    )
    is_holdout = in_last_days(
        F.col("tbl_dt"), max(trading_days, default=None), cfg.holdout_days
    )
    is_in_stock = ~F.col("is_out")
    observed = F.col("observed_sales")

    model = _fit_demand_model(examples.filter(is_in_stock & ~is_holdout))
    scored = examples.withColumn(
        "expected_sales", round_float_noise(F.col("usual_rate") * F.exp(model.score()))
    )
    rmse_exprs = [
        F.sqrt(F.avg((observed - F.col(name)) ** 2))
        for name in ("expected_sales", "usual_rate")
    ]
    log.info(
        "unconstrained demand model_rmse=%s mean_rmse=%s",
        *scored.filter(is_in_stock & is_holdout).agg(*rmse_exprs).first(),
    )

    lost_sales = F.col("expected_sales") * _lost_sales_share(
        scored.filter(~is_in_stock & ~is_holdout)
    )
    return (
        scored.withColumn("lost_sales", F.when(is_in_stock, 0.0).otherwise(lost_sales))
        .select(
            "stock_code", "tbl_dt", "is_out", observed, "expected_sales", "lost_sales"
        )
        .withColumn("unconstrained_demand", observed + F.col("lost_sales"))
    )
