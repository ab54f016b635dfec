"""Backtests of the weekday median forecast, and the bias correction derived from them.

Backtests use uncapped revenue and score only days with sales. ``products`` has one row per product with
its ``series`` (see ``history.build_sales_series``).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.config import DEFAULTS, Settings
from stockcast.functions.dates import Day, before_last_days, in_last_days, period_ends
from stockcast.functions.numeric import clip, safe_divide
from stockcast.functions.series import (
    median_sales,
    filter_by_day,
    filter_by_weekday,
    evaluate_once,
    array_sum,
    array_scan,
)

WALK_FORWARD_WEEKS = 8


def filter_sold_in_holdout(products: DataFrame, anchor: Day, days: int) -> DataFrame:
    """Keep products with at least one sale in the holdout period."""
    return products.filter(
        F.exists("series", lambda entry: in_last_days(entry["tbl_dt"], anchor, days))
    )


def split_holdout(
    products: DataFrame, anchor: Day, days: int = DEFAULTS.holdout_days
) -> DataFrame:
    """Split ``series`` into ``test`` (the last ``days`` days up to the anchor) and ``train`` (all earlier days)."""
    return products.withColumns(
        {
            "train": filter_by_day(
                "series", lambda day: before_last_days(day, anchor, days)
            ),
            "test": filter_by_day(
                "series", lambda day: in_last_days(day, anchor, days)
            ),
        }
    )


def predict_holdout(split_df: DataFrame) -> DataFrame:
    """Add ``predictions``: each test day's actual and forecast (its weekday's training median, or 0 if none)."""

    def predict_day(entry: Column, train: Column) -> Column:
        return F.struct(
            entry["tbl_dt"].alias("tbl_dt"),
            entry["daily_sales"].alias("actual"),
            F.coalesce(
                median_sales(filter_by_weekday(train, entry["dow"])), F.lit(0.0)
            ).alias("forecast"),
        )

    predictions = evaluate_once(
        "train",
        lambda train: F.transform("test", lambda entry: predict_day(entry, train)),
    )
    return split_df.withColumn("predictions", predictions)


def score_predictions(predictions_df: DataFrame) -> DataFrame:
    """Add the totals of ``predictions`` and ``wape``, the absolute error as a share of actual revenue."""
    return predictions_df.withColumns(
        {
            "sum_abs_err": array_sum(
                "predictions", lambda day: F.abs(day["actual"] - day["forecast"])
            ),
            "sum_actual": array_sum("predictions", lambda day: day["actual"]),
            "sum_forecast": array_sum("predictions", lambda day: day["forecast"]),
            "test_days": F.size("predictions").cast("long"),
        }
    ).withColumn("wape", safe_divide("sum_abs_err", "sum_actual"))


def bias_correction(accuracy: DataFrame, cfg: Settings = DEFAULTS) -> DataFrame:
    """Add ``bias_raw`` (actual / forecast revenue, or 1 if the forecast is 0) and the clipped ``bias_correction``."""
    with_raw_bias = accuracy.withColumn(
        "bias_raw", safe_divide("sum_actual", "sum_forecast", fallback=1.0)
    )
    return with_raw_bias.withColumn(
        "bias_correction", clip(F.col("bias_raw"), cfg.bias_clip)
    )


def backtest(products: DataFrame, anchor: Day, cfg: Settings = DEFAULTS) -> DataFrame:
    """Add all accuracy metrics. Products with no sales in the holdout get a null ``wape`` and a bias of 1."""
    predictions_df = predict_holdout(split_holdout(products, anchor, cfg.holdout_days))
    return bias_correction(score_predictions(predictions_df), cfg).drop(
        "train", "test", "predictions"
    )


def holdout_predictions(
    products: DataFrame, anchor: Day, cfg: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per product and holdout day with sales, including the forecast and its absolute error."""
    split_df = split_holdout(
        filter_sold_in_holdout(products, anchor, cfg.holdout_days),
        anchor,
        cfg.holdout_days,
    )
    # The arrays are never empty here. inline_outer stops Spark from recomputing the predictions to check that.
    daily_predictions = predict_holdout(split_df).select(
        "stock_code", F.inline_outer("predictions")
    )
    return daily_predictions.select(
        "stock_code",
        "tbl_dt",
        F.dayofweek("tbl_dt").alias("dow"),
        "actual",
        "forecast",
        F.abs(F.col("actual") - F.col("forecast")).alias("abs_err"),
    )


def forecast_accuracy(
    products: DataFrame, anchor: Day, cfg: Settings = DEFAULTS
) -> DataFrame:
    """Build the accuracy table: error metrics and bias correction for each product with sales in the holdout."""
    return backtest(
        filter_sold_in_holdout(products, anchor, cfg.holdout_days), anchor, cfg
    ).drop("series")


def walk_forward_backtest(
    products: DataFrame,
    anchor: Day,
    cfg: Settings = DEFAULTS,
    weeks: int = WALK_FORWARD_WEEKS,
) -> DataFrame:
    """Run the backtest over successive holdout periods, training each fold only on earlier days."""
    week_end = F.col("week_end")
    folds = products.withColumn(
        "week_end", F.explode(period_ends(anchor, weeks, cfg.holdout_days))
    )
    return backtest(
        filter_sold_in_holdout(folds, week_end, cfg.holdout_days), week_end, cfg
    ).select(
        "stock_code",
        "week_end",
        "test_days",
        "sum_actual",
        "sum_forecast",
        "sum_abs_err",
        "wape",
    )


def running_bias_correction(
    walk_forward: DataFrame, cfg: Settings = DEFAULTS
) -> DataFrame:
    """Update each product's bias by exponential smoothing (alpha = 0.5) of its weekly actual-to-forecast ratio.

    Each week's forecast is corrected using only earlier weeks, which avoids leakage.
    """

    def update_bias(bias: Column, week: Column) -> Column:
        smoothed = (bias + F.try_divide(week["sum_actual"], week["sum_forecast"])) / 2
        return F.when(
            week["sum_forecast"] > 0, clip(smoothed, cfg.bias_clip)
        ).otherwise(bias)

    # The collected list has one entry per backtested week.
    weeks = F.sort_array(
        F.collect_list(F.struct("week_end", "sum_actual", "sum_forecast"))
    )
    bias_before = F.get("biases", "position")
    bias_after = F.get("biases", F.col("position") + 1)
    return (
        walk_forward.groupBy("stock_code")
        .agg(weeks.alias("weeks"))
        .withColumn("biases", array_scan("weeks", F.lit(1.0), update_bias))
        .select("stock_code", "biases", F.posexplode("weeks").alias("position", "week"))
        .select(
            "stock_code",
            "week.week_end",
            bias_before.alias("bias_before"),
            bias_after.alias("bias_after"),
            (F.col("week.sum_forecast") * bias_before).alias("corrected_forecast"),
        )
    )
