"""Weekday forecast model: weekday median times trend factor times monthly seasonality factor.

Each step takes and returns one row per product with its ``series`` (see ``history.build_sales_series``)
and preserves all other columns. The anchor date, cap and trend window may be columns, so the same
steps support multi-day backfills and parameter sweeps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.config import DEFAULTS, Settings
from stockcast.functions.dates import Day, to_date_column, in_last_days, weekdays
from stockcast.functions.numeric import clip, safe_divide
from stockcast.functions.series import (
    element_at_percentile,
    mean,
    median_sales,
    filter_by_day,
    filter_by_weekday,
    evaluate_once,
    array_sum,
)
from stockcast.operators.history import with_tier

# Fitted values below this magnitude are floating-point noise and are treated as zero.
FLAT_TOLERANCE = 1e-7


def add_sales_cap(products: DataFrame, percentile: int | Column) -> DataFrame:
    """Add ``sales_cap``, the given percentile of each product's daily sales."""
    return products.withColumn(
        "sales_cap", element_at_percentile("series", percentile)["daily_sales"]
    )


def winsorize(
    products: DataFrame, percentile: int | Column = DEFAULTS.cap_percent
) -> DataFrame:
    """Cap the amounts in ``series`` at ``sales_cap`` so that bulk orders do not distort the trend."""

    def cap_entry(entry: Column, cap: Column) -> Column:
        return F.when(
            entry["daily_sales"] > cap, entry.withField("daily_sales", cap)
        ).otherwise(entry)

    capped = evaluate_once(
        "sales_cap",
        lambda cap: F.transform("series", lambda entry: cap_entry(entry, cap)),
    )
    return add_sales_cap(products, percentile).withColumn("series", capped)


def overall_median(products: DataFrame) -> DataFrame:
    """Add ``overall_median``, the baseline for the trend and month factors and the fallback for unseen weekdays."""
    return products.withColumn("overall_median", median_sales("series"))


def month_median(products: DataFrame, anchor: Day) -> DataFrame:
    """Add ``month_median``, the median for the anchor's calendar month across all years."""
    same_month = filter_by_day(
        "series", lambda day: F.month(day) == F.month(to_date_column(anchor))
    )
    return products.withColumn("month_median", median_sales(same_month))


def trend_line(
    products: DataFrame, anchor: Day, days: int | Column = DEFAULTS.trend_days
) -> DataFrame:
    """Add a least-squares fit of revenue against days before the anchor, looking back ``days`` days.

    A positive ``slope`` means falling sales, and ``projected_today`` is the fitted value on the
    anchor date. Both are null unless ``n_days`` is at least two.
    """
    recent = filter_by_day("series", lambda day: in_last_days(day, anchor, days + 1))

    def age_in_days(entry: Column) -> Column:
        return F.datediff(to_date_column(anchor), entry["tbl_dt"])

    def centered_age(entry: Column) -> Column:
        return age_in_days(entry) - F.col("mean_age")

    ss_xy = array_sum(
        "recent",
        lambda entry: centered_age(entry)
        * (entry["daily_sales"] - F.col("mean_sales")),
    )
    ss_xx = array_sum("recent", lambda entry: centered_age(entry) ** 2)
    return (
        products.withColumn("recent", recent)
        .withColumns(
            {
                "n_days": F.size("recent").cast("long"),
                "mean_age": mean("recent", age_in_days),
                "mean_sales": mean("recent", lambda entry: entry["daily_sales"]),
            }
        )
        .withColumn("slope", F.try_divide(ss_xy, ss_xx))
        .withColumn(
            "projected_today", F.col("mean_sales") - F.col("slope") * F.col("mean_age")
        )
        .drop("recent", "mean_age", "mean_sales")
    )


def trend_factor(features: DataFrame, cfg: Settings = DEFAULTS) -> DataFrame:
    """Add ``trend_factor``: projection divided by overall median (1 without a fit), clipped to the tier's range."""
    raw_factor = F.col("trend_factor")
    tier = F.col("tier")
    clipped = (
        F.when(tier == "T1", clip(raw_factor, cfg.t1_trend_clip))
        .when(tier == "T2", clip(raw_factor, cfg.t2_trend_clip))
        .otherwise(clip(raw_factor, cfg.t3_trend_clip))
    )
    unclipped = F.coalesce(safe_divide("projected_today", "overall_median"), F.lit(1.0))
    return features.withColumn("trend_factor", unclipped).withColumn(
        "trend_factor", clipped
    )


def month_factor(features: DataFrame) -> DataFrame:
    """Add the unclipped ``month_factor``; null for products with no sales in the anchor's month."""
    return features.withColumn(
        "month_factor", safe_divide("month_median", "overall_median", fallback=1.0)
    )


def fit_model(
    products: DataFrame,
    anchor: Day,
    cfg: Settings = DEFAULTS,
    cap_percent: Column | None = None,
    trend_days: Column | None = None,
) -> DataFrame:
    """Add the tier and the features required by ``forecast_for_weekday``, and winsorize ``series``.

    The tier is derived from the same series before capping, so it is never stale. ``cap_percent``
    and ``trend_days`` override the settings per row.
    """
    return (
        with_tier(products, cfg)
        .transform(winsorize, cfg.cap_percent if cap_percent is None else cap_percent)
        .transform(overall_median)
        .transform(month_median, anchor)
        .transform(
            trend_line, anchor, cfg.trend_days if trend_days is None else trend_days
        )
        .transform(trend_factor, cfg)
        .transform(month_factor)
    )


def _apply_forecast_factors(weekday_median: Column) -> Column:
    baseline = F.coalesce(weekday_median, "overall_median")
    return baseline * F.col("trend_factor") * F.coalesce("month_factor", F.lit(1.0))


def forecast_for_weekday(dow: Column) -> Column:
    """Return a fitted model's forecast for a weekday; null for products with no sales."""
    return _apply_forecast_factors(median_sales(filter_by_weekday("series", dow)))


def expand_weekdays(products: DataFrame) -> DataFrame:
    """Explode each product into one row per ``dow``, from 1 (Sunday) to 7."""
    return products.withColumn("dow", F.explode(weekdays().cast("array<bigint>")))


def dow_median(product_weekdays: DataFrame) -> DataFrame:
    """Add ``dow_median``, the median for the row's weekday; null if the product has no sales on that weekday."""
    return product_weekdays.withColumn(
        "dow_median", median_sales(filter_by_weekday("series", F.col("dow")))
    )


def forecast(products: DataFrame, anchor: Day, cfg: Settings = DEFAULTS) -> DataFrame:
    """Build the forecast table: one row per product and weekday, with the forecast and its factors."""
    return dow_median(expand_weekdays(fit_model(products, anchor, cfg))).select(
        "stock_code",
        "tier",
        "dow",
        "dow_median",
        "trend_factor",
        "month_factor",
        _apply_forecast_factors(F.col("dow_median")).alias("forecast"),
    )


def forecast_for_day(forecasts: DataFrame, as_of: Day) -> DataFrame:
    """Filter the forecast table to the weekday of ``as_of``."""
    return forecasts.filter(F.col("dow") == F.dayofweek(to_date_column(as_of)))


def capped_history(products: DataFrame, cfg: Settings = DEFAULTS) -> DataFrame:
    """Explode ``series`` back into history rows, adding ``sales_cap`` and ``capped_sales``."""
    history = add_sales_cap(products, cfg.cap_percent).select(
        "stock_code", "sales_cap", F.inline("series")
    )
    capped_sales = F.least("daily_sales", "sales_cap").alias("capped_sales")
    return history.select(
        "stock_code", "tbl_dt", "daily_sales", "sales_cap", capped_sales
    )


def fit_trend_lines(
    products: DataFrame, anchor: Day, cfg: Settings = DEFAULTS
) -> DataFrame:
    """Fit a trend line for each product with sales on at least two days in the trend window."""

    def snap_to_zero(col_name: str) -> Column:
        return (
            F.when(F.abs(col_name) < FLAT_TOLERANCE, 0.0)
            .otherwise(F.col(col_name))
            .alias(col_name)
        )

    recent = filter_by_day(
        "series", lambda day: in_last_days(day, anchor, cfg.trend_days + 1)
    )
    fits = trend_line(
        winsorize(products.filter(F.size(recent) >= 2), cfg.cap_percent),
        anchor,
        cfg.trend_days,
    )
    return fits.select(
        "stock_code", "n_days", snap_to_zero("slope"), snap_to_zero("projected_today")
    )
