"""Stock balances from the inventory feed, or imputed from recent sales when no feed is available."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.config import DEFAULTS, Settings
from stockcast.functions.cleaning import (
    is_valid_reading,
    normalize_product_code,
    reading_recency_key,
)
from stockcast.functions.dates import Day, to_date_column, in_last_days


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a product code, a date and a finite balance, and normalize the code."""
    return readings.filter(is_valid_reading()).withColumn(
        "stock_code", normalize_product_code()
    )


def get_last_count_date(readings: DataFrame) -> date | None:
    """Return the latest observation date, ignoring dates outside the years 1 to 9999."""
    return (
        readings.filter(F.year("observation_date").between(1, 9999))
        .agg(F.max("observation_date"))
        .first()[0]
    )


def newest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest of each product's valid readings, by observation date, then received time, then ID."""
    latest = readings.groupBy("stock_code").agg(
        F.max(reading_recency_key()).alias("newest")
    )
    return latest.select("stock_code", "newest.*")


def newest_per_day(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate valid readings to the last received per product and day, adding any extra ``aggregates``."""
    latest = F.max(F.struct("received_at", "reading_id", "current_balance")).alias(
        "newest"
    )
    daily_readings = readings.groupBy("stock_code", "observation_date").agg(
        latest, *aggregates
    )
    return daily_readings.select("*", "newest.*").drop("newest")


def daily_balances(readings: DataFrame) -> DataFrame:
    """Return the last valid reading received per product and day, with the number of duplicates dropped."""
    daily_readings = newest_per_day(
        filter_valid_readings(readings), (F.count("*") - 1).alias("n_dropped")
    )
    return daily_readings.select(
        "stock_code", "observation_date", "reading_id", "current_balance", "n_dropped"
    )


def balance_snapshot(readings: DataFrame, anchor: Day) -> DataFrame:
    """Return each product's latest balance as of the anchor date, regardless of the reading's age."""
    readings_to_date = filter_valid_readings(readings).filter(
        F.col("observation_date") <= to_date_column(anchor)
    )
    return newest_readings(readings_to_date).select(
        "stock_code",
        "current_balance",
        F.col("observation_date").alias("counted_on"),
        to_date_column(anchor).alias("observation_date"),
    )


def recent_sales(
    history: DataFrame, anchor: Day, days: int = DEFAULTS.recent_days
) -> DataFrame:
    """Sum revenue over the last ``days`` days as ``recent_sum``, for products with sales in that window."""
    recent = history.filter(in_last_days(F.col("tbl_dt"), anchor, days))
    return recent.groupBy("stock_code").agg(F.sum("daily_sales").alias("recent_sum"))


def _hash_fraction(key: str, seed: int) -> Column:
    """Hash the seed and key to [0, 1). Unlike ``rand``, this is deterministic across retries and repartitioning."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / float(16**8)


def imputed_balance(
    history: DataFrame, anchor: Day, cfg: Settings = DEFAULTS
) -> DataFrame:
    """Impute stock balances as recent revenue times a deterministic per-product factor."""
    min_cover, max_cover = cfg.imputed_cover
    cover_factor = min_cover + (max_cover - min_cover) * _hash_fraction(
        "stock_code", cfg.imputed_seed
    )
    return recent_sales(history, anchor, cfg.recent_days).withColumns(
        {
            "current_balance": F.col("recent_sum") * cover_factor,
            "observation_date": to_date_column(anchor),
        }
    )
