"""Reconcile stock readings with sales to find stockouts, lost sales and inconsistent readings.

``balances`` has one row per product and day (see ``balance.daily_balances``). Like the history, it has at
most one row per product per calendar day, which bounds the size of every per-product window partition here.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.config import DEFAULTS, Settings
from stockcast.functions.cleaning import reading_recency_key
from stockcast.functions.dates import (
    Day,
    to_date_column,
    to_date_array,
    before_last_days,
    in_last_days,
)
from stockcast.functions.numeric import safe_divide, round_float_noise
from stockcast.functions.rules import assign_status_color
from stockcast.operators.history import drop_null_dates
from stockcast.operators.ordering import add_preceding_max
from stockcast.partitioning import limit_task_size, spread
from stockcast.sources.scratch import materialize

# Lost sales below this value are treated as floating-point noise.
MIN_LOST_SALES = 1e-6
# A run of days without sales is flagged as suspect if its probability is below this value.
SIGNIFICANCE_LEVEL = 0.05

COLOR_CHANGE_COLUMNS = [
    "reading_id",
    "stock_code",
    "observation_date",
    "old_color",
    "balance_color",
    "current_balance",
]


def find_stockout_episodes(balances: DataFrame, cfg: Settings = DEFAULTS) -> DataFrame:
    """Find each run of consecutive readings below the out-of-stock floor, with its recovery date."""
    product_window = Window.partitionBy("stock_code").orderBy("observation_date")
    is_low = F.col("current_balance") < cfg.oos_floor
    return (
        balances.withColumns(
            {
                "good_counts_before": F.count_if(~is_low).over(product_window),
                "next_date": F.lead("observation_date").over(product_window),
            }
        )
        .filter(is_low)
        .groupBy("stock_code", "good_counts_before")
        .agg(
            F.min("observation_date").alias("start_date"),
            F.max("observation_date").alias("last_low_date"),
            F.max_by("next_date", "observation_date").alias("recovered_date"),
            F.count("*").alias("n_counts"),
            F.min("current_balance").alias("min_balance"),
        )
        .drop("good_counts_before")
    )


def detect_color_changes(
    readings: DataFrame, state: DataFrame | None = None, cfg: Settings = DEFAULTS
) -> DataFrame:
    """Return the readings that change a product's status color, evaluated in arrival order.

    ``readings`` must already be validated, and ``state`` holds each product's latest prior reading. A
    reading is accepted only if it is newer than all preceding ones, which excludes duplicates. The
    latest reading so far therefore always determines the current color.
    """
    df = readings.distinct().withColumn("is_new", F.lit(True))
    if state is not None:
        df = df.unionByName(
            state.select(readings.columns).withColumn("is_new", F.lit(False))
        )
    df = add_preceding_max(
        df,
        ["stock_code"],
        ["is_new", "received_at", "reading_id"],
        reading_recency_key(),
        "before",
    )
    is_accepted = F.isnull("before") | (reading_recency_key() > F.col("before"))
    old_color = F.when(
        F.isnotnull("before"), assign_status_color(F.col("before.current_balance"), cfg)
    )
    return (
        df.filter(F.col("is_new") & is_accepted)
        .withColumns(
            {
                "old_color": old_color,
                "balance_color": assign_status_color(F.col("current_balance"), cfg),
            }
        )
        .filter(~F.col("old_color").eqNullSafe(F.col("balance_color")))
        .select(COLOR_CHANGE_COLUMNS)
    )


def build_stock_timeline(
    history: DataFrame, balances: DataFrame, rows_per_product: int = 0
) -> DataFrame:
    """Return one row per product and ``day`` with sales or a reading; whichever is missing is null.

    Sales and readings are materialized and counted first to size the partitions for per-product windows.
    Callers that fill in more days should pass the maximum expected ``rows_per_product``.
    """
    sales = drop_null_dates(history).select(
        "stock_code", F.col("tbl_dt").alias("day"), "daily_sales"
    )
    readings = balances.select(
        "stock_code", F.col("observation_date").alias("day"), "current_balance"
    )
    events = sales.unionByName(readings, allowMissingColumns=True)
    with limit_task_size(events):
        events = materialize(events)
    n_events, n_products = events.agg(
        F.count("*"), F.approx_count_distinct("stock_code")
    ).first()
    return (
        spread(events, max(n_events, n_products * rows_per_product), "stock_code")
        .groupBy("stock_code", "day")
        .agg(
            F.max("daily_sales").alias("daily_sales"),
            F.max("current_balance").alias("current_balance"),
        )
    )


def build_stock_intervals(
    history: DataFrame,
    balances: DataFrame,
    anchor: Day,
    cfg: Settings = DEFAULTS,
    rows_per_product: int = 0,
) -> DataFrame:
    """Build intervals from each product's first sale to the anchor, without expanding to one row per day.

    Each row covers the ``n_days`` days until the next row. The latest reading is forward-filled as
    ``counted_on`` and ``counted_balance``, and ``is_out`` flags a balance below the floor. All three are
    null before the first reading. See ``build_stock_timeline`` for ``rows_per_product``.
    """
    day = F.col("day")
    end_exclusive = F.date_add(to_date_column(anchor), 1)
    product_window = Window.partitionBy("stock_code").orderBy(day)
    return (
        build_stock_timeline(history, balances, rows_per_product)
        .filter(day < end_exclusive)
        .withColumns(
            {
                "has_sold": F.count("daily_sales").over(product_window) > 0,
                "counted_balance": F.last("current_balance", ignorenulls=True).over(
                    product_window
                ),
                "counted_on": F.max(F.when(F.isnotnull("current_balance"), day)).over(
                    product_window
                ),
                "n_days": F.datediff(
                    F.coalesce(F.lead(day).over(product_window), end_exclusive), day
                ),
            }
        )
        .filter("has_sold")
        .drop("has_sold")
        .withColumn("is_out", F.col("counted_balance") < cfg.oos_floor)
    )


def estimate_lost_sales(
    history: DataFrame, balances: DataFrame, anchor: Day, cfg: Settings = DEFAULTS
) -> DataFrame:
    """Estimate lost sales on out-of-stock days: expected sales at the product's average rate minus actual sales."""
    days_out = F.sum(F.when(F.col("is_out"), F.col("n_days")))
    shortfall = F.col("expected_sales") - F.col("actual_sales")
    return (
        build_stock_intervals(history, balances, anchor, cfg)
        .groupBy("stock_code")
        .agg(
            days_out.alias("days_out"),
            (days_out * (F.sum("daily_sales") / F.sum("n_days"))).alias(
                "expected_sales"
            ),
            F.coalesce(
                F.sum(F.when(F.col("is_out"), F.col("daily_sales"))), F.lit(0.0)
            ).alias("actual_sales"),
        )
        .filter(F.col("days_out") > 0)
        .withColumn(
            "lost_sales", F.when(shortfall < MIN_LOST_SALES, 0.0).otherwise(shortfall)
        )
    )


def compare_sales_to_stock(history: DataFrame, balances: DataFrame) -> DataFrame:
    """Match each sale date to the latest earlier reading and flag when sales since then exceed its balance."""
    product_window = Window.partitionBy("stock_code").orderBy("day")
    reading = F.when(
        F.isnotnull("current_balance"),
        F.struct(F.col("day").alias("counted_on"), "current_balance"),
    )
    prev_reading = F.last(reading, ignorenulls=True).over(
        product_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    reading_window = Window.partitionBy("stock_code", "counted_on").orderBy("tbl_dt")
    return (
        build_stock_timeline(history, balances)
        .withColumn("last_count", prev_reading)
        .filter(F.isnotnull("daily_sales") & F.isnotnull("last_count"))
        .select(
            "stock_code", F.col("day").alias("tbl_dt"), "daily_sales", "last_count.*"
        )
        .withColumn("sold_since_count", F.sum("daily_sales").over(reading_window))
        .withColumn(
            "oversold", round_float_noise("sold_since_count") > F.col("current_balance")
        )
    )


def silent_products(
    history: DataFrame, trading_days: Sequence[date], cfg: Settings = DEFAULTS
) -> DataFrame:
    """Find products with sales in the trend window but none recently, with the probability of that gap.

    The probability assumes that a product sells on each trading day at the rate observed in the window.
    """
    anchor = max(trading_days, default=None)
    dates_desc = sorted(
        (day for day in trading_days if (anchor - day).days <= cfg.trend_days),
        reverse=True,
    )
    no_sale_probability = 1 - safe_divide("active_days", F.lit(len(dates_desc)))
    return (
        history.filter(in_last_days(F.col("tbl_dt"), anchor, cfg.trend_days + 1))
        .groupBy("stock_code")
        .agg(F.max("tbl_dt").alias("last_sale_dt"), F.count("*").alias("active_days"))
        .filter(before_last_days(F.col("last_sale_dt"), anchor, cfg.recent_days))
        .withColumn(
            "silent_days",
            F.array_position(to_date_array(dates_desc), F.col("last_sale_dt")) - 1,
        )
        .withColumn("silence_chance", F.pow(no_sale_probability, "silent_days"))
        .withColumn(
            "is_suspect", round_float_noise("silence_chance") < SIGNIFICANCE_LEVEL
        )
    )


def _sum_sales_next_24h(sales: DataFrame, reading_times: DataFrame) -> DataFrame:
    """Sum a product's sales in the 24 hours after each distinct reading time, omitting times with no sales.

    A range join would pair every reading of a high-volume product with every nearby sale. Instead, the
    24 hours are split at midnight into two segments, each computed as a running total from midnight:
    backwards through the reading's day, and forwards through the next.
    """
    event_time = F.col("at")
    is_reading = F.col("is_moment")
    day = F.to_date(event_time)
    segments = (
        sales.withColumn("first_sale_at", event_time)
        .unionByName(reading_times, allowMissingColumns=True)
        .withColumn("is_moment", F.isnull("first_sale_at"))
        .withColumn("direction", F.explode(F.lit([-1, 1])))
        .withColumn(
            "reading_day",
            F.when(is_reading | (F.col("direction") < 0), day).otherwise(
                F.date_sub(day, 1)
            ),
        )
        .join(
            reading_times.select("stock_code", day.alias("reading_day")),
            ["stock_code", "reading_day"],
            "left_semi",
        )
    )
    # Break ties by treating a reading as later than a sale at the same time of day. This excludes sales
    # at the reading time and includes those exactly 24 hours later.
    sort_keys = [event_time - day.cast("timestamp_ntz"), is_reading.cast("int")]
    segment_window = (
        Window.partitionBy("stock_code", "reading_day", "direction")
        .orderBy([sort_key * F.col("direction") for sort_key in sort_keys])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    aggregates = {
        "n_lines": F.sum("n_lines"),
        "revenue": F.sum("revenue"),
        "first_sale_at": F.min("first_sale_at"),
    }
    return (
        segments.withColumns(
            {name: agg.over(segment_window) for name, agg in aggregates.items()}
        )
        .filter(is_reading & F.isnotnull("first_sale_at"))
        .groupBy("stock_code", "reading_day", "at")
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
    )


def sum_sales_after_readings(sales: DataFrame, readings: DataFrame) -> DataFrame:
    """Sum the product's sales in the 24 hours after each reading, omitting readings with no sales.

    Both inputs have ``stock_code`` and the timestamp ``at``. ``sales`` has ``n_lines`` and ``revenue`` per
    timestamp, and ``readings`` has ``reading_id`` and is deduplicated. Readings at the same time share one
    result, so work per product and day is bounded by the number of distinct timestamps, regardless of volume.
    """
    join_keys = ["stock_code", "at"]
    return readings.distinct().join(
        _sum_sales_next_24h(sales, readings.select(join_keys).distinct()), join_keys
    )
