"""Data quality audits for the KPI table: threshold tuning, stock count freshness and out-of-stock flag accuracy."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.config import DEFAULTS, Range, Settings
from stockcast.functions.dates import Day, to_date_array
from stockcast.functions.numeric import safe_divide, round_float_noise
from stockcast.functions.rules import TIERS, is_below_threshold
from stockcast.functions.series import filter_by_day, total_sales
from stockcast.operators.kpi import corrected_forecast, compute_demand_outlook, flag_oos
from stockcast.schemas import KPI_KEY
from stockcast.sources.scratch import materialize

# Expected product shares with well-tuned settings: tiers within ten percentage points of 22/38/40, about a
# quarter of products out of stock, and at least a tenth with a fitted trend.
HEALTHY_SHARE_RANGES = {
    "tier_t1": (0.12, 0.32),
    "tier_t2": (0.28, 0.48),
    "tier_t3": (0.3, 0.5),
    "without_trend": (0.0, 0.9),
    "out_of_stock": (0.2, 0.3),
}


def check_refresh_health(
    forecasts: DataFrame,
    kpis: DataFrame,
    healthy_ranges: Mapping[str, Range] = HEALTHY_SHARE_RANGES,
) -> DataFrame:
    """Return one row per refresh sanity check, with the share of products, its expected range and ``is_healthy``.

    An out-of-range share suggests that the thresholds do not suit the data, for example after a currency change.
    """

    def compute_shares(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
        checks = [
            F.struct(
                F.lit(name).alias("check_name"),
                F.avg(condition.cast("double")).alias("share"),
                F.lit(float(healthy_ranges[name][0])).alias("min_share"),
                F.lit(float(healthy_ranges[name][1])).alias("max_share"),
            )
            for name, condition in conditions.items()
        ]
        return df.agg(F.array(checks).alias("checks")).select(F.inline("checks"))

    tier_conditions = {f"tier_{tier.lower()}": F.col("tier") == tier for tier in TIERS}
    forecast_checks = compute_shares(
        forecasts.filter(F.col("dow") == 1),
        {**tier_conditions, "without_trend": round_float_noise("trend_factor") == 1},
    )
    is_healthy = F.coalesce(
        F.col("share").between(F.col("min_share"), F.col("max_share")), F.lit(False)
    )
    return forecast_checks.unionByName(
        compute_shares(kpis, {"out_of_stock": F.col("is_oos")})
    ).withColumn("is_healthy", is_healthy)


def find_stale_counts(
    balance: DataFrame, products: DataFrame, anchor: Day, cfg: Settings = DEFAULTS
) -> DataFrame:
    """Find products that are in stock by a stale count but below the threshold after subtracting later sales.

    Unless restocked, these products are out of stock, so they should be recounted first.
    """
    sales_since_count = filter_by_day("series", lambda day: day > F.col("counted_on"))
    stale_counts = balance.filter(F.col("counted_on") < F.col("observation_date"))
    counts_with_sales = stale_counts.join(products, "stock_code").withColumn(
        "sold_since_count", total_sales(sales_since_count)
    )
    # Materialize so that Spark does not fit the model a second time inside the filter.
    outlook = materialize(
        compute_demand_outlook(counts_with_sales, anchor, anchor, cfg)
    )
    return (
        flag_oos(corrected_forecast(outlook), cfg)
        .withColumn(
            "estimated_balance", F.col("current_balance") - F.col("sold_since_count")
        )
        .filter(
            ~F.col("is_oos")
            & is_below_threshold(F.col("estimated_balance"), F.col("oos_threshold"))
        )
        .select(
            "stock_code",
            "counted_on",
            "current_balance",
            "sold_since_count",
            "estimated_balance",
            "oos_threshold",
        )
    )


def evaluate_stockout_flags(
    snapshots: DataFrame, history: DataFrame, trading_days: Sequence[date]
) -> DataFrame:
    """Measure, per tier, how well past flags predicted a shortfall (next trading day's sales exceeding the balance).

    ``snapshots`` holds the KPI rows for all but the last of the sorted ``trading_days``. ``hit_rate`` is precision
    (the share of flags followed by a shortfall) and ``warned_share`` is recall (the share of shortfalls flagged).
    """
    previous_trading_day = F.map_from_arrays(
        to_date_array(trading_days[1:]), to_date_array(trading_days[:-1])
    )[F.col("tbl_dt")]
    next_day_sales = history.withColumn(
        "observation_date", previous_trading_day
    ).filter(F.isnotnull("observation_date"))
    is_shortfall = F.coalesce(
        is_below_threshold(F.col("current_balance"), F.col("daily_sales")), F.lit(False)
    )
    return (
        snapshots.join(next_day_sales, KPI_KEY, "left")
        .groupBy("tier")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("is_oos").alias("n_flagged"),
            F.count_if(is_shortfall).alias("n_short"),
            F.count_if(F.col("is_oos") & is_shortfall).alias("n_warned"),
        )
        .withColumns(
            {
                "hit_rate": safe_divide("n_warned", "n_flagged"),
                "warned_share": safe_divide("n_warned", "n_short"),
            }
        )
    )


def imputation_agreement(kpis: DataFrame, imputed: DataFrame) -> DataFrame:
    """Measure, per tier, how often imputed and counted balances give the same flag, for products that have both."""
    counted_oos = F.col("is_oos")
    imputed_oos = is_below_threshold(F.col("imputed_balance"), F.col("oos_threshold"))
    return (
        kpis.join(
            imputed.select(
                "stock_code", F.col("current_balance").alias("imputed_balance")
            ),
            "stock_code",
        )
        .groupBy("tier")
        .agg(
            F.count("*").alias("n_products"),
            F.count_if(counted_oos).alias("n_oos_counted"),
            F.count_if(imputed_oos).alias("n_oos_imputed"),
            F.count_if(counted_oos & imputed_oos).alias("n_oos_both"),
            F.avg((counted_oos == imputed_oos).cast("double")).alias("agreement"),
        )
    )
