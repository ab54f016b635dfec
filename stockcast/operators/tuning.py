"""Model tuning: baseline comparison, grid search, tier threshold calibration and tier migration."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.config import DEFAULTS, Settings
from stockcast.functions.dates import month_start
from stockcast.functions.numeric import safe_divide, round_float_noise
from stockcast.functions.rules import TIERS, tier_of
from stockcast.functions.series import array_sum, total_sales
from stockcast.operators.backtest import (
    split_holdout,
    predict_holdout,
    score_predictions,
    filter_sold_in_holdout,
)
from stockcast.operators.forecast import fit_model, forecast_for_weekday
from stockcast.operators.history import drop_null_dates
from stockcast.operators.ordering import add_rank, ranked_percentile


def _restrict_to_training_period(
    products: DataFrame, trading_days: Sequence[date], cfg: Settings
) -> tuple[DataFrame, date | None]:
    """Return the products to score, with ``series`` limited to the training period, and the last training date."""
    as_of = max(trading_days, default=None)
    train_end = max(
        (day for day in trading_days if (as_of - day).days >= cfg.holdout_days),
        default=None,
    )
    split_df = split_holdout(
        filter_sold_in_holdout(products, as_of, cfg.holdout_days),
        as_of,
        cfg.holdout_days,
    )
    return split_df.withColumn("series", F.col("train")), train_end


def _model_error() -> Column:
    def absolute_error(entry: Column) -> Column:
        predicted = F.coalesce(
            forecast_for_weekday(F.dayofweek(entry["tbl_dt"])), F.lit(0.0)
        )
        return F.abs(entry["daily_sales"] - predicted)

    return array_sum("test", absolute_error)


def backtest_full_model(
    products: DataFrame, trading_days: Sequence[date], cfg: Settings = DEFAULTS
) -> DataFrame:
    """Compare the holdout WAPE of the full model and the weekday median baseline, by training-period tier."""
    split_df, train_end = _restrict_to_training_period(products, trading_days, cfg)
    fitted_df = fit_model(score_predictions(predict_holdout(split_df)), train_end, cfg)
    tier = F.when(F.size("train") > 0, F.col("tier")).otherwise("NEW")
    return fitted_df.groupBy(tier.alias("tier")).agg(
        F.sum("test_days").alias("n_rows"),
        F.sum("sum_actual").alias("sum_actual"),
        safe_divide(F.sum(_model_error()), F.sum("sum_actual")).alias("model_wape"),
        safe_divide(F.sum("sum_abs_err"), F.sum("sum_actual")).alias("baseline_wape"),
    )


def grid_search_settings(
    products: DataFrame,
    trading_days: Sequence[date],
    cfg: Settings = DEFAULTS,
    cap_percents: Sequence[int] = (90, 95, 100),
    trend_days: Sequence[int] = (14, 45, 90),
) -> DataFrame:
    """Rank each combination of outlier cap and trend window by holdout WAPE. All combinations share one shuffle."""

    def expand_param_grid(df: DataFrame) -> DataFrame:
        with_cap = df.withColumn("cap_percent", F.explode(F.lit(list(cap_percents))))
        return with_cap.withColumn("trend_days", F.explode(F.lit(list(trend_days))))

    param_cols = ["cap_percent", "trend_days"]
    split_df, train_end = _restrict_to_training_period(products, trading_days, cfg)
    errors = fit_model(
        expand_param_grid(split_df), train_end, cfg, *map(F.col, param_cols)
    ).select(
        *param_cols,
        F.size("test").alias("n_rows"),
        _model_error().alias("error"),
        total_sales("test").alias("actual")
    )
    # A placeholder row keeps each combination in the result even when there is nothing to score.
    placeholders = expand_param_grid(
        products.sparkSession.range(1, numPartitions=1).select(F.lit(0).alias("n_rows"))
    )
    return (
        errors.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(param_cols)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            safe_divide(F.sum("error"), F.sum("actual")).alias("pooled_wape"),
        )
        .withColumn(
            "rank_no",
            F.row_number().over(
                Window.orderBy(round_float_noise("pooled_wape"), *param_cols)
            ),
        )
    )


def tier_cut_calibration(
    stats: DataFrame, t1_percent: int = 22, t2_percent: int = 38
) -> DataFrame:
    """Find thresholds that put the given percentages of products in T1 and T2, and count the resulting tier changes."""
    avg_sales = stats.select(
        "stock_code", "tier", round_float_noise("avg_daily_sales").alias("level")
    )
    ranked_df = add_rank(avg_sales, [F.desc("level"), "stock_code"])
    t1_threshold, t2_threshold = ranked_df.agg(
        ranked_percentile("level", t1_percent),
        ranked_percentile("level", t1_percent + t2_percent),
    ).first()
    calibrated_cfg = (
        DEFAULTS
        if t1_threshold is None
        else Settings(t1_min_daily=t1_threshold, t2_min_daily=t2_threshold)
    )

    def summarize_tier(tier: str, threshold: float | None) -> Column:
        is_in_tier = F.col("new_tier") == tier
        return F.struct(
            F.lit(tier).alias("tier"),
            F.lit(threshold).cast("double").alias("min_daily"),
            F.count_if(is_in_tier).alias("n_products"),
            F.count_if(is_in_tier & (F.col("tier") != tier)).alias("n_moved"),
        )

    tier_summaries = F.array(
        *map(summarize_tier, TIERS, (t1_threshold, t2_threshold, None))
    )
    reclassified_df = ranked_df.withColumn("new_tier", tier_of("level", calibrated_cfg))
    return reclassified_df.agg(
        F.when(F.count("*") > 0, tier_summaries).alias("tiers")
    ).select(F.inline("tiers"))


def compute_tier_migration(history: DataFrame, cfg: Settings = DEFAULTS) -> DataFrame:
    """Count products by month-over-month tier transition. Tier NONE marks a month without sales."""
    month = F.col("month_start")
    # Repartition by product so that both product-month aggregations share one shuffle.
    monthly_tiers = (
        drop_null_dates(history)
        .repartition("stock_code")
        .groupBy("stock_code", month_start("tbl_dt").alias("sold_in"))
        .agg(tier_of(F.avg("daily_sales"), cfg).alias("tier"))
    )

    def tier_when(condition: Column) -> Column:
        return F.coalesce(F.max(F.when(condition, F.col("tier"))), F.lit("NONE"))

    # Each monthly tier is both that month's to_tier and the next month's from_tier.
    transitions = (
        monthly_tiers.withColumn(
            "month_start", F.explode(F.array("sold_in", F.add_months("sold_in", 1)))
        )
        .groupBy("stock_code", month)
        .agg(
            tier_when(F.col("sold_in") < month).alias("from_tier"),
            tier_when(F.col("sold_in") == month).alias("to_tier"),
        )
        .groupBy(month, "from_tier", "to_tier")
        .agg(F.count("*").alias("n_products"))
    )
    # Drop spurious transitions into the first month and out of the last. The window has at most 15 rows per month.
    global_window = Window.partitionBy()
    is_interior_month = (month > F.min(month).over(global_window)) & (
        month < F.max(month).over(global_window)
    )
    return (
        transitions.withColumn("is_inside", is_interior_month)
        .filter("is_inside")
        .drop("is_inside")
    )
