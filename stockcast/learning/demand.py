"""Global quantile regression model for the median or an upper percentile of revenue per selling day.

Training data is built by replaying the backtest. Each dated selling day before the holdout is an example,
with features computed from the product's history before that week. Holdout features are computed the
same way, which prevents target leakage. Revenue is modeled on a log scale relative to each product's
median, so high- and low-volume products can share one model.
"""

import logging

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockcast.config import DEFAULTS, Settings
from stockcast.functions.dates import DAY_NAMES, Day, to_date_column
from stockcast.functions.numeric import clip, safe_divide, round_float_noise
from stockcast.functions.rules import stockout_threshold
from stockcast.learning.linear import fit_quantile
from stockcast.sources.scratch import materialize

log = logging.getLogger(__name__)

RECENT_WEEKS = 4
# Pseudo-count of zero-lift days, used to shrink small-sample means towards zero.
PRIOR_DAYS = 6
# Maximum deviation of a prediction from the median, on the log scale.
MAX_ADJUSTMENT = 12.0

WEEKDAY_FEATURES = [f"is_{name.lower()}" for name in DAY_NAMES]
FEATURES = [
    "overall_lift",
    "recent_lift",
    "weekday_lift",
    "upper_spread",
    "inner_spread",
    "scarcity",
    "scarce_level",
    "is_new",
    *WEEKDAY_FEATURES,
]


def _shrunk_lift(window: WindowSpec, beyond: Column | float = 0.0) -> Column:
    """Return the window's mean log-sales lift over the product median plus ``beyond``, shrunk for small samples."""
    n_days = F.count("*").over(window)
    excess = F.coalesce(F.sum("log_sales").over(window), F.lit(0.0)) - n_days * (
        F.col("level") + beyond
    )
    return excess / (n_days + PRIOR_DAYS)


def build_demand_examples(
    products: DataFrame, anchor: Day, cfg: Settings = DEFAULTS
) -> DataFrame:
    """Build one row of features and ``label`` per product and dated selling day, up to the anchor date.

    Features are window aggregates over the product's previous weeks, so window size is bounded by the date range.
    """
    dow = F.col("dow")
    week = F.col("week")
    level = F.col("level")
    product_window = Window.partitionBy("stock_code").orderBy(week)
    weekday_window = Window.partitionBy("stock_code", dow)
    history_window = product_window.rangeBetween(Window.unboundedPreceding, -1)
    weekday_history_window = weekday_window.orderBy(week).rangeBetween(
        Window.unboundedPreceding, -1
    )

    n_observed = F.count("*").over(history_window)
    quantiles = F.coalesce(
        F.percentile("log_sales", [0.25, 0.5, 0.75, 0.9]).over(history_window),
        F.lit([0.0] * 4),
    )
    p25, median, p75, p90 = (F.col("quantiles")[i] for i in range(4))
    shrinkage_factor = n_observed / (n_observed + PRIOR_DAYS)
    scarcity = 1 / F.sqrt(n_observed + 1)
    # Give the global weekday effect more weight when the product has little history for that weekday.
    prior_weight = PRIOR_DAYS / (F.count("*").over(weekday_history_window) + PRIOR_DAYS)
    # percentile_approx is exact here because each product has few dates per weekday.
    baseline = F.percentile_approx(F.when(week < 0, F.col("actual")), 0.5).over(
        weekday_window
    )
    return (
        products.select(
            "stock_code", F.inline("series").alias("actual", "tbl_dt", "dow")
        )
        .filter(F.col("tbl_dt") <= to_date_column(anchor))
        .withColumn(
            "week",
            F.ceil(F.datediff("tbl_dt", to_date_column(anchor)) / cfg.holdout_days),
        )
        .withColumn("log_sales", F.log1p("actual"))
        .withColumn("quantiles", quantiles)
        .withColumn("level", median)
        .withColumn("overall_lift", _shrunk_lift(history_window))
        .select(
            "stock_code",
            "tbl_dt",
            "actual",
            (week == 0).alias("held_out"),
            level,
            (F.col("log_sales") - level).alias("label"),
            # Errors are monetary, so upweight high-revenue products, but sublinearly so that none dominates the fit.
            F.exp(level / 2).alias("weight"),
            "overall_lift",
            _shrunk_lift(
                product_window.rangeBetween(-RECENT_WEEKS, -1),
                beyond=F.col("overall_lift"),
            ).alias("recent_lift"),
            (shrinkage_factor * (p90 - level)).alias("upper_spread"),
            (shrinkage_factor * (p75 - p25)).alias("inner_spread"),
            scarcity.alias("scarcity"),
            (scarcity * level).alias("scarce_level"),
            (n_observed == 0).cast("double").alias("is_new"),
            _shrunk_lift(weekday_history_window, beyond=F.col("overall_lift")).alias(
                "weekday_lift"
            ),
            *(
                ((dow == day).cast("double") * prior_weight).alias(name)
                for day, name in enumerate(WEEKDAY_FEATURES, 1)
            ),
            F.coalesce(baseline, F.lit(0.0)).alias("baseline"),
        )
    )


def _predict_holdout_quantiles(
    products: DataFrame, anchor: Day, quantile: float, cfg: Settings
) -> DataFrame:
    examples = materialize(build_demand_examples(products, anchor, cfg))
    model = fit_quantile(examples.filter(~F.col("held_out")), FEATURES, quantile)
    estimate = F.expm1(
        F.col("level") + clip(model.score(), (-MAX_ADJUSTMENT, MAX_ADJUSTMENT))
    )
    return examples.filter("held_out").withColumn(
        "estimate", round_float_noise(F.greatest(estimate, F.lit(0.0)))
    )


def learned_forecast(
    products: DataFrame, anchor: Day, cfg: Settings = DEFAULTS
) -> DataFrame:
    """Return model and weekday-median baseline forecasts for each holdout selling day, and log their pooled WAPE."""
    predictions = _predict_holdout_quantiles(products, anchor, 0.5, cfg).select(
        "stock_code",
        "tbl_dt",
        "actual",
        "baseline",
        F.col("estimate").alias("predicted"),
    )
    wape_exprs = [
        safe_divide(F.sum(F.abs(F.col("actual") - F.col(name))), F.sum("actual"))
        for name in ("predicted", "baseline")
    ]
    log.info(
        "learned forecast model_wape=%s baseline_wape=%s",
        *predictions.agg(*wape_exprs).first(),
    )
    return predictions


def learned_thresholds(
    products: DataFrame,
    anchor: Day,
    cfg: Settings = DEFAULTS,
    service_level: float = 0.9,
) -> DataFrame:
    """Return learned daily stock thresholds at ``service_level`` alongside rule-based ones, and log their coverage."""
    thresholds = _predict_holdout_quantiles(
        products, anchor, service_level, cfg
    ).select(
        "stock_code",
        "tbl_dt",
        "actual",
        stockout_threshold(F.col("baseline"), cfg.oos_floor, cfg.threshold_days).alias(
            "rule_threshold"
        ),
        F.col("estimate").alias("learned_threshold"),
    )
    coverage_exprs = [
        F.avg((F.col("actual") <= F.col(name)).cast("int"))
        for name in ("learned_threshold", "rule_threshold")
    ]
    log.info(
        "learned threshold coverage=%s rule_coverage=%s",
        *thresholds.agg(*coverage_exprs).first(),
    )
    return thresholds
