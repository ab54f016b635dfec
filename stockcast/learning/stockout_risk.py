"""Predict the probability that an in-stock product is below the out-of-stock threshold at its next stock count."""

import logging
import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.config import DEFAULTS, Settings
from stockcast.functions.dates import before_last_days
from stockcast.functions.numeric import clip, safe_divide
from stockcast.learning.linear import LinearModel, fit_glm
from stockcast.operators.inventory import build_stock_timeline
from stockcast.sources.scratch import materialize

log = logging.getLogger(__name__)

TEST_DAYS = 14
RECENT_DAYS = 28
# Clip log ratios to this bound: larger values add no signal, and outlier stock counts would dominate the fit.
MAX_LOG_RATIO = 5.0
FEATURES = [
    "log_balance",
    "log_wait",
    "usual_pressure",
    "recent_pressure",
    "single_day_pressure",
    "log_selling_days",
    "fullness",
    "low_share",
]


def build_risk_examples(
    history: DataFrame, balances: DataFrame, cfg: Settings = DEFAULTS
) -> DataFrame:
    """Build one feature row per daily stock count, with ``next_date`` and ``ran_out`` taken from the next count.

    Except for the number of days until the next count, features use only data available on the observation date.
    """
    balance = F.col("current_balance")
    oos_floor = cfg.oos_floor
    product_window = Window.partitionBy("stock_code").orderBy(F.unix_date("day"))
    log_balance = F.log1p(F.greatest(balance, F.lit(0.0)))
    stock_counts = (
        build_stock_timeline(history, balances)
        .withColumns(
            {
                "known_days": F.datediff("day", F.min("day").over(product_window)) + 1,
                "selling_days": F.count("daily_sales").over(product_window),
                "sold": F.sum(F.coalesce("daily_sales", F.lit(0.0))).over(
                    product_window
                ),
                "sold_lately": F.sum("daily_sales").over(
                    product_window.rangeBetween(1 - RECENT_DAYS, 0)
                ),
            }
        )
        .filter(balance.isNotNull())
        .withColumns(
            {
                "next_date": F.lead("day").over(product_window),
                "ran_out": F.lead(balance).over(product_window) < oos_floor,
                "low_share": F.count_if(balance < oos_floor).over(product_window)
                / (F.count("*").over(product_window) + 2),
                "usual_log_balance": F.avg(log_balance).over(product_window),
            }
        )
    )
    horizon_days = F.datediff("next_date", "day")
    clip_bounds = (-MAX_LOG_RATIO, MAX_LOG_RATIO)

    def log_demand_ratio(demand: Column) -> Column:
        """Return the clipped log ratio of demand to the stock above the out-of-stock threshold."""
        return clip(
            F.log1p(demand) - F.log1p(F.greatest(balance - oos_floor, F.lit(0.0))),
            clip_bounds,
        )

    return stock_counts.select(
        "stock_code",
        F.col("day").alias("observation_date"),
        "next_date",
        "ran_out",
        balance,
        F.least(log_balance, F.lit(2 * MAX_LOG_RATIO)).alias("log_balance"),
        F.log(horizon_days).alias("log_wait"),
        log_demand_ratio(horizon_days * F.col("sold") / F.col("known_days")).alias(
            "usual_pressure"
        ),
        log_demand_ratio(
            horizon_days * F.coalesce("sold_lately", F.lit(0.0)) / RECENT_DAYS
        ).alias("recent_pressure"),
        log_demand_ratio(safe_divide("sold", "selling_days", fallback=0.0)).alias(
            "single_day_pressure"
        ),
        F.log1p(horizon_days * F.col("selling_days") / F.col("known_days")).alias(
            "log_selling_days"
        ),
        clip(log_balance - F.col("usual_log_balance"), clip_bounds).alias("fullness"),
        "low_share",
    )


def _fit_risk_model(train: DataFrame) -> LinearModel:
    n_positive, n_negative = train.agg(
        F.count_if("ran_out"), F.count_if(~F.col("ran_out"))
    ).first()
    if not (n_positive and n_negative):
        log.warning(
            "an outcome never occurs in the earlier counts, so every risk is the smoothed base rate"
        )
        return LinearModel(math.log((n_positive + 1) / (n_negative + 1)))
    labelled = train.select(F.col("ran_out").cast("double").alias("label"), *FEATURES)
    return fit_glm(labelled, FEATURES, family="binomial")


def stockout_risk(
    history: DataFrame, balances: DataFrame, cfg: Settings = DEFAULTS
) -> DataFrame:
    """Fit a logistic regression on earlier stock counts and score those whose outcome falls in the last two weeks.

    Logs the area under the ROC curve of the scored rows.
    """
    stock_counts = materialize(build_risk_examples(history, balances, cfg))
    last_count_date = stock_counts.agg(F.max("observation_date")).first()[0]
    examples = stock_counts.filter(
        (F.col("current_balance") >= cfg.oos_floor) & F.isnotnull("next_date")
    )
    is_train = before_last_days(F.col("next_date"), last_count_date, TEST_DAYS)

    risk = (1 / (1 + F.exp(-_fit_risk_model(examples.filter(is_train)).score()))).alias(
        "risk"
    )
    scored = examples.filter(~is_train).select(
        "stock_code", "observation_date", "next_date", "ran_out", risk
    )
    if not scored.isEmpty():
        labelled = scored.withColumn("label", F.col("ran_out").cast("double"))
        log.info(
            "stock-out risk auc=%.3f",
            BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled),
        )
    return scored
