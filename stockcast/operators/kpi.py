"""Build the out-of-stock KPI table by comparing balances with the bias-corrected forecast."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.config import DEFAULTS, Settings
from stockcast.functions.cleaning import reading_recency_key, shipment_recency_key
from stockcast.functions.dates import Day, to_date_column, to_date_array
from stockcast.functions.numeric import round_float_noise
from stockcast.functions.rules import (
    assign_status_color,
    is_below_threshold,
    reorder_amount,
    stockout_threshold,
)
from stockcast.functions.series import filter_by_day
from stockcast.operators.backtest import backtest
from stockcast.operators.balance import (
    balance_snapshot,
    imputed_balance,
    filter_valid_readings,
)
from stockcast.operators.forecast import (
    fit_model,
    forecast_for_day,
    forecast_for_weekday,
)
from stockcast.operators.history import (
    anchor_date,
    daily_history,
    normalize_key,
    build_sales_series,
    stored_history,
)
from stockcast.schemas import KPI_COLUMNS

OUTLOOK_COLUMNS = ["tier", "forecast", "wape", "bias_correction"]


def get_latest_shipments(lines: DataFrame) -> DataFrame:
    """Return the timestamp and country of each product's latest line that has a country, including returns.

    Ties are broken by country, descending. Aggregating over a struct forces a sort, so the lines are
    first pre-aggregated with a scalar max per raw product code and country.
    """
    per_country = lines.groupBy("stock_code", "country").agg(
        F.max("invoice_date").alias("invoice_date")
    )
    latest = (
        normalize_key(per_country)
        .groupBy("stock_code")
        .agg(F.max(shipment_recency_key()).alias("latest"))
    )
    return latest.select("stock_code", "latest.*")


def get_latest_country(lines: DataFrame) -> DataFrame:
    """Return the country each product was last shipped to; null if none of its lines has a country."""
    return get_latest_shipments(lines).drop("invoice_date")


def compute_demand_outlook(
    products: DataFrame, anchor: Day, as_of: Day, cfg: Settings = DEFAULTS
) -> DataFrame:
    """Compute the tier, forecast for ``as_of``, WAPE and bias correction from each ``series``."""
    key_cols = products.drop("series").columns
    model = fit_model(backtest(products, anchor, cfg), anchor, cfg)
    return model.withColumn(
        "forecast", forecast_for_weekday(F.dayofweek(to_date_column(as_of)))
    ).select(*key_cols, *OUTLOOK_COLUMNS)


def build_outlook_from_tables(
    forecasts: DataFrame, accuracy: DataFrame, as_of: Day
) -> DataFrame:
    """Build the same output as ``compute_demand_outlook`` from existing forecast and accuracy tables."""
    joined = forecast_for_day(forecasts, as_of).join(accuracy, "stock_code", "left")
    return joined.select("stock_code", *OUTLOOK_COLUMNS)


def corrected_forecast(df: DataFrame) -> DataFrame:
    """Add ``corrected_forecast``: the forecast (0 if null) times the bias correction (1 if null)."""
    corrected = F.coalesce("forecast", F.lit(0.0)) * F.coalesce(
        "bias_correction", F.lit(1.0)
    )
    return df.withColumn("corrected_forecast", corrected)


def flag_oos(df: DataFrame, cfg: Settings = DEFAULTS) -> DataFrame:
    """Add ``oos_threshold`` and ``is_oos``."""
    threshold = stockout_threshold(
        F.col("corrected_forecast"), cfg.oos_floor, cfg.threshold_days
    )
    return df.withColumns(
        {
            "oos_threshold": threshold,
            "is_oos": is_below_threshold(F.col("current_balance"), threshold),
        }
    )


def reorder_qty(df: DataFrame, cfg: Settings = DEFAULTS) -> DataFrame:
    """Add ``reorder_qty``, whether or not the product is out of stock yet."""
    amount = reorder_amount(
        F.col("corrected_forecast"), F.col("current_balance"), cfg.topup_days
    )
    return df.withColumn("reorder_qty", amount)


def balance_color(
    df: DataFrame, cfg: Settings = DEFAULTS, imputed: bool = False
) -> DataFrame:
    """Add ``balance_color``. Only imputed balances are rounded first, to remove floating-point noise."""
    balance = (
        round_float_noise("current_balance") if imputed else F.col("current_balance")
    )
    return df.withColumn("balance_color", assign_status_color(balance, cfg))


def oos_kpis(
    balances: DataFrame,
    outlook: DataFrame,
    countries: DataFrame,
    cfg: Settings = DEFAULTS,
    *,
    imputed: bool = False,
    key: Sequence[str] = ("stock_code",),
) -> DataFrame:
    """Compute one KPI row per balance. All three inputs are unique on ``key``, so the joins cannot skew."""
    return (
        balances.join(outlook, list(key), "left")
        .join(countries, list(key), "left")
        .transform(corrected_forecast)
        .transform(flag_oos, cfg)
        .transform(reorder_qty, cfg)
        .transform(balance_color, cfg, imputed)
        .select(KPI_COLUMNS)
    )


def get_current_balances(
    readings: DataFrame | None, history: DataFrame, anchor: Day, cfg: Settings
) -> DataFrame:
    """Return balances from stock readings, or impute them if there is no inventory feed."""
    return (
        imputed_balance(history, anchor, cfg)
        if readings is None
        else balance_snapshot(readings, anchor)
    )


def compute_kpis_from_lines(
    lines: DataFrame,
    readings: DataFrame | None,
    cfg: Settings = DEFAULTS,
    as_of: date | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Compute the KPI table directly from raw lines and stock readings, without a warehouse.

    ``as_of`` is the forecast date and defaults to the latest sale date. Balances are imputed if
    ``readings`` is None. Pass the lines' materialized ``history``, if available, to avoid recomputing it.
    """
    history = stored_history(lines) if history is None else history
    anchor = anchor_date(history)
    outlook = compute_demand_outlook(
        build_sales_series(history), anchor, as_of or anchor, cfg
    )
    balances = get_current_balances(readings, history, anchor, cfg)
    return oos_kpis(
        balances, outlook, get_latest_country(lines), cfg, imputed=readings is None
    )


def _get_latest_as_of_days(
    df: DataFrame, date_col: Column, recency: Column, run_dates: Sequence[date]
) -> DataFrame:
    """Return the fields of each product's maximum ``recency`` struct as of each run date.

    Rows with a null date or dated before the first run date are aggregated together before the explode.
    """
    effective_date = F.greatest(
        date_col, to_date_column(min(run_dates, default=None))
    ).alias("known_from")
    return (
        df.groupBy("stock_code", effective_date)
        .agg(F.max(recency).alias("latest"))
        .withColumn("run_date", F.explode(to_date_array(run_dates)))
        .filter(F.col("known_from") <= F.col("run_date"))
        .groupBy("stock_code", "run_date")
        .agg(F.max("latest").alias("latest"))
        .select("stock_code", "run_date", "latest.*")
    )


def kpi_snapshots(
    lines: DataFrame,
    readings: DataFrame,
    anchors: Sequence[date],
    cfg: Settings = DEFAULTS,
) -> DataFrame:
    """Compute point-in-time KPI snapshots for several trading days, excluding data dated after each one.

    The number of scans and shuffles of the lines is the same as for a single day.
    """
    run_date = F.col("run_date")

    def is_available(day: Column) -> Column:
        return day.isNull() | (day <= run_date)

    products = (
        build_sales_series(daily_history(lines))
        .withColumn("run_date", F.explode(to_date_array(anchors)))
        .filter(F.exists("series", lambda entry: is_available(entry["tbl_dt"])))
        .withColumn("series", filter_by_day("series", is_available))
    )
    balances = _get_latest_as_of_days(
        filter_valid_readings(readings),
        F.col("observation_date"),
        reading_recency_key(),
        anchors,
    )
    countries = _get_latest_as_of_days(
        normalize_key(lines), F.to_date("invoice_date"), shipment_recency_key(), anchors
    )
    return oos_kpis(
        balances.withColumn("observation_date", run_date),
        compute_demand_outlook(products, run_date, run_date, cfg),
        countries,
        cfg,
        key=("stock_code", "run_date"),
    )


def detect_status_changes(
    previous_kpis: DataFrame, current_kpis: DataFrame
) -> DataFrame:
    """Return products that are new or whose out-of-stock flag, color or tier changed since ``previous_kpis``."""
    aliases = {"is_oos": "was_oos", "balance_color": "old_color", "tier": "old_tier"}
    previous_status = previous_kpis.select("stock_code", *aliases).withColumnsRenamed(
        aliases
    )
    # Struct comparison is null-safe per field. New products always differ because their previous flag is null.
    return (
        current_kpis.join(previous_status, "stock_code", "left")
        .filter(F.struct(*aliases) != F.struct(*aliases.values()))
        .select(
            "stock_code",
            "was_oos",
            "is_oos",
            "old_color",
            "balance_color",
            "old_tier",
            "tier",
            "reorder_qty",
        )
    )
