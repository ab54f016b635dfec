"""Inventory policy rules: tiers, out-of-stock thresholds, reorder amounts and status colors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockcast.config import Settings
from stockcast.functions.numeric import round_float_noise

TIERS = ("T1", "T2", "T3")
COLORS = ("GREEN", "AMBER", "RED")


def _assign_band(
    value: Column, top_min: float, middle_min: float, labels: tuple[str, str, str]
) -> Column:
    top, middle, bottom = labels
    return (
        F.when(value >= top_min, top)
        .when(value >= middle_min, middle)
        .otherwise(bottom)
    )


def tier_of(mean_sales: Column | str, cfg: Settings) -> Column:
    """Assign a tier based on mean revenue per selling day."""
    return _assign_band(
        round_float_noise(mean_sales), cfg.t1_min_daily, cfg.t2_min_daily, TIERS
    )


def assign_status_color(balance: Column, cfg: Settings) -> Column:
    """Assign a status color based on balance. Demand is ignored, so a GREEN product can still be out of stock."""
    return _assign_band(balance, cfg.green_min, cfg.amber_min, COLORS)


def stockout_threshold(
    demand: Column, floor: float | Column, cover_days: float | Column
) -> Column:
    """Return the balance below which a product with the given daily demand is out of stock."""
    return F.greatest(F.lit(floor), demand * cover_days)


def is_below_threshold(balance: Column, threshold: Column) -> Column:
    """Return whether the balance is strictly below the threshold."""
    return round_float_noise(balance) < round_float_noise(threshold)


def reorder_amount(
    demand: Column, balance: Column, cover_days: float | Column
) -> Column:
    """Return the monetary amount needed to restock to ``cover_days`` of demand, rounded up and capped at 2**63 - 1."""
    return F.ceil(
        F.greatest(round_float_noise(demand * cover_days - balance), F.lit(0.0))
    )
