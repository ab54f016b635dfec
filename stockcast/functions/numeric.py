"""Numeric helpers that give deterministic results regardless of Spark's summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockcast.config import Range

STABLE_DECIMALS = 6


def round_float_noise(amount: Column | str) -> Column:
    """Remove floating-point noise, so that equal amounts compare equal."""
    return F.round(amount, STABLE_DECIMALS)


def round_half_up(amount: Column | str, decimals: int) -> Column:
    """Remove floating-point noise, then round to ``decimals`` places with ties away from zero."""
    return F.round(round_float_noise(amount), decimals)


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite. False for NaN too, which Spark orders above every number."""
    return F.abs(value) < float("inf")


def clip(value: Column, bounds: Range) -> Column:
    """Clip a non-null value to ``bounds``."""
    low, high = bounds
    return F.greatest(F.lit(low), F.least(F.lit(high), value))


def safe_divide(
    numerator: Column | str, denominator: Column | str, fallback: float | None = None
) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise ``fallback``."""
    denominator = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(denominator > 0, F.try_divide(numerator, denominator)).otherwise(
        fallback
    )


def rank_at_percentile(count: Column, percent: int | Column) -> Column:
    """Return the one-based rank ``ceil(count * percent / 100)``. Multiplying first avoids rounding error."""
    return F.ceil(count * percent / 100)
