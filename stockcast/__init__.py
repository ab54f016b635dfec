"""Retail demand forecasts and out-of-stock flags on Apache Spark."""

from stockcast.config import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
