"""Built-in queries: functions that take ``(spark, data_dir)`` and read a directory of input tables.

Queries that write tables use a new scratch directory, so calls are isolated from each other.
To persist tables across runs, use the jobs in ``stockcast.plans`` and ``stockcast.streaming``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockcast.queries import (
    forecasting,
    ingestion,
    layers,
    learned,
    quality,
    reports,
    stock,
    streams,
)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            layers,
            reports,
            forecasting,
            stock,
            quality,
            streams,
            learned,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
