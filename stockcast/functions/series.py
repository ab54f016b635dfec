"""Array expressions over a product's sales series.

A series is an array of ``(daily_sales, tbl_dt, dow)`` structs, one per selling day, sorted by ascending
sales. Filtering preserves this order, so a median or percentile is a single index lookup.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockcast.functions.numeric import rank_at_percentile


def evaluate_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row. Spark would otherwise recompute it per reference."""
    return F.transform(F.array(value), func)[0]


def filter_by_day(
    series: Column | str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the entries whose date satisfies ``predicate``."""
    return F.filter(series, lambda entry: predicate(entry["tbl_dt"]))


def filter_by_weekday(series: Column | str, dow: Column) -> Column:
    """Return the entries that fall on weekday ``dow``."""
    return F.filter(series, lambda entry: entry["dow"] == dow)


def element_at_percentile(sorted_array: Column | str, percent: int | Column) -> Column:
    """Return the nearest-rank percentile of an ascending array (no interpolation), or null if it is empty."""
    return F.get(
        sorted_array, rank_at_percentile(F.size(sorted_array), percent).cast("int") - 1
    )


def median_sales(series: Column | str) -> Column:
    """Return the lower median of daily sales (e.g. 10 for [10, 20]), or null for an empty series."""
    return evaluate_once(series, lambda entries: element_at_percentile(entries, 50))[
        "daily_sales"
    ]


def array_sum(entries: Column | str, func: Callable[[Column], Column]) -> Column:
    """Sum ``func`` over an array in element order. Returns 0 for an empty array."""
    return F.aggregate(entries, F.lit(0.0), lambda acc, entry: acc + func(entry))


def total_sales(series: Column | str) -> Column:
    """Sum the daily sales in a series."""
    return array_sum(series, lambda entry: entry["daily_sales"])


def mean(entries: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return the mean of ``func`` over an array, or null if it is empty."""
    return F.try_divide(array_sum(entries, func), F.size(entries))


def array_scan(
    entries: Column | str, initial: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Return all intermediate states of a left fold: ``initial``, then ``func(state, entry)`` for each entry."""
    return F.aggregate(
        entries,
        F.array(initial),
        lambda states, entry: F.array_append(
            states, func(F.element_at(states, -1), entry)
        ),
    )
