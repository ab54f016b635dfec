"""Date expressions, all independent of the session time zone and the current time."""

from collections.abc import Collection, Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date literal, a date column, or None (when the history has no dated sales).
Day = date | Column | None

# Weekday labels in the order of Spark's dayofweek: 1 is Sunday.
DAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")
DAYS_PER_WEEK = len(DAY_NAMES)


def weekdays() -> Column:
    """Return the weekday numbers 1 to 7 as an array column."""
    return F.sequence(F.lit(1), F.lit(DAYS_PER_WEEK))


def to_date_column(day: Day) -> Column:
    """Convert ``day`` to a date column."""
    return F.lit(None).cast("date") if day is None else F.lit(day)


def to_date_array(dates: Iterable[date]) -> Column:
    """Convert Python dates to an ``array<date>`` column."""
    dates_csv = ",".join(day.isoformat() for day in dates)
    return (F.split(F.lit(dates_csv), ",") if dates_csv else F.array()).cast(
        "array<date>"
    )


def to_timestamp_column(timestamp: datetime | None) -> Column:
    """Convert a wall-clock datetime to a ``timestamp_ntz`` column."""
    return F.lit(timestamp.isoformat() if timestamp else None).cast("timestamp_ntz")


def is_in_days(day: Column, dates: Collection[date | None]) -> Column:
    """Return whether ``day`` is in ``dates``, where None matches a null date."""
    is_match = F.array_contains(to_date_array(d for d in dates if d), day)
    return is_match | day.isNull() if None in dates else is_match


def in_last_days(day: Column, anchor: Day, n_days: int) -> Column:
    """Return whether ``day`` is in the window of ``n_days`` days ending on ``anchor``, inclusive."""
    end_date = to_date_column(anchor)
    return day.between(F.date_sub(end_date, n_days - 1), end_date)


def before_last_days(day: Column, anchor: Day, n_days: int) -> Column:
    """Return whether ``day`` is before the window of ``n_days`` days ending on ``anchor``."""
    return day <= F.date_sub(to_date_column(anchor), n_days)


def period_ends(anchor: Day, n_periods: int, period_days: int) -> Column:
    """Return the end dates of ``n_periods`` consecutive periods ending on ``anchor``, latest first."""
    return F.array(
        *[
            F.date_sub(to_date_column(anchor), period_days * offset)
            for offset in range(n_periods)
        ]
    )


def month_start(col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(col), "month")
