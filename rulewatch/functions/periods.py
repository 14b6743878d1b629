"""Date and period expressions for baselines.

Weeks run from Sunday to Saturday. Periods are relative to ``as_of``, the day a job runs, while the
results it evaluates are from the *run day*, normally the day before. Timestamps are timezone-naive,
and nothing here depends on the session time zone.
"""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = date | Column

VOLUME_LOOKBACK_MONTHS = 3


class Period(NamedTuple):
    """An inclusive date range."""

    first_day: Column
    last_day: Column

    def contains(self, day: Column) -> Column:
        return day.between(self.first_day, self.last_day)


def days_before(day: DateLike, days: int) -> Column:
    return F.date_sub(F.lit(day), days)


def months_before(day: DateLike, months: int) -> Column:
    """Subtract ``months`` from ``day``, clamping to the last day of a shorter month."""
    return F.add_months(F.lit(day), -months)


def week_start(day: DateLike) -> Column:
    """Return the Sunday on or before ``day``. Spark's built-in week truncation would return a Monday."""
    return F.next_day(days_before(day, 7), "Sunday")


def week_start_date(day: date) -> date:
    """Return ``week_start`` as a Python date, for naming directories and loads."""
    return day - timedelta(days=day.isoweekday() % 7)


def month_start(day: DateLike) -> Column:
    return F.trunc(F.lit(day), "month")


def current_week(as_of: DateLike) -> Period:
    sunday = week_start(as_of)
    return Period(sunday, F.date_add(sunday, 6))


def previous_week(as_of: DateLike) -> Period:
    return current_week(days_before(as_of, 7))


def previous_months(as_of: DateLike, months: int) -> Period:
    """Return the ``months`` full calendar months before the month of ``as_of``."""
    first_of_month = month_start(as_of)
    return Period(months_before(first_of_month, months), days_before(first_of_month, 1))


def previous_days(day: DateLike, days: int) -> Period:
    return Period(days_before(day, days), days_before(day, 1))


def volume_baseline_period(as_of: DateLike) -> Period:
    """Return the long-term volume baseline period: three months ago (exclusive) through the end of last month."""
    return Period(
        F.date_add(months_before(as_of, VOLUME_LOOKBACK_MONTHS), 1),
        days_before(month_start(as_of), 1),
    )


def value_in_period(value: Column, period: Period) -> Column:
    """Return ``value`` if ``run_date`` is in the period and null otherwise, for conditional aggregation."""
    return F.when(period.contains(F.col("run_date")), value)


def week_number(day: Column) -> Column:
    """Return a week index that increments every Sunday, for window range frames. The Unix epoch was a Thursday."""
    return F.floor((F.unix_date(day) + 4) / 7)


def month_index(day: Column) -> Column:
    """Return a sequential month index, for window range frames."""
    return F.year(day) * 12 + F.month(day)


def at_hour(day: Column, hour: int) -> Column:
    """Return the timestamp at the start of ``hour`` on ``day``."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hour))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    return seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), timestamp)


def format_iso_date(day: DateLike) -> Column:
    """Format a date for reports, e.g. ``2000-03-08``."""
    return F.lit(day).cast("date").cast("string")


def format_long_date(day: DateLike) -> Column:
    """Format a date for email subjects, e.g. ``08 March 2000``."""
    return F.date_format(F.lit(day), "dd MMMM yyyy")
