"""UTC date and timestamp helpers, independent of the session and system time zones."""

from bisect import bisect_right
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    datediff,
    floor,
    get,
    greatest,
    least,
    lit,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

from libgauge.functions.arrays import array_literal

EPOCH = date(1970, 1, 1)
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MAX_EPOCH_SECONDS = 2**63 // MICROS_PER_SECOND

# "Last month" is a four-week lookback, to align with the weekly commit statistics.
MONTH_LOOKBACK_DAYS = 28


def today() -> date:
    """Return the current UTC date."""
    return datetime.now(timezone.utc).date()


def days_before(day: date, num_days: int) -> date:
    """Return the date `num_days` days before `day`."""
    return day - timedelta(days=num_days)


def days_after(day: date, num_days: int) -> date:
    """Return the date `num_days` days after `day`."""
    return day + timedelta(days=num_days)


def month_before(day: date) -> date:
    """Return the start date of the "last month" window that ends on `day`."""
    return days_before(day, MONTH_LOOKBACK_DAYS)


def year_before(day: date) -> date:
    """Return the same date one calendar year earlier, mapping February 29 to February 28."""
    is_leap_day = (day.month, day.day) == (2, 29)
    return day.replace(year=day.year - 1, day=28 if is_leap_day else day.day)


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month `offset` months after the month of `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def month_end(day: date, offset: int = 0) -> date:
    """Return the last day of the month `offset` months after the month of `day`."""
    return days_before(month_start(day, offset + 1), 1)


def days_between(first: date, last: date) -> list[date]:
    """Return all dates from `first` to `last`, inclusive."""
    return [days_after(first, offset) for offset in range((last - first).days + 1)]


def month_ends(first: date, last: date) -> list[date]:
    """Return the month-end dates from the month of `first` to the month of `last`, inclusive."""
    num_months = (last.year - first.year) * 12 + last.month - first.month + 1
    if num_months < 1:
        raise ValueError(f"{last} lies before {first}")
    return [month_end(first, offset) for offset in range(num_months)]


def epoch_day(day: date) -> int:
    """Return the number of days since the Unix epoch."""
    return (day - EPOCH).days


def epoch_seconds_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if outside the supported date range."""
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def to_utc_date(timestamp_col: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return epoch_seconds_to_date(unix_seconds(timestamp_col))


def utc_month_start(timestamp_col: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(to_utc_date(timestamp_col), "month")


def month_index(day: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(day) * 12 + F.month(day)


def count_dates_on_or_before(day: Column, sorted_dates: Sequence[date]) -> Column:
    """Count the `sorted_dates` (ascending) on or before `day` with a constant-time lookup. A null `day` gives 0."""
    date_range = days_between(days_before(sorted_dates[0], 1), sorted_dates[-1])
    cumulative_counts = array_literal(
        [bisect_right(sorted_dates, candidate) for candidate in date_range], "int"
    )
    clamped_day = least(greatest(day, lit(date_range[0])), lit(date_range[-1]))
    return get(cumulative_counts, datediff(clamped_day, lit(date_range[0])))


def utc_midnight(day: date) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return timestamp_seconds(lit(epoch_day(day) * SECONDS_PER_DAY))


def is_before_date(timestamp_col: str, day: date) -> Column:
    """Check whether a timestamp is before a UTC date."""
    return col(timestamp_col) < utc_midnight(day)


def is_on_or_after_date(timestamp_col: str, day: date) -> Column:
    """Check whether a timestamp is on or after a UTC date."""
    return col(timestamp_col) >= utc_midnight(day)


def is_on_or_before_date(timestamp_col: str, day: date) -> Column:
    """Check whether a timestamp is on or before a UTC date."""
    return is_before_date(timestamp_col, days_after(day, 1))


def is_between_dates(timestamp_col: str, first: date, last: date) -> Column:
    """Check whether a timestamp is within an inclusive UTC date range. Supports predicate pushdown."""
    return is_on_or_after_date(timestamp_col, first) & is_on_or_before_date(
        timestamp_col, last
    )


def is_between_epoch_days(timestamp_col: str, first: int, last: int) -> Column:
    """Like `is_between_dates`, but takes epoch days, which can represent dates outside Python's `date` range."""
    seconds = [
        min(max(day * SECONDS_PER_DAY, -MAX_EPOCH_SECONDS), MAX_EPOCH_SECONDS)
        for day in (first, last + 1)
    ]
    start, end = (timestamp_seconds(lit(bound)) for bound in seconds)
    return (col(timestamp_col) >= start) & (col(timestamp_col) < end)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time between two timestamps, in microseconds."""
    return unix_micros(end) - unix_micros(start)
