"""Epoch millisecond helpers for timestamps, UTC dates, durations and rolling periods."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# "This week" and "this month" look back this many days from today, and also include today.
WEEK_LOOKBACK_DAYS = 7
MONTH_LOOKBACK_DAYS = 30

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def to_millis(dt: date | datetime | None) -> int:
    """Convert a datetime or date (at midnight) to epoch milliseconds. Naive values are UTC; ``None`` means now."""
    dt = dt or datetime.now(timezone.utc)
    if not isinstance(dt, datetime):
        dt = datetime(dt.year, dt.month, dt.day)
    return (dt.replace(tzinfo=dt.tzinfo or timezone.utc) - EPOCH) // timedelta(
        milliseconds=1
    )


def time_slot(ms: Column | str, width_ms: int) -> Column:
    """Return the index of the epoch-aligned tumbling window of ``width_ms`` that contains ``ms``."""
    return F.floor(as_column(ms) / width_ms)


def millis_to_timestamp(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp."""
    return F.timestamp_millis(ms)


def millis_to_day(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(time_slot(ms, DAY_MS).cast("int"))


def hour_start(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to the UTC hour."""
    return F.timestamp_millis(time_slot(ms, HOUR_MS) * HOUR_MS)


def hour_of_day(ms: Column | str) -> Column:
    """Extract the UTC hour (0 to 23) from epoch milliseconds."""
    return F.pmod(time_slot(ms, HOUR_MS), F.lit(24)).cast("int")


def duration_ms(
    start_ms: Column | str = "start_time", end_ms: Column | str = "end_time"
) -> Column:
    """Return the duration in milliseconds, which is negative if the end precedes the start."""
    return as_column(end_ms) - as_column(start_ms)


def duration_hours(
    start_ms: Column | str = "start_time", end_ms: Column | str = "end_time"
) -> Column:
    """Return the duration in hours, without rounding or clamping."""
    return duration_ms(start_ms, end_ms) / HOUR_MS


def total_hours(
    start_ms: Column | str = "start_time", end_ms: Column | str = "end_time"
) -> Column:
    """Aggregate the total duration in hours. Sums integer milliseconds so the result is independent of row order."""
    return F.sum(duration_ms(start_ms, end_ms)) / HOUR_MS


def age_hours(ms: Column | str, now_ms: int) -> Column:
    """Return the hours elapsed from ``ms`` to ``now_ms``, rounded half up to one decimal place."""
    tenth_hour_ms = HOUR_MS // 10
    return (
        time_slot(F.lit(now_ms + tenth_hour_ms // 2) - as_column(ms), tenth_hour_ms)
        / 10
    )


def iso_timestamp(ms: Column | str) -> Column:
    """Format epoch milliseconds as ISO 8601 in UTC, with six fractional digits unless the fraction is zero."""
    ms_of_day = F.pmod(ms, F.lit(DAY_MS))
    fraction_ms = ms_of_day % SECOND_MS
    time_parts = [
        time_slot(ms_of_day, unit_ms) % 60
        for unit_ms in (HOUR_MS, MINUTE_MS, SECOND_MS)
    ]
    return F.concat(
        millis_to_day(ms).cast("string"),
        F.format_string("T%02d:%02d:%02d", *time_parts),
        F.when(fraction_ms == 0, "").otherwise(
            F.format_string(".%03d000", fraction_ms)
        ),
        F.lit("+00:00"),
    )


@dataclass(frozen=True)
class Period:
    """An inclusive range of UTC dates. ``today=None`` uses the current UTC date."""

    first_day: date
    last_day: date

    @classmethod
    def ending(cls, today: date | None, lookback_days: int) -> Period:
        today = today or datetime.now(timezone.utc).date()
        return cls(today - timedelta(days=lookback_days), today)

    @classmethod
    def this_week(cls, today: date | None = None) -> Period:
        """Return the period covering today and the previous seven days."""
        return cls.ending(today, WEEK_LOOKBACK_DAYS)

    @classmethod
    def last_week(cls, today: date | None = None) -> Period:
        """Return the seven-day period preceding ``this_week``."""
        start = cls.this_week(today).first_day
        return cls(start - timedelta(days=7), start - timedelta(days=1))

    @classmethod
    def this_month(cls, today: date | None = None) -> Period:
        """Return the period covering today and the previous thirty days."""
        return cls.ending(today, MONTH_LOOKBACK_DAYS)

    def contains(self, ms: Column | str) -> Column:
        """Check whether ``ms`` is in the period. Compares raw milliseconds so Parquet can skip row groups."""
        return as_column(ms).between(
            to_millis(self.first_day), to_millis(self.last_day) + DAY_MS - 1
        )
