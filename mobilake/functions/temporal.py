"""Time column builders.

The lake stores zone-less local wall-clock time: the epoch read as UTC plus a fixed offset.
All builders here use TIMESTAMP_NTZ arithmetic, so the session time zone never changes a result.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utc_to_local(utc: Column, offset: int | str) -> Column:
    """Zone-less UTC as local time: a fixed number of hours later, or by the rules of a time zone such as Europe/Zurich."""
    if isinstance(offset, str):
        return F.convert_timezone(F.lit("UTC"), F.lit(offset), utc)
    return F.timestamp_add("HOUR", F.lit(offset), utc)


def epoch_to_local(seconds: Column | str, offset_hours: int | str = 0) -> Column:
    """Epoch seconds as local wall clock: UTC plus ``offset_hours``, or true local time if that names a time zone.

    In true local time an hour is missing when summer time begins, and one occurs twice when it ends.
    """
    return _utc_to_local(F.timestamp_add("SECOND", _col(seconds).cast("long"), F.expr(EPOCH_NTZ)), offset_hours)


def instant_to_local(ts: Column | str, offset_hours: int | str = 0) -> Column:
    """A zoned TIMESTAMP (an instant) as local wall clock, zone-less; ``offset_hours`` as in :func:`epoch_to_local`."""
    return _utc_to_local(F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(EPOCH_NTZ)), offset_hours)


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one zone-less timestamp to another."""
    return F.timestamp_diff("SECOND", start, end)


def with_utc_offset(utc: Column, time_zone: str) -> Column:
    """A zone-less UTC time as local text with its offset, like 2024-10-27T02:00+01:00."""
    local = _utc_to_local(utc, time_zone)
    minutes = F.round(seconds_between(utc, local) / 60).cast("int")
    return F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm"), F.when(minutes < 0, "-").otherwise("+"),
                    F.format_string("%02d:%02d", F.floor(F.abs(minutes) / 60), F.abs(minutes) % 60))


def nearest_hour(ts: Column | str) -> Column:
    """Rounds to the nearest hour: add 30 minutes, then truncate; an exact half hour rounds up."""
    u = F.timestamp_add("MINUTE", F.lit(30), _col(ts))
    return F.make_timestamp_ntz(F.year(u), F.month(u), F.dayofmonth(u), F.hour(u), F.lit(0), F.lit(0))


def bucket_date(ts: Column | str) -> Column:
    """Date of a zone-less timestamp (the load day of a rounded hour)."""
    return F.to_date(_col(ts))


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name, Monday to Sunday."""
    return F.date_format(_col(ts), "EEEE")


def iso_week(ts: Column | str) -> Column:
    """ISO-8601 week number."""
    return F.weekofyear(_col(ts))


def two_digit_year(ts: Column | str) -> Column:
    """Calendar year modulo 100."""
    return F.pmod(F.year(_col(ts)), F.lit(100))


def calendar_columns(hour_col: str = "nearest_hour") -> list[Column]:
    """The time-dimension attributes of a rounded hour."""
    h = F.col(hour_col)
    return [
        h.alias("nearest_hour"),
        weekday_name(h).alias("weekday"),
        iso_week(h).cast("int").alias("week"),
        F.hour(h).cast("int").alias("hour"),
        F.dayofmonth(h).cast("int").alias("day"),
        F.month(h).cast("int").alias("month"),
        two_digit_year(h).cast("int").alias("year"),
    ]


def day_epoch_range(day: dt.date, offset_hours: int | str) -> tuple[int, int]:
    """Epoch seconds [lo, hi) whose local rounded hour falls on ``day``, which has 23 or 25 hours if a time zone says so.

    Day D holds the local times [D-1 23:30, D 23:30); written on the raw epoch column the
    predicate reaches the Parquet scan and prunes row groups.
    """
    if isinstance(offset_hours, str):
        lo, hi = (t.replace(tzinfo=ZoneInfo(offset_hours)).timestamp() for t in day_local_range(day))
        return int(lo), int(hi)
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    lo = int(start.timestamp()) - offset_hours * SECONDS_PER_HOUR - 1800
    return lo, lo + SECONDS_PER_DAY


def day_local_range(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Local wall-clock bounds [lo, hi) of the times whose rounded hour falls on ``day``."""
    start = dt.datetime(day.year, day.month, day.day)
    return start - dt.timedelta(minutes=30), start + dt.timedelta(hours=23, minutes=30)


def as_date(value: dt.date | str | None) -> dt.date | None:
    """Accepts a date or an ISO date string."""
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def minutes_of_day(clock: str) -> int:
    """Minutes after midnight of a time written as HH:MM."""
    t = dt.time.fromisoformat(clock)
    return t.hour * 60 + t.minute
