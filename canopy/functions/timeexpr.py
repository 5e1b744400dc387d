"""Time buckets and time arithmetic, all on UTC.

Buckets of fixed width are floored from the Unix epoch, which for widths that
divide a day is the same as flooring from midnight. Calendar units (day, week
starting Monday) use ``date_trunc``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTC = dt.timezone.utc
MICROS = {"s": 1_000_000, "m": 60_000_000, "h": 3_600_000_000, "d": 86_400_000_000}

# Interval names accepted by history and downsampling queries.
HISTORY_INTERVALS = ["1m", "5m", "15m", "30m", "1h", "6h", "12h", "1d"]
DOWNSAMPLE_RESOLUTIONS = ["15m", "1h", "6h", "1d"]


def utc(*args: int) -> dt.datetime:
    """A UTC instant, e.g. ``utc(2026, 3, 30)``."""
    return dt.datetime(*args, tzinfo=UTC)


def ts(value: dt.datetime | str) -> Column:
    """A timestamp literal from an aware datetime or an ISO string (UTC if naive)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return F.lit(value).cast("timestamp")


def as_datetime(value: dt.datetime | str) -> dt.datetime:
    """Normalise a parameter to an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def width_micros(width: str) -> int:
    """Microseconds in a width such as ``15m``, ``1h`` or ``1d``."""
    return int(width[:-1]) * MICROS[width[-1]]


def floor_micros(col: Column | str, micros: int) -> Column:
    """Floor a timestamp to a multiple of ``micros`` from the epoch."""
    us = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def bucket(col: Column | str, width: str) -> Column:
    """Start of the UTC bucket holding ``col``; widths like ``15m``, ``1h``, ``1d``, ``1w``."""
    c = F.col(col) if isinstance(col, str) else col
    if width == "1w":
        return F.date_trunc("week", c)
    if width == "1d":
        return F.date_trunc("day", c)
    return floor_micros(c, width_micros(width))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def plus_seconds(col: Column, seconds: Column | int | float) -> Column:
    """A timestamp shifted by a number of seconds (microsecond precision)."""
    s = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(col) + (s * F.lit(1_000_000).cast("long")).cast("long"))


def in_time_range(df: DataFrame, start=None, end=None, col: str = "time", closed: str = "both") -> DataFrame:
    """Rows whose time lies between ``start`` and ``end``; None leaves that side open.

    ``closed`` names the bounds that belong to the range: ``both``, ``left`` or
    ``right``. A ``day`` partition column, if present, is pruned to the same range.
    """
    time, day = F.col(col), F.col("day")
    by_day = "day" in df.columns
    if start is not None:
        df = df.where(time > ts(start) if closed == "right" else time >= ts(start))
        df = df.where(day >= as_datetime(start).date()) if by_day else df
    if end is not None:
        df = df.where(time < ts(end) if closed == "left" else time <= ts(end))
        last = as_datetime(end) - dt.timedelta(microseconds=closed == "left")
        df = df.where(day <= last.date()) if by_day else df
    return df
