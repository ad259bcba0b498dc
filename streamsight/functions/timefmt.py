"""Time arithmetic and formatting that do not depend on the session time zone.

Hour and day boundaries are computed from epoch numbers, so ``hour_start`` and
``day`` are UTC whatever zone the session renders times in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    return F.unix_micros(col_of(ts))


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    step = seconds * MICROS
    return F.timestamp_micros(F.floor(epoch_micros(ts) / F.lit(step)) * F.lit(step))


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Index of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    return F.floor(epoch_micros(ts) / F.lit(seconds * MICROS)).cast("bigint")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of ``ts`` as a DATE."""
    return F.date_from_unix_date(F.floor(epoch_micros(ts) / F.lit(86400 * MICROS)).cast("int"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (floor of the difference)."""
    return F.floor((epoch_micros(later) - epoch_micros(earlier)) / F.lit(MICROS)).cast("bigint")


def time_offset(ts: Column | str, millis: int) -> Column:
    """Shift a timestamp by a number of milliseconds (negative moves back)."""
    return F.timestamp_micros(epoch_micros(ts) + F.lit(millis * 1000))


def format_time(ts: Column | str) -> Column:
    """Render as ``yyyy-MM-dd HH:mm:ss.f`` in UTC, the fraction without trailing zeros
    but keeping at least one digit (``...:05.0``, ``...:14.999``)."""
    utc_wall = F.to_utc_timestamp(col_of(ts), F.current_timezone())
    text = F.date_format(utc_wall, "yyyy-MM-dd HH:mm:ss.SSS")
    return F.regexp_replace(text, "0{1,2}$", "")
