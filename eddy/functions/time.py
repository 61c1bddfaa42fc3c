"""Event-time column helpers.

All window arithmetic is done on epoch microseconds, so results never depend
on the session time zone: windows are half-open ``[start, end)`` and aligned
to the Unix epoch in UTC.
"""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {
    "us": 1,
    "ms": 1_000,
    "s": 1_000_000,
    "sec": 1_000_000,
    "second": 1_000_000,
    "seconds": 1_000_000,
    "min": 60_000_000,
    "minute": 60_000_000,
    "minutes": 60_000_000,
    "h": 3_600_000_000,
    "hour": 3_600_000_000,
    "hours": 3_600_000_000,
    "d": 86_400_000_000,
    "day": 86_400_000_000,
    "days": 86_400_000_000,
}


def micros(duration: str | int | timedelta) -> int:
    """A duration as whole microseconds: ``"5 seconds"``, ``"10min"``, ``"9999 ms"``,
    a ``timedelta`` or an int already in microseconds."""
    if isinstance(duration, bool):
        raise TypeError("duration must not be a bool")
    if isinstance(duration, int):
        return duration
    if isinstance(duration, timedelta):
        return (duration.days * 86_400 + duration.seconds) * 1_000_000 + duration.microseconds
    m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", duration)
    if not m or m.group(2).lower() not in _UNITS:
        raise ValueError(f"cannot read duration {duration!r}")
    return int(m.group(1)) * _UNITS[m.group(2).lower()]


def epoch_us(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def from_us(us: Column) -> Column:
    """Timestamp from epoch microseconds."""
    return F.timestamp_micros(us)


def floor_us(ts: Column | str, step: str | int | timedelta) -> Column:
    """Epoch microseconds of ``ts`` rounded down to a multiple of ``step``."""
    s = micros(step)
    return F.floor(epoch_us(ts) / F.lit(s)).cast("long") * F.lit(s)


def window_start(ts: Column | str, size: str | int | timedelta) -> Column:
    """Start of the tumbling window of length ``size`` that holds ``ts``."""
    return from_us(floor_us(ts, size))


def plus(ts: Column | str, duration: str | int | timedelta) -> Column:
    """``ts`` shifted by a duration (negative durations shift back)."""
    return from_us(epoch_us(ts) + F.lit(micros(duration)))
