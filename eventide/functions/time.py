"""Time column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Spark timestamp holds microseconds in a long; room is left for window ends
# and timers after the last accepted time.
MAX_EPOCH_SECONDS = 9_200_000_000_000


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Epoch seconds (long) to a UTC timestamp; null when out of range."""
    return F.when(F.abs(seconds) <= MAX_EPOCH_SECONDS, F.timestamp_seconds(seconds))


def parse_log_time(text: Column, pattern: str = "dd/MM/yyyy:HH:mm:ss") -> Column:
    """Parse access-log clock text as UTC, whatever the session zone.

    Impossible dates give null.
    """
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{pattern} Z"))


def format_utc(ts: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render a timestamp as UTC wall-clock text, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def whole_steps(number: Column, size: int) -> Column:
    """``floor(number / size)`` in whole-number arithmetic, exact for every long."""
    return F.call_function("div", number - F.pmod(number, F.lit(size)), F.lit(size))


def window_bounds(ts: Column, size_seconds: float) -> tuple[Column, Column]:
    """Epoch-aligned tumbling window ``[start, end)`` holding ``ts``."""
    size_us = int(round(size_seconds * 1_000_000))
    start_us = F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(size_us))
    return F.timestamp_micros(start_us), F.timestamp_micros(start_us + size_us)
