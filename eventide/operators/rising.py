"""Alerts on values that keep rising, for keys of any size.

A timer that is running when one bucket of a key ends decides which rises start
timers in the next.  As in :mod:`eventide.operators.thinning`, every bucket first
lists what it makes of any timer that it may start with, the short lists are
followed along the key, and each bucket is then walked from its true start.  Rows
are shuffled once, and a key that never falls or pauses is spread over tasks.

A rise starts a timer if it comes more than ``duration`` after the last rise that
did, or behind a fall.  On a clock that every fall moves on by more than
``duration``, those are the rows that thinning keeps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.sequence import time_bucket, time_bucket_seconds
from eventide.operators.thinning import kept_positions, outcomes


def _clock(t: np.ndarray, x: np.ndarray, before: float, step: int
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of rises, falls so far, and the clock that falls move on."""
    previous = np.r_[before, x[:-1]]
    falls = np.cumsum(x < previous)
    return np.flatnonzero(x > previous), falls, t + falls * step


def _timer_after(timer: int | None, before: float | None, part, duration: int) -> int | None:
    """The timer that still runs behind a bucket, given the one that runs ahead of it."""
    if timer is not None and part.first_t > timer:
        timer = None
    if before is not None and part.first_x < before:
        timer = None
    elif before is not None and part.first_x > before and timer is None:
        timer = part.first_t + duration
    start = None if timer is None else timer - duration
    if len(part.end):
        moved = np.ones(1, bool) if start is None else part.high - start > duration
        if moved.any():
            start = int(part.end[moved.argmax()])
    if start is None:
        return None
    timer = start - part.falls * (duration + 1) + duration
    return timer if timer >= part.last_t else None


def _alerts(t: np.ndarray, x: np.ndarray, before: float, timer: int | None, final: bool,
            duration: int) -> tuple[np.ndarray, np.ndarray]:
    """Times and last values of the alerts that rows of one bucket decide."""
    rises, falls, clock = _clock(t, x, before, duration + 1)
    start = None if timer is None else timer - duration
    starts = rises[kept_positions(clock[rises], start, duration + 1)]
    due, since = t[starts] + duration, falls[starts]
    if timer is not None:
        due, since = np.r_[timer, due], np.r_[0, since]
    passed = np.searchsorted(t, due, "right")  # readings up to each timer's end
    fires = (np.r_[0, falls][passed] == since) & (final | (passed < len(t)))
    return due[fires], np.r_[before, x][passed[fires]]


def rising_alert(df: DataFrame, key: str, ts: str, seq: str, value: str,
                 duration_seconds: float = 1.0, bucket_seconds: float | None = None
                 ) -> DataFrame:
    """Alerts when a key's value keeps rising for ``duration`` without a fall.

    Rows are taken per key in ``(ts, seq)`` order; values that are null or not a
    number are skipped.  A rise arms a timer at ``ts + duration`` unless one is
    armed; a fall disarms it; an armed timer fires before the first row after it
    (and at end of input).  Returns ``key, alert_ts, last_temperature``.
    """
    duration = int(round(duration_seconds * 1_000_000))
    rows = df.where(F.col(value).isNotNull() & ~F.isnan(value))
    bucket = time_bucket(ts, bucket_seconds or time_bucket_seconds(rows, ts))
    rows = rows.select(F.col(key).alias("k"), bucket.alias("bucket"), F.unix_micros(ts).alias("t"),
                       F.col(seq).alias("seq"), F.col(value).cast("double").alias("x"))
    k = f"k {rows.schema['k'].dataType.simpleString()}"

    def summary(group: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["t", "seq"])
        t, x = part["t"].to_numpy(), part["x"].to_numpy()
        rises, falls, clock = _clock(t, x, np.nan, duration + 1)
        _, high, end = outcomes(clock[rises], duration + 1)
        return pd.DataFrame([[*group, t[0], x[0], t[-1], x[-1], falls[-1], high, end]])

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = before = timer = waiting = None
        for parts in batches:
            out = []
            for part in parts.itertuples(index=False):
                same = waiting is not None and part.k == current
                if waiting is not None:
                    out.append((*waiting, not same))
                if not same:
                    current, before, timer = part.k, None, None
                waiting = (part.k, part.bucket, before, timer)
                timer = _timer_after(timer, before, part, duration)
                before = part.last_x
            yield _starts(out)
        if waiting is not None:
            yield _starts([(*waiting, True)])

    def walk(group: tuple, part: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["t", "seq"])
        _, _, before, timer, final = next(start.astype(object).itertuples(index=False))
        due, last = _alerts(part["t"].to_numpy(), part["x"].to_numpy(),
                            np.nan if before is None else before,
                            None if pd.isna(timer) else int(timer), final, duration)
        return pd.DataFrame({"k": group[0], "due": due, "last": last})

    summaries = rows.groupBy("k", "bucket").applyInPandas(
        summary, f"{k}, bucket long, first_t long, first_x double, last_t long, last_x double, "
                 "falls long, high array<long>, end array<long>")
    starts = summaries.repartition("k").sortWithinPartitions("k", "bucket").mapInPandas(
        follow, f"{k}, bucket long, before double, timer long, final boolean")
    alerts = rows.groupBy("k", "bucket").cogroup(starts.groupBy("k", "bucket")).applyInPandas(
        walk, f"{k}, due long, last double")
    return alerts.select(F.col("k").alias(key), F.timestamp_micros("due").alias("alert_ts"),
                         F.col("last").alias("last_temperature"))


def _starts(rows: list[tuple]) -> pd.DataFrame:
    """What each bucket starts with; timers stay whole numbers beside missing ones."""
    return pd.DataFrame(rows, columns=["k", "bucket", "before", "timer", "final"]).astype(
        {"timer": "Int64"})
